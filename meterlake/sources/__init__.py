"""Scans: stored tables, raw text files and message streams."""
