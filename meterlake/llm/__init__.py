"""Preparing text corpora for language-model training: deduplication,
screening, mixing, packing and binary output, as Spark jobs."""
