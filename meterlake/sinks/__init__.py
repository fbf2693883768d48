"""Writers for tables and exported files."""
