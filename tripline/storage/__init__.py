"""Output storage: catalog tables, raw Parquet, versioned appends and delimited files."""
