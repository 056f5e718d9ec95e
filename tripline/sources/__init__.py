"""Source readers for monthly CSV files, delimited lines, JSON documents and Parquet datasets."""
