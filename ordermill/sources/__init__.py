"""Sources for reading orders from large CSV exports, manual uploads and Parquet tables."""
