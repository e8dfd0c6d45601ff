"""Data I/O: table schemas, CSV ingestion and Parquet layouts."""
