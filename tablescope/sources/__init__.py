"""Sources: Parquet tables, CSV files and folders, and uploaded file bytes."""
