"""Reading and writing trip data: Parquet files and folders, headerless CSV, text tables, JDBC."""
