"""Change data sources: Parquet change logs and relational databases."""
