"""Sources and sinks: Parquet tables, ratings CSV, the warehouse catalog and the metadata service."""
