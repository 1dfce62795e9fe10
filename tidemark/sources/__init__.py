"""Sources and sinks: data set folders, parquet tables and dropped CSV files."""
