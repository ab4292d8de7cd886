"""Sources and sinks: typed Parquet tables, uploaded text files, prediction text."""
