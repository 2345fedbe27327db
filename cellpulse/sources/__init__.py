"""Sources and sinks: raw tab-separated files, landing copies and Parquet tables."""
