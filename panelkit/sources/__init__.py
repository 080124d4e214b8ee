"""Sources and sinks: explicit schemas, table loaders, CSV/Parquet/table writers."""
