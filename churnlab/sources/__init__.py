"""Table schemas, typed readers, CSV scans and sinks, committed writes."""
