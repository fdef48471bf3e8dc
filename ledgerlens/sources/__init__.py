"""Sources and sinks: tables, CSV files and bytes, PDF tables, the raw-file archive."""
