"""Sources and sinks: raw feeds, the dated raw layer, CSV files and tables."""
