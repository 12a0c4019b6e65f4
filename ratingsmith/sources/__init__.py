"""Sources and sinks: stored tables, the catalog, dump files and CSV exports."""
