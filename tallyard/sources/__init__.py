"""Sources and sinks: input datasets, output tables, CSV dumps, the catalog and scratch storage."""
