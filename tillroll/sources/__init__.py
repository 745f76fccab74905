"""Sources and sinks: table folders, CSV exports and landing files, writers."""
