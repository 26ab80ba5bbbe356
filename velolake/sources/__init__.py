"""Sources and sinks: lake tables, landed feed documents, silver files."""
