"""Sources and sinks: raw tables, landed CSV lines and layer tables."""
