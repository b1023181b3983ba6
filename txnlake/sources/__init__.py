"""Sources and sinks: the export file, the message topic and the tables."""
