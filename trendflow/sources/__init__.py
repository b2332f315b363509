"""Sources and sinks: stored tables, message topics, JSON lines, rule documents, text and console."""
