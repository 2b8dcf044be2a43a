"""Sources and sinks: message topics, landed CSV lines and written tables."""
