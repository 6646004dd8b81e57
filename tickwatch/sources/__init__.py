"""Sources and sinks: stored tables, topic records and their JSON payloads."""
