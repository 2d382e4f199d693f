"""Sources and sinks: the tick topic, the fact table, archives, exports and reports."""
