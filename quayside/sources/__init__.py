"""Sources and sinks: uploaded files, the chunk store, the topic, the raw zone and tables."""
