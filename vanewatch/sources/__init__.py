"""Sources and sinks: Kafka topics, directories, serving databases and the shared workspace."""
