"""Sources and sinks: table scans, lake discovery, CSV/JSON readers, rate
payloads, the order database over JDBC and layer writers."""
