"""Reading and writing the telemetry tables."""
