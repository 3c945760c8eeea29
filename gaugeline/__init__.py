"""Service-quality analytics over five-minute gateway telemetry, on Apache Spark."""
