"""Data sources and sinks: explicit schemas, CSV directories, data deliveries and stored tables."""
