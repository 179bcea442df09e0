"""Data sources and sinks: the forecast service, raw data lakes and persisted tables."""
