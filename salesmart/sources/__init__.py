"""Data I/O: source schemas, CSV files, persisted tables and shared scratch storage."""
