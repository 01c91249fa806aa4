"""Data sources and sinks: Parquet, CSV, versioned tables and the shared workspace."""
