"""Data quality checks: input profiling, rejected records and anomalies that cleaning does not catch."""
