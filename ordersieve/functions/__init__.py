"""Column expressions for money, time, labels and deterministic random sampling."""
