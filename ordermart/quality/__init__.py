"""Data quality rules with severity levels, quality gates, profiling and integrity checks."""
