"""Column-level summary statistics for profiling data before modelling."""
