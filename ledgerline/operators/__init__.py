"""Reusable DataFrame operators: ordering, quantiles, profiling, SCD2 and fingerprints."""
