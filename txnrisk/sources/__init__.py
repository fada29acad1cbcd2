"""Readers and writers: source tables, raw CSV, keyed tables, versioned directories and model runs."""
