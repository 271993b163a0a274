"""Batch jobs. Each takes DataFrames and an output directory, and publishes a new version."""
