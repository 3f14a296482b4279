"""Composed plans: the lazily wired warehouse model, the per-question query
functions and the batch jobs that write each layer."""
