"""Batch jobs that read tables from a store, apply operators and publish the results."""
