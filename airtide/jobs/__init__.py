"""Batch jobs that take DataFrames and publish their results to a store."""
