"""Batch jobs that read inputs, run operators and models, and publish the results."""
