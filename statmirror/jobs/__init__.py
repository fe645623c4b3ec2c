"""Batch jobs that read and update data at the given input and output locations."""
