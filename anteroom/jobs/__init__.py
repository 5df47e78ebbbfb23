"""Batch jobs that update a store or a publication."""
