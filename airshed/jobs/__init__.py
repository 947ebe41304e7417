"""Batch jobs that read inputs, update a store and write a run record."""
