"""Readers for landing zone inputs, and storage for stage tables, snapshots and models."""
