"""Batch jobs that build and refresh multiple tables."""
