"""Batch jobs that build or update stored tables and files."""
