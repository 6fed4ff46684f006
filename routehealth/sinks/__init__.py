"""Sinks that commit their output atomically."""
