"""Structured Streaming jobs. Each resumes from the checkpoint and state in its given folder."""
