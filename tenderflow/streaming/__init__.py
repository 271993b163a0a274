"""Structured Streaming jobs. Each query resumes from the checkpoint in its output directory."""
