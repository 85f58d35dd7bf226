"""Structured Streaming jobs for survey rows, camera files and training logs."""
