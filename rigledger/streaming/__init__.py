"""Structured Streaming jobs over landing folders of log files and exports."""
