"""Restartable Structured Streaming jobs. Each stores its outputs and checkpoint in one folder."""
