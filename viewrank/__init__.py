"""Batch and streaming page rankings by view time and audience over event-time windows."""

__version__ = "0.1.0"
