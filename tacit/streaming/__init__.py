"""Structured Streaming jobs that incrementally update tables and the model as new files arrive."""
