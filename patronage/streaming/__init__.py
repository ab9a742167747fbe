"""Structured Streaming jobs that incrementally update cleaned rows, aggregates and scores as files arrive."""
