"""Structured Streaming jobs that incrementally update lead features and scores as files arrive."""
