"""Structured Streaming jobs that keep county reports current as files arrive."""
