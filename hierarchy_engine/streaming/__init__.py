"""Structured Streaming jobs: fact ingestion, live match counts, inferred types, live answers."""

__all__ = [
]
