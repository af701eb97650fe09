"""Structured Streaming forms of the jobs: sources, checkpointed sinks,
keyed state processors and the continuous jobs."""
