"""Structured Streaming forms of the jobs: file-backed topic sources, checkpointed sinks."""
