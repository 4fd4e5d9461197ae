"""Structured Streaming support: state management for running the batch operators across micro-batches."""
