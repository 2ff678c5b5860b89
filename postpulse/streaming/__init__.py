"""Structured Streaming: the post analytics job, its sinks and stream-only operators."""
