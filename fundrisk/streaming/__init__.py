"""Incremental jobs on Structured Streaming: the filing load and the assignor portfolio."""
