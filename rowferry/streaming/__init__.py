"""Long-running, restartable services built on Structured Streaming."""
