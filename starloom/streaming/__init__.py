"""The dimension and fact loads run as restartable Structured Streaming jobs."""
