"""File-stream sources, the exactly-once staging sink and the streaming jobs."""
