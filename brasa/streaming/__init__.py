"""Structured Streaming jobs: posts and responses consumed as they land, restartable from checkpoints."""
