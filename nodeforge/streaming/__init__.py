"""Structured Streaming jobs: checkpointed streams over rating, run and structure lines."""
