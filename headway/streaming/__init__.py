"""Checkpointed Structured Streaming jobs: landing, gold refresh and live figures."""
