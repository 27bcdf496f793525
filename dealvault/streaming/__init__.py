"""Structured Streaming jobs. Each run processes all available input exactly once and then stops."""
