"""Structured Streaming forms of the jobs, with checkpoints that survive restarts."""
