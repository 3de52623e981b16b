"""Reusable DataFrame operators for event streams."""
