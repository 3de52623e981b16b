"""Readers for the raw inputs: topic records, change logs, text and SEG-Y files."""
