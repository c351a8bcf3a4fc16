"""Batch jobs. Each takes table locations, composes operators and writes its own output."""
