"""Readers of raw inputs (JSON trees, CSV folders, raw lines) and of stored tables."""
