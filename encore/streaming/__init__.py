"""Structured Streaming jobs that keep tables current from daily files as they land."""
