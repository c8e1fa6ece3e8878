"""Structured Streaming jobs that keep tables current from landed feeds."""
