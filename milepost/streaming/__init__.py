"""Structured Streaming sources, operators and jobs for the live feed."""
