"""Structured Streaming jobs for landing recipe files and price updates."""
