"""Streaming of tidewatch."""
