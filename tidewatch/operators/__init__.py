"""Operators of tidewatch."""
