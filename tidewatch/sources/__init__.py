"""Sources of tidewatch."""
