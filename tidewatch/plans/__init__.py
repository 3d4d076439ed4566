"""Plans of tidewatch."""
