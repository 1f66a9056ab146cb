"""Models that predict values missing from an export."""
