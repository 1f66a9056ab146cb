"""Entity resolution: identify duplicate and related organizations."""
