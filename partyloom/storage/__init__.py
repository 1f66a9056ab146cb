"""Path utilities, shared scratch storage, and overwrite sinks."""
