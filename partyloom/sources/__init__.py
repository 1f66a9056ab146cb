"""Readers for exports (CSV files, raw landed lines and stored tables) and for incrementally updated tables."""
