"""Intermediate results of each extract step on a stored export, for tracing record lineage."""
