"""Change data capture: apply the organization change feed and propagate changes to the master."""
