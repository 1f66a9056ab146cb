"""General-purpose DataFrame operators that keep work distributed across the cluster under heavy key skew."""
