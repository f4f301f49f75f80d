"""DataFrame operators of the congestion model."""
