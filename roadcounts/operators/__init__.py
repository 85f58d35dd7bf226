"""DataFrame transformations over the traffic tables."""
