"""DataFrame-in, DataFrame-out operators of the clustering pipeline."""
