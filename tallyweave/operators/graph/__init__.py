"""Analysis of the undirected friend graph, which may be skewed by hubs adjacent to a large fraction of all nodes."""
