"""DataFrame-to-DataFrame building blocks: tokenize, filter, count, rank, graph, positions, cells."""
