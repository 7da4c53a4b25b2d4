"""DataFrame -> DataFrame building blocks: reshaping, relational steps, versions, graphs, similarity."""
