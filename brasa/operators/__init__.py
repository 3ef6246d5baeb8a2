"""DataFrame -> DataFrame operators: column contracts, deduplication, ranking, graphs, sketches."""
