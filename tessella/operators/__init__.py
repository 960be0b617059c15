"""DataFrame operators: facets, ordered sequences, seeded sampling, model tuning and metrics."""
