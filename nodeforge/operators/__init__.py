"""DataFrame operators: ordering, graph layers, metrics, sampling, molecules, runs."""
