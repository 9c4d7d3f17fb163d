"""DataFrame operators: deterministic dedup and the three vault loaders."""
