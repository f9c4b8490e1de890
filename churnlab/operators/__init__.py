"""Table operators: latest rows, fused aggregates, feature blocks, profiles, normaliser."""
