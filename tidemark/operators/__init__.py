"""DataFrame operators: validation, normalization, upserts, entities, drift, runs, metrics, listings."""
