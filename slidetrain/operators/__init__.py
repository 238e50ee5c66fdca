"""DataFrame operators: ordering, windows, embedding joins, batching, splits, sketches, models."""
