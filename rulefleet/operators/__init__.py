"""DataFrame-in, DataFrame-out operators: catalogs, rollouts, packing, shards, alert state."""
