"""Tests for the per-worker leaf table cache reused across batches of Shapley values."""

import numpy as np

from nextbuy.models import shapley
from nextbuy.workspace import Workspace


def test_reuses_cached_tables_when_model_exceeds_cache_limit(
    spark, config, monkeypatch
):
    _, model = Workspace(spark, config).registry.load_pinned()
    batch = np.random.default_rng(0).uniform(0, 50, (len(model.encoder.slots), 5))
    expected = shapley.shapley_values(model, batch)

    cache_misses = []
    build_table = shapley._leaf_table
    cache = shapley._LeafTableCache()
    monkeypatch.setattr(shapley, "MAX_KEPT_BYTES", 20_000)
    monkeypatch.setattr(shapley, "_kept_tables", lambda _: cache)
    monkeypatch.setattr(
        shapley,
        "_leaf_table",
        lambda shares: cache_misses.append(shares) or build_table(shares),
    )
    shapley.shapley_values(model, batch)
    cache_misses.clear()
    assert np.array_equal(shapley.shapley_values(model, batch), expected)
    assert cache_misses and cache and cache.keys().isdisjoint(cache_misses)
    assert sum(table.nbytes for table in cache.values()) <= 20_000
