"""What scoring takes in memory beside the texts."""

from __future__ import annotations

import tracemalloc

import numpy as np

from crease.llm.quality import FILTERED_AT_ONCE, ByteNetwork


def test_scoring_takes_little_memory_and_borders_of_parts_do_not_matter(monkeypatch):
    """The text is made up for the test: random letters."""
    network = ByteNetwork.fresh(3, 0.5)
    data = np.random.default_rng(1).integers(97, 123, 8 * FILTERED_AT_ONCE, dtype=np.uint8)
    borders = np.array([0, 1000, 1000, len(data)])
    tracemalloc.start()
    scores = network.score(data, borders)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 * len(data)
    monkeypatch.setattr("crease.llm.quality.FILTERED_AT_ONCE", 2 * len(data))
    assert np.allclose(scores, network.score(data, borders), atol=1e-6)
