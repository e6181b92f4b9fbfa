"""Blocks of hashes, as tasks gather them."""

from __future__ import annotations

import tracemalloc
from types import SimpleNamespace

import numpy as np

from chartmart.llm import keyblocks


def test_gathering_takes_little_memory_and_keeps_every_key(monkeypatch):
    monkeypatch.setattr(keyblocks, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 1 << 63, 1000, np.uint64) for _ in range(1200)]
    list(keyblocks.gathered(zip(texts[:1], [0]), 16))  # loads what numpy and Arrow need once
    tracemalloc.start()
    try:
        sent = sum(
            len(keyblocks.planes.expand(keys, np.uint64))
            for rows in keyblocks.gathered(zip(texts, range(1200)), 16)
            for keys in rows["keys"].to_pylist()
        )
        _, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sent == 1_200_000
    assert most < 30_000_000
