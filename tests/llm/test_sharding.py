import numpy as np
from pyspark.sql import functions as F

from topicmill.llm import sharding
from topicmill.llm.sharding import minimax_cuts, size_balanced_shards


def smallest_largest_shard(sizes, shards):
    """Dynamic programming over all contiguous partitions."""
    edges = np.concatenate(([0], np.cumsum(sizes)))
    best = edges[1:].astype(float)
    for _ in range(shards - 1):
        best = np.array([min([best[j]] + [max(best[i], edges[j + 1] - edges[i + 1]) for i in range(j)])
                         for j in range(len(sizes))])
    return int(best[-1])


def test_cuts_are_minimax_also_when_blocks_must_be_split(spark, monkeypatch):
    monkeypatch.setattr(sharding, "START_BITS", 3)
    monkeypatch.setattr(sharding, "REFINE_BITS", 2)
    rng = np.random.default_rng(3)
    for shards, n in ((1, 5), (4, 60), (7, 150), (5, 3)):
        keys = np.sort(rng.integers(-1 << 62, 1 << 62, n) * 2 + 1)
        sizes = (rng.pareto(1.5, n) * 20 + 1).astype(int)
        groups = spark.createDataFrame([(int(k), int(s)) for k, s in zip(keys, sizes)], "key long, size long")
        cuts = minimax_cuts(groups, shards)
        shard = np.searchsorted(cuts, keys, "right")
        assert shard.max() < shards
        assert max(np.bincount(shard, sizes)) == smallest_largest_shard(sizes, shards)


def shards_of(spark, rows, n):
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    return size_balanced_shards(docs, n, size, F.coalesce("text", F.lit(""))).collect()


def test_equal_texts_stay_together_and_slots_have_no_gaps(spark):
    rows = [(i, f"text {i % 301} " * (i % 301 % 9), "x") for i in range(900)]
    rows += [(None, None, None), (7, "", None), (7, "", None), (1000, "long " * 4000, None)]
    rows += [(2000 + i, "the same text in a third of all rows", None) for i in range(500)]
    got = shards_of(spark, rows, 6)
    assert len(got) == len(rows)
    by_text, slots, sizes = {}, {}, {}
    for r in got:
        by_text.setdefault(r.text or "", set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] = sizes.get(r.shard, 0) + len(r.text or "") + 8
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) == set(range(6))
    alone = max(sizes.values())
    rest = sorted(sizes.values())[:-2]
    assert alone <= 28_000 and max(rest) < 1.2 * min(rest)


def test_empty_and_tiny_tables(spark):
    assert shards_of(spark, [], 4) == []
    assert [(r.shard in range(4), r.slot) for r in shards_of(spark, [(1, None, None)], 4)] == [(True, 0)]
