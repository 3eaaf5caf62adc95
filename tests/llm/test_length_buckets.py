from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from topicmill.llm.length_buckets import best_boundaries, packed


def test_boundaries_have_the_least_padding_of_all_choices():
    rng = np.random.default_rng(5)
    for buckets in (1, 2, 3, 12):
        counts, longest = rng.integers(1, 50, 9), np.sort(rng.choice(400, 9, replace=False))
        cost = lambda ends: sum(c * min(e for e in ends if e >= n) for c, n in zip(counts, longest))
        choices = [c + (longest[-1],) for k in range(min(buckets, 9)) for c in combinations(longest[:-1], k)]
        ends = best_boundaries(counts, longest, buckets)
        assert len(ends) <= buckets and cost(ends) == min(map(cost, choices))


def test_boundaries_among_many_lengths_equal_a_full_search():
    rng = np.random.default_rng(7)
    for n in (1, 2, 37, 300):
        counts, longest = rng.integers(1, 50, n), np.sort(rng.choice(90_000, n, replace=False))
        before = np.concatenate(([0], np.cumsum(counts)))
        cost = [0] + [np.inf] * n
        for _ in range(6):
            cost = [0] + [min(cost[j] + (before[i] - before[j]) * longest[i - 1] for j in range(i)) for i in range(1, n + 1)]
        ends = np.array(best_boundaries(counts, longest, 6))
        assert (counts * ends[np.searchsorted(ends, longest)]).sum() == cost[n]


def test_long_lengths_are_told_apart_exactly(spark):
    docs = spark.createDataFrame([(n,) for n in (10_000, 10_001, 10_002, 10_003)], "n long")
    assert all(r.padded_length == r.n for r in packed(docs, F.col("n"), 4, 65_536).collect())


def test_batches_keep_the_budget_and_every_document(spark):
    rows = [(i, i * i % 700) for i in range(1500)] + [(None, None), (5, 25), (5, 25), (9000, 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, words int").withColumn("batch", F.lit("clash"))
    got = packed(docs, F.col("words"), 5, 4096).collect()
    assert len(got) == len(rows)
    batches, slots = {}, {}
    for r in got:
        assert r.length == (r.words or 0) <= r.padded_length
        batches.setdefault((r.bucket, r.batch), []).append(r.padded_length)
        slots.setdefault(r.bucket, []).append(r.slot)
    assert all(len(b) == 1 or sum(b) <= 4096 for b in batches.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) <= 5
    assert packed(docs.limit(0), F.col("words"), 5, 4096).collect() == []
