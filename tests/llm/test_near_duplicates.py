import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from topicmill.llm.components import components
from topicmill.llm.simhash import fingerprint, near_duplicate_groups, within_radius, without_near_duplicates


def plain_fingerprint(text, shingle_words=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + shingle_words]) for i in range(max(1, len(words) - shingle_words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


ODD_TEXTS = [None, "", " \t\n", "one", "one two", "One TWO", "one two three", "É A\x85b\xa0c d", "x " * 50_000,
             "a b a b a b a b", "naïve\x0bcafé\x0c\x1cend"]


def test_fingerprint_equals_the_definition():
    for text in ODD_TEXTS:
        assert fingerprint(text, 3) % (1 << 64) == plain_fingerprint(text), text


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4])
def test_bit_planes_find_exactly_the_pairs_within_the_radius(max_bits):
    rng = np.random.default_rng(7)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = np.array([c ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False)))
                       for c in centres.repeat(40)], np.uint64)
    bucket = np.sort(rng.integers(0, 5, len(prints)))
    found = {(int(a), int(b)) for x, y in within_radius(prints, bucket, max_bits) for a, b in zip(x, y)}
    expected = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints))
                if bucket[i] == bucket[j] and int(prints[i] ^ prints[j]).bit_count() <= max_bits}
    assert found == expected


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)]
    links += [(300 + i, 300 + (i + 1) % 9) for i in range(9)] + [(5, 5), (7, 200)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    nodes = {n for a, b in links if a != b for n in (a, b)}
    expected = classes(nodes, [(a, b) for a, b in links if a != b])
    assert set(got) == nodes
    assert {frozenset(n for n in nodes if got[n] == r) for r in got.values()} == \
        {frozenset(n for n in nodes if expected[n] == r) for r in expected.values()}


def test_no_links_give_no_components(spark):
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_groups_equal_brute_force(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("component_id", F.lit("clash"))
        texts = dict(docs.select("doc_id", "text").collect())
        prints = {i: plain_fingerprint(t) for i, t in texts.items()}
        ids = sorted(texts)
        expected = classes(ids, [(a, b) for x, a in enumerate(ids) for b in ids[x + 1:]
                                 if (prints[a] ^ prints[b]).bit_count() <= 3])
        rows = near_duplicate_groups(docs).collect()
        assert len(rows) == len(texts)
        assert {r.id: (r.fingerprint % (1 << 64), r.component_id) for r in rows} == \
            {i: (prints[i], expected[i]) for i in ids}


def test_odd_rows_have_defined_groups(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "one two"), (3, "one"), (None, "all alone here now")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    by_id = {r.id: r.component_id for r in got if r.id is not None}
    assert by_id[0] == by_id[1] == by_id[2] == 0
    assert by_id[4] == by_id[5] == 4
    assert {r.component_id for r in got if r.id is None} == {4, None}
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_one_document_of_each_group_stays(spark):
    rows = [(4, "one two", "a"), (2, "one two", "b"), (None, "one two", "c"), (7, "one", "a"), (7, "one", "b"),
            (7, "another text altogether", "c"), (None, "all alone here now", "d"), (None, "and a second one here", "e"), (9, None, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first string")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(repr, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(repr, [
        (2, "one two"), (7, "one"), (7, "another text altogether"), (None, "all alone here now"),
        (None, "and a second one here"), (9, None)]))
    assert without_near_duplicates(docs.limit(0)).collect() == []
