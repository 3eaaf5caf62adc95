import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from topicmill.llm.word_runs import lyndon_lengths, run_digests, runs, with_collapsed_runs, word_blocks


def plain_runs(words, times, least):
    """Every maximal stretch with a period, found by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= 2 * period and end > start:
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items() if n >= max(least, times * p))


def plain_lyndon_lengths(words):
    return [next((j - i for j in range(i + 1, len(words)) if words[j:] < words[i:]), len(words) - i) for i in range(len(words))]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40))
def test_lyndon_lengths_equal_the_definition(words):
    assert lyndon_lengths(np.array(words, np.int64)).tolist() == plain_lyndon_lengths(words)


@settings(max_examples=600, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 4), min_size=1, max_size=7), st.integers(1, 7)), max_size=6),
       st.sampled_from([(2, 2), (3, 4), (4, 6)]))
def test_runs_equal_a_search_of_all_periods(parts, limits):
    words = [w for part, times in parts for w in part * times]
    assert [tuple(r) for r in runs(np.array(words, np.int64), *limits)] == plain_runs(words, *limits)


def test_long_runs_take_linear_time():
    words = np.array([0] * 200_000 + [1, 2] * 100_000 + list(range(1000)) * 200, np.int64)
    # the last word of each part may also belong to the next
    assert [r.period for r in runs(words)] == [1, 2, 1000]


def test_words_split_in_blocks_are_the_words_of_the_text(monkeypatch):
    monkeypatch.setattr("topicmill.llm.word_runs.BLOCK_BYTES", 5)
    text = "a bb\x0bcc dd  \n eeeeeeeeeeee f\x1cg ".encode()
    assert [w for block in word_blocks(text) for w in block] == text.split()


@pytest.mark.parametrize("odd", [True, False])
def test_documents(spark, odd):
    texts = [(1, "x " + "go on " * 5 + "stop"), (1, "x " + "go on " * 5 + "stop"), (None, None), (2, ""), (3, " \n"), (4, "a\tb")]
    docs = spark.createDataFrame(texts if odd else [], "doc_id long, text string").selectExpr("*", "'taken' runs", "'taken' id")
    rows = with_collapsed_runs(docs).collect()
    assert [(r.id, [tuple(x) for x in r.runs], r.collapsed) for r in rows] == ([
        (1, [(1, 10, 2)], "x go on stop"), (1, [(1, 10, 2)], "x go on stop"), (None, [], ""), (2, [], ""), (3, [], ""),
        (4, [], "a b")] if odd else [])
    digests = run_digests(docs).collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert [tuple(r) for r in digests[1:4]] == ([
        (1, 1, 1, 10, 2, 5000, sha("1,10,2\n"), sha("x go on stop")), (None, 0, None, None, None, None, sha(""), sha("")),
        (2, 0, None, None, None, None, sha(""), sha(""))] if odd else [])
