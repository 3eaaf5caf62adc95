import random

import pytest
from pyspark.sql import functions as F

from topicmill.llm import repeated_passages as rp


def brute_force(rows, length):
    """Kept bytes per (id, text), comparing every string with all earlier ones."""
    seen, kept = set(), {}
    for i, text in sorted({(i, t or "") for i, t in rows}):
        text = text.encode()
        gone = bytearray(len(text))
        for s in range(len(text) - length + 1):
            string = text[s:s + length]
            if string in seen:
                gone[s:s + length] = b"\1" * length
            seen.add(string)
        kept[i, text] = bytes(c for c, g in zip(text, gone) if not g)
    return kept


def kept_bytes(docs, length):
    return {(r.doc_id, bytes(r.text or b"")): rp.without_spans(
        bytes(r.text or b""), rp.removed_spans([s.asDict() for s in r.repeated_spans or []], length))
        for r in rp.with_repeated_spans(docs, length).collect()}


def corpus(seed, n=60):
    """Made-up texts with shared passages, edited copies, periodic runs and repeats inside a text."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé ß漢", k=rng.randint(1, 9))) for _ in range(400)]
    prose = lambda k: " ".join(rng.choices(words, k=k))
    passages = [prose(k) for k in (8, 14, 25, 60)]
    texts = []
    for _ in range(n):
        text = prose(rng.randint(0, 60)) + rng.choice(passages + [""]) + prose(rng.randint(0, 30))
        texts += [text, *([text] * rng.choice([0, 0, 0, 3]))]
        if rng.random() < 0.3:
            at = rng.randrange(len(text) + 1)
            texts.append(text[:at] + "#" + text[at + 1:])
    texts += ["a" * 700, "ab" * 300, "a" * 101, "a" * 100, "a" * 99, "", None, passages[3] * 4]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed,length", [(1, 100), (2, 40), (3, 120)])
def test_kept_bytes_equal_brute_force(spark, monkeypatch, seed, length):
    monkeypatch.setattr(rp, "BUFFERED_PIECES", 50)
    rows = corpus(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert kept_bytes(docs, length) == brute_force(rows, length)


def test_crowded_seeds_are_compared_string_by_string(spark, monkeypatch):
    rows = corpus(4, 30)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("repeated_spans", F.lit(1))
    met = rp._meet(rp._scan(docs.select(F.col("doc_id").alias("id"), F.lit(0).cast("long").alias("tag"),
                                        F.coalesce("text", F.lit("")).cast("binary").alias("text")), 100))
    compared = met.where("shape & 127 != 127")
    assert compared.count()
    monkeypatch.setattr(rp, "ALIGNED_PIECES", 3)
    assert kept_bytes(docs, 100) == brute_force(rows, 100)


def test_blocks_do_not_change_the_result(spark, monkeypatch):
    text = " ".join(str(n * n % 9973) for n in range(3000))
    rows = [(1, text), (2, "x" + text[5000:9000]), (2, "x" + text[5000:9000]), (None, text[100:400])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = {(None if i == -1 else i, t): k for (i, t), k in
                brute_force([(-1 if i is None else i, t) for i, t in rows], 100).items()}
    monkeypatch.setattr(rp, "BLOCK_BYTES", 1 << 9)
    assert rp.pieces(text.encode(), 100)[1].sum() == len(text) - 99
    monkeypatch.undo()
    assert kept_bytes(docs, 100) == expected
    assert kept_bytes(docs.limit(0), 100) == {}


def test_different_texts_without_an_id_keep_their_own_spans(spark):
    rng = random.Random(6)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(30))
    shared = prose()
    # texts of one id, each with the shared passage at a place of its own
    texts = ["x" * (i % 90) + f"{i} {prose()}{shared}" for i in range(1500)]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    kept = [k.decode() for k in kept_bytes(docs, 100).values()]
    assert len(kept) == 1500 and sum(shared in k for k in kept) == 1
    originals = {t.split(" ")[0]: t for t in texts}
    # a few bytes before the passage may be equal by chance
    assert all((t := originals[k.split(" ")[0]]).startswith(k) and len(t) - len(k) <= len(shared) + 9 for k in kept)
