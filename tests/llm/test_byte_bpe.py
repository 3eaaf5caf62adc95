import base64
import os
import random
import sys

import pytest
import regex
import tiktoken

from topicmill.llm.byte_bpe import SPLIT, encoded, load_bpe, map_tokens, told_apart_differently

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def bpe():
    with open(RANKS, "rb") as f:
        return load_bpe(f.read())


def odd_texts():
    rng = random.Random(11)
    chars = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    return ["", " ", "a", "   b  \n\n c\t", "<|endoftext|> it's we'll", "x" * 3000, "ab" * 200 + "é" * 90, "漢字かな" * 50,
            "\x1c\x1d \x85\xa0  a᠎ b​", *("".join(rng.choices(chars[:3000], k=80)) for _ in range(300)),
            *(" ".join("".join(rng.choices("etaoin shrdlu", k=rng.randint(1, 150))) for _ in range(20)) for _ in range(100)),
            " ".join(chars[:60_000])]


def test_tokens_equal_the_public_library_and_decode_to_the_text(library, bpe):
    texts = odd_texts()
    for text, ids in zip(texts, bpe.encode(texts)):
        assert ids == library.encode_ordinary(text), text[:80]
        assert bpe.decode(ids) == text.encode()
    assert bpe.count(texts) == list(map(len, bpe.encode(texts)))


def test_every_row_is_encoded(spark, small_dir, library):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id", "text", "'clash' as tokens")
    docs = docs.union(spark.sql("select null, null, null union all select 7, '', ''"))
    texts = {r.doc_id: r.text for r in docs.where("text <> ''").collect()}
    got = encoded(docs, RANKS).collect()
    assert len(got) == docs.count()
    assert all(r.tokens == library.encode_ordinary(texts[r.id]) for r in got if r.id in texts and r.tokens)
    counts = map_tokens(docs, RANKS, "n int", lambda _, tokens: (len(tokens),)).collect()
    assert sorted(r.n for r in counts) == sorted(len(r.tokens) for r in got)
    assert encoded(docs.limit(0), RANKS).collect() == []


def test_pieces_are_those_of_the_documented_pattern(small_dir, spark, bpe):
    known = regex.compile(SPLIT)
    assert not any(c.isascii() for c in told_apart_differently())
    every = "".join(chr(c) for c in range(0x11000) if not 0xD800 <= c < 0xE000)
    texts = [every, every[::-1], " ".join(every), "it's 'twas we'll 'd ''s  x\x1c \u2003y\n \n", "²½Ⅷ3a b_c"]
    texts += [every.translate(dict.fromkeys(map(ord, told_apart_differently()))), *every]
    texts += [r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    for text in texts:
        assert bpe.split(text) == known.findall(text)
