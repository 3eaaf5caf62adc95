"""All turns here are made up for the tests, their faults included."""

import hashlib
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from topicmill.llm import conversation_repair
from topicmill.llm.conversation_repair import (BLANK, DUPLICATE, SOUND, TRUNCATED, conversation_faults, parsed, repair_digests,
                                               turn_span, with_repaired_turns)

SOUND_ROLES = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """The least (cost, audit) over all edits with up to three insertions in each place."""
    best = []
    options = []
    for initial, fault in turns:
        edits = [(2, "D", "")]
        if fault not in (BLANK, DUPLICATE):
            more = 5 * (fault == TRUNCATED)
            edits += [(more, "K", initial), (more + 1, "R", "u"), (more + 1, "R", "a")]
        options += [[(5 * len(i), "I" * len(i), i) for i in ("", "u", "a", "ua", "au")], edits]
    options.append([(5 * len(i), "I" * len(i), i) for i in ("", "u", "a", "ua", "au")])
    for choice in product(*options):
        if SOUND_ROLES.fullmatch("".join(c[2] for c in choice)):
            best.append((sum(c[0] for c in choice), "".join(c[1] for c in choice)))
    return min(best)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suax"), st.sampled_from([SOUND, SOUND, BLANK, DUPLICATE, TRUNCATED])), min_size=1, max_size=3))
def test_edits_are_the_cheapest_of_all(turns):
    cell = parsed([turn_span(None, *t) for t in turns]).cell[conversation_repair.START]
    assert min(cell[q] for q in conversation_repair.COMPLETE if q in cell) == cheapest(turns)


TURNS = [
    (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 2, "user", "So?"), (1, 2, "user", "So?"), (1, 5, "assistant", "Yes!"),
    (2, 0, "system", "Be kind."), (2, 1, "user", "One."), (2, 2, "user", "Two."), (2, 3, "user", "Three."), (2, 4, "assistant", " \n"),
    (3, None, None, None), (None, 1, "user", "Who?"), (None, None, "user", "Me."), (4, 7, "tool", "4 degrees.")]
SCHEMA = "conv_id long, turn long, role string, text string"


def expected(spark):
    return {1: (2, 0, 1, 0, 1, 2, "KKKDK", "user:Hi.\nassistant:Hello.\nuser:So?\nassistant:Yes!"),
            2: (0, 1, 0, 0, 2, 5, "KDKRD", "system:Be kind.\nuser:Two.\nassistant:Three."),
            3: (0, 1, 0, 0, 0, 2, "D", ""), None: (0, 0, 0, 0, 1, 1, "KR", "user:Me.\nassistant:Who?"), 4: (0, 0, 0, 0, 0, 2, "D", ""),
            9: (0, 0, 0, 0, 0, 0, "", "")}


@pytest.mark.parametrize("partitions", [1, 7])
def test_conversations(spark, partitions, monkeypatch):
    monkeypatch.setattr(conversation_repair, "TURNS_AT_ONCE", 2)
    turns = spark.createDataFrame(TURNS, SCHEMA).selectExpr("*", "'taken' id", "'taken' digest", "'taken' fault").repartition(partitions)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 9, None, 9)], "conv_id long")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert {r.conv_id: tuple(r)[1:] for r in repair_digests(turns, ids).collect()} == \
        {i: (*found, sha(text)) for i, (*found, text) in expected(spark).items()}
    rows = sorted(with_repaired_turns(turns).where("id = 1").collect())
    assert [(r.position, r.text) for r in rows] == [(0, "Hi."), (1, "Hello."), (2, "So?"), (3, "Yes!")]


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_faults(none).collect() == [] == with_repaired_turns(none).collect()
    assert repair_digests(none, none).collect() == []


def test_a_long_conversation_is_parsed_in_pieces(spark):
    turns = spark.range(40_000).selectExpr("id div 39999 conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role",
                                           "if(id % 1000 = 500, '', concat(id, '.')) text").repartition(8)
    found = {r.id: r for r in conversation_faults(turns).collect()}[0]
    # a blank user turn goes, and the assistant turn after it, or the one before it
    assert (found.blank, found.illegal, found.gaps, found.duplicate) == (40, 0, 0, 0)
    assert len(found.audit.replace("I", "")) == 39_999
