from topicmill.llm import common


def test_slots_are_shuffled_alike_whatever_the_chunk_size(spark, monkeypatch):
    rows = common.saved(spark.range(4000).selectExpr("id", "if(id % 3 = 0, 'a', 'b') g", "'taken' slot"), "slots")
    orders = []
    for chunk in (10, 700, 200_000):
        monkeypatch.setattr(common, "SLOT_CHUNK_ROWS", chunk)
        got = common.with_slots(rows, "g", "id", "slot").collect()
        orders.append(sorted((r.g, r.slot, r.id) for r in got))
    assert orders[0] == orders[1] == orders[2]
    for group in "ab":
        slots, ids = zip(*((slot, i) for g, slot, i in orders[0] if g == group))
        assert slots == tuple(range(len(slots))) and ids != tuple(sorted(ids))
