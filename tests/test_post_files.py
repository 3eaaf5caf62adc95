import datetime as dt
import json

from topicmill.plans.corpus_jobs import ingest_post_files
from topicmill.sources.tables import read_table

# a made-up post with everything that formats like to change, and its neighbours, one deliberately broken
TEXT = ' He said "no\\n", \\ then:\n\r\n\t"quote", é漢 '
TIME = "2026-01-05T10:20:30.123456Z"


def test_texts_come_back_unchanged_and_broken_records_are_set_aside(spark, small_dir, scratch):
    groups = read_table(spark, small_dir, "newsgroups")
    group = groups.orderBy("newsgroup").first().newsgroup
    post = {"doc_id": 1, "message_id": "<a>", "split": "train", "newsgroup": group, "posted_at": None, "ingested_at": TIME, "text": TEXT}
    rows = [post, post, post | {"doc_id": 3, "text": ""}, post | {"doc_id": 4, "text": "last"}]
    with open(f"{scratch}/a.json", "w", newline="") as f:
        lines = [json.dumps(r) for r in rows]
        f.write("\n".join([lines[0], '{"doc_id": 2, "text": "cut', *lines[1:]]))
    quoted = ["" if v is None else '"' + str(v).replace('"', '""') + '"' for r in rows for v in r.values()]
    records = [",".join(quoted[i:i + 7]) for i in range(0, len(quoted), 7)]
    with open(f"{scratch}/a.csv", "w", newline="") as f:
        f.write("\n".join([",".join(post), records[0], "2", *records[1:]]))
    for kind in ("json", "csv"):
        corpus = {r.doc_id: r for r in ingest_post_files(spark, f"{scratch}/a.{kind}", kind, groups, f"{scratch}/{kind}").collect()}
        assert corpus.keys() == {1, 4} and corpus[1].text == TEXT and corpus[1].posted_at is None
        assert corpus[1].ingested_at.microsecond == 123456 and isinstance(corpus[1].ingested_at, dt.datetime)
        aside = spark.read.parquet(f"{scratch}/{kind}/posts_checked").where("status = 'quarantine'").collect()
        assert sorted((r.reason, (r.raw or "").strip()) for r in aside) == [
            ("empty_text", ""), ("malformed", '{"doc_id": 2, "text": "cut' if kind == "json" else "2")]
