import os

from pyspark.sql import functions as F

from topicmill.operators.corpus import clean_corpus, quarantine_part
from topicmill.sources.tables import read_table
from topicmill.streaming.ingest import checked_table_path, ingest_posts_stream


def _write_chunks(spark, posts, folder, n):
    rows = posts.orderBy("ingested_at", "doc_id").collect()
    step = -(-len(rows) // n)
    for i in range(n):
        part = rows[i * step:(i + 1) * step]
        if part:
            spark.createDataFrame(part, posts.schema).coalesce(1).write.mode("overwrite").parquet(
                os.path.join(folder, f"chunk-{i:03d}"))


def test_stream_ingest_survives_restart(spark, small_dir, scratch):
    posts = read_table(spark, small_dir, "posts")
    groups = read_table(spark, small_dir, "newsgroups")
    staging = os.path.join(scratch, "staging")
    _write_chunks(spark, posts, staging, 4)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    chunks = sorted(os.listdir(staging))
    tables, ckpt = os.path.join(scratch, "tables"), os.path.join(scratch, "ckpt")

    def deliver(names):
        for name in names:
            f = [x for x in os.listdir(os.path.join(staging, name)) if x.endswith(".parquet")][0]
            os.link(os.path.join(staging, name, f), os.path.join(source, f"{name}.parquet"))

    deliver(chunks[:2])
    ingest_posts_stream(spark, source, groups, tables, ckpt)
    deliver(chunks[2:])
    # a re-delivered copy of an earlier file must not duplicate posts
    first = [x for x in os.listdir(os.path.join(staging, chunks[0])) if x.endswith(".parquet")][0]
    os.link(os.path.join(staging, chunks[0], first), os.path.join(source, "again.parquet"))
    streamed = ingest_posts_stream(spark, source, groups, tables, ckpt)
    batch, _ = clean_corpus(posts, groups)
    cols = batch.columns
    assert streamed.count() == streamed.select("doc_id").distinct().count()
    assert sorted(streamed.select(*cols).collect()) == sorted(batch.select(*cols).collect())
    _, batch_quarantine = clean_corpus(posts, groups)
    quarantine = quarantine_part(spark.read.parquet(checked_table_path(tables)))
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    assert sorted(quarantine.collect()) == sorted(batch_quarantine.collect())
