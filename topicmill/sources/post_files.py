"""The post feed as text files: a JSON object per line, or CSV under a header with quoted fields.

Both are read with declared columns.  A record that can't be parsed keeps its raw content and leaves its
neighbours alone.  In CSV a quote inside a field is doubled, a backslash stands for itself, a quoted field may span
lines, and an empty field without quotes is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicmill.sources.tables import POSTS_SCHEMA

RAW = "raw"
TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
OPTIONS = {
    "json": {"timestampFormat": TIMESTAMPS},
    "csv": {"timestampFormat": TIMESTAMPS, "header": "true", "multiLine": "true", "quote": '"', "escape": '"', "enforceSchema": "false"},
}


def read_post_files(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """The posts in the ``json`` or ``csv`` files under ``path``, with ``raw``: the record if it is broken, else null."""
    options = OPTIONS[file_format] | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": RAW}
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in POSTS_SCHEMA) + f", {RAW} string"
    return spark.read.format(file_format).schema(schema).options(**options).load(path)
