"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicmill.session import scratch_path

# Null ids sort before every other id; joins then need no null handling.
NULL_ID = -(1 << 63)

# Rows whose results ``map_rows`` holds as Python objects at a time.
ROWS_AT_ONCE = 512

# Rows that one task numbers at a time in ``with_slots``.
SLOT_CHUNK_ROWS = 200_000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def id_or_lowest(name: str) -> Column:
    """A 64-bit id column with nulls replaced by the lowest id."""
    return F.coalesce(F.col(name).cast("long"), F.lit(NULL_ID))


def real_id(column: Column) -> Column:
    """Undo ``id_or_lowest``."""
    return F.when(column != NULL_ID, column)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written table.

    Work behind the table is neither repeated by later jobs nor lost with an executor.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, schema: str,
             rows: Callable[[pa.RecordBatch], Iterator[tuple] | list[tuple]]) -> DataFrame:
    """Apply ``rows`` (record batch in, tuples out) to ``df``, at most ``ROWS_AT_ONCE`` rows at a time."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(lo, ROWS_AT_ONCE) for b in batches for lo in range(0, b.num_rows, ROWS_AT_ONCE)):
            columns = list(zip(*rows(batch))) or [()] * len(arrow)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def with_slots(df: DataFrame, group: str, order: str, slot: str) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... in order of a hash of ``order``, which is unique.

    No task sorts a whole group: ranges of the hash form chunks of about ``SLOT_CHUNK_ROWS``
    rows, and a chunk starts where the earlier chunks of its group end.  Only
    ``group`` and ``order`` are numbered; the other columns join them afterwards.  ``df`` should
    be a written table, since it is read several times.
    """
    bits = (df.count() // SLOT_CHUNK_ROWS).bit_length()
    hashed = F.xxhash64(order)
    dealt = df.select(group, order, hashed.alias("__hash"), (F.shiftright(hashed, 64 - bits) if bits else F.lit(0)).alias("__chunk"))
    before = Window.partitionBy(group).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(group, "__chunk").agg(F.count("*").alias("__n"))
              .select(F.col(group).alias("__slot_group"), F.col("__chunk").alias("__slot_chunk"),
                      F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    inside = Window.partitionBy(group, "__chunk").orderBy("__hash", order)
    slots = (dealt.withColumn("__rank", F.row_number().over(inside) - 1)
             .join(starts, (F.col(group) == F.col("__slot_group")) & (F.col("__chunk") == F.col("__slot_chunk")))
             .select(order, (F.col("__start") + F.col("__rank")).cast("long").alias(slot)))
    return df.drop(slot).join(slots, order)
