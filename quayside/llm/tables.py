"""Reading corpus tables, cutting lineage with written tables, adding columns."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quayside.session import new_work_dir

# Rows sent to a Python worker together, so that it and its executor hold few texts at a time.
ROWS_AT_ONCE = 500
# Keys that hold more than one in HEAVY_KEYS rows, and more than HEAVY_ROWS, are split in joins.
HEAVY_KEYS = 1000
HEAVY_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Later steps then start from files every executor can see, so a lost
    executor costs a re-read, not a recomputation.
    """
    path = f"{new_work_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """``df``, for a join in which both sides grow with the data.

    Spark sends a side that it takes for small to all executors by way of the
    driver.  It judges by estimates, and many such sides in one job fill the
    driver's memory.  This side and its partner are shuffled at any size.
    """
    return df.hint("merge")


def join_spread(rows: DataFrame, values: DataFrame, key: str, by: str, n_rows: int | None = None) -> DataFrame:
    """Inner join with ``values``, which has one row per ``key``, in even tasks.

    A key that many ``rows`` share would send them all to one task.  The rows of
    such keys are dealt by the column ``by`` over copies of the key's value.  There
    can be HEAVY_KEYS of these keys at most, so their list is small at any size.
    ``rows`` is read several times; its number of rows spares one reading.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    if n_rows <= HEAVY_ROWS:
        return rows.join(shuffled(values), key)
    limit = max(n_rows / HEAVY_KEYS, HEAVY_ROWS)
    heavy = rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / limit).alias("_copies")).where("_copies > 1")
    if heavy.isEmpty():
        return rows.join(shuffled(values), key)
    copies = F.coalesce("_copies", F.lit(1))
    dealt = rows.join(F.broadcast(heavy), key, "left").withColumn("_copy", F.pmod(F.xxhash64(by), copies)).drop("_copies")
    copied = values.join(F.broadcast(heavy), key, "left").withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1))).drop("_copies")
    return dealt.join(shuffled(copied), [key, "_copy"]).drop("_copy")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def limit_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to ROWS_AT_ONCE rows; a lower setting stays.

    Spark reads the setting when a job starts, so it has to outlast this call.
    """
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= ROWS_AT_ONCE:
        spark.conf.set(BATCH_SETTING, ROWS_AT_ONCE)


def map_batches(df: DataFrame, run: Callable, schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` whose workers give freed memory back when a task ends.

    Workers outlive their tasks, and would keep that memory from the stages that follow.
    """

    def run_and_release(batches):
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # where the C library has it
            trim(0)

    return df.mapInArrow(run_and_release, schema)


def add_columns(df: DataFrame, inputs: Sequence[str], compute: Callable[..., Sequence], new_columns: str) -> DataFrame:
    """``df`` with columns computed from the ``inputs`` columns, batch by batch.

    ``compute`` takes one Arrow array per input and returns one array or list
    per column of the DDL string ``new_columns``.  Columns that ``df`` already
    has under those names are replaced; all others pass through unchanged.  The
    session's Arrow batches are limited to ROWS_AT_ONCE rows from then on.
    """
    limit_batches(df.sparkSession)
    added = StructType.fromDDL(new_columns)
    names = {field.name.lower() for field in added}
    kept = [field for field in df.schema if field.name.lower() not in names]
    places = [df.columns.index(name) for name in inputs]
    keep = [i for i, field in enumerate(df.schema) if field in kept]
    all_names = [field.name for field in [*kept, *added]]
    arrow_types = [to_arrow_type(field.dataType) for field in added]

    def run(batches):
        for batch in batches:
            results = compute(*(batch.column(i) for i in places))
            arrays = [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(results, arrow_types)]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in keep), *arrays], names=all_names)

    return map_batches(df, run, StructType([*kept, *added]))
