"""Run one load: any source into any target.

Order of work: read the source lazily, read the stored mark, select the batch,
check the schema against the target (aborting before any write), write through
a staging step, publish, then save the new mark and record the run.

The batch's row count and largest key are observed *during the write* (one
scan), so the saved mark always comes from exactly the rows that were written.
The mark is saved only after the publish succeeded; a crash in between replays
the batch, which appends under a name derived from its starting mark and so
adds only what the crashed attempt had not published, and which upserts
idempotently.
"""

from __future__ import annotations

import logging
import time
import uuid
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quayside.functions.columns import align_to_schema
from quayside.functions.marks import exact, mark_literal, mark_text, mark_type_for
from quayside.functions.ranking import rank_columns, top_per_key
from quayside.operators.incremental import incremental_filter
from quayside.operators.merge import merge_into, parse_key_list
from quayside.operators.schema import SchemaPlan, plan_schema
from quayside.session import new_work_dir
from quayside.sinks import csv as csv_sink
from quayside.sinks import fs
from quayside.sinks import jdbc as jdbc_sink
from quayside.sinks import parquet as pq
from quayside.sinks import versioned
from quayside.sinks.parquet import PublishHooks
from quayside.sources import csv_files
from quayside.sources import jdbc as jdbc_source
from quayside.sources.files import read_parquet, read_partitioned
from quayside.sources.query import query_source
from quayside.state.history import FAILED, SUCCESS, RunHistory
from quayside.state.watermarks import StateError, WatermarkStore

log = logging.getLogger("quayside.runner")

SOURCE_KINDS = ("parquet", "partitioned_parquet", "csv", "jdbc", "query", "frame")
TARGET_KINDS = ("parquet", "csv", "jdbc")
# How the rows of file targets are written and read.
FILES = {"parquet": pq.ParquetFiles, "csv": csv_sink.CsvFiles}
MODES = ("overwrite", "append", "upsert")
NO_MARK = "none"
MAX_SAMPLE_ROWS = 100_000


class LoadError(RuntimeError):
    pass


@dataclass
class Source:
    kind: str
    path: str | None = None
    url: str | None = None
    table: str | None = None
    query: str | None = None
    views: dict[str, DataFrame] | None = None
    frame: DataFrame | None = None
    incremental_key: str | None = None
    lookback_window: str | None = None
    schema: StructType | None = None
    options: dict = field(default_factory=dict, repr=False)  # may hold a password

    def read(self, spark: SparkSession) -> DataFrame:
        if self.kind not in SOURCE_KINDS:
            raise LoadError(f"unsupported source type {self.kind!r}")
        if self.kind == "frame":
            return self.frame
        if self.kind == "query" or (self.query and self.kind != "jdbc"):
            return query_source(spark, self.query, self.views)
        if self.kind == "jdbc":
            return jdbc_source.read_jdbc(spark, self.url, table=self.table, query=self.query, **self.options)
        if not self.path:
            raise LoadError(f"a {self.kind} source needs a path")
        if self.kind == "parquet" and self.options.get("versioned"):
            return versioned.read_version(spark, self.path)
        if self.kind == "parquet":
            return read_parquet(spark, self.path)
        if self.kind == "partitioned_parquet":
            return read_partitioned(spark, self.path)
        return csv_files.read_csv(spark, self.path, self.schema, sep=self.options.get("sep"))


@dataclass
class Target:
    kind: str
    path: str | None = None
    url: str | None = None
    table: str | None = None
    mode: str = "append"
    compression: str | None = "zstd"
    unique_key: str | None = None
    schema_evolution: str | None = None
    partition_by: dict[str, Callable[[DataFrame], Column]] | None = None
    rank_by: list[str] | None = None
    # Upsert only: keep a stored row loaded from this source (its last rank_by
    # column set) when it ranks above the batch row, e.g. under a look-back.
    keep_higher_ranked: bool = False
    options: dict = field(default_factory=dict, repr=False)  # may hold a password

    @property
    def name(self) -> str:
        return self.path or self.table or "target"


@dataclass
class RunOptions:
    full_refresh: bool = False
    compute_counts: bool = True
    sample_rows: int | None = 50
    compute_summary: bool = False
    schema_evolution: str | None = None
    # Optional upper bounds on the incremental key, as text of the key's type:
    # ``until`` is inclusive, ``before`` exclusive.  With ``until_is_mark`` the
    # bound itself is saved as the new mark (a bounded window that is done).
    until: str | None = None
    before: str | None = None
    until_is_mark: bool = False


@dataclass
class LoadResult:
    pipeline: str
    status: str
    rows: int | str
    new_mark: object
    mark_saved: bool
    preview: DataFrame | None
    summary: DataFrame | None
    plan: SchemaPlan | None
    duration_s: float
    warnings: list[str] = field(default_factory=list)
    timings: dict = field(default_factory=dict)

    @property
    def rows_per_s(self) -> float:
        """Rows written per second of the whole run; 0 when not measurable."""
        return self.rows / self.duration_s if isinstance(self.rows, int) and self.duration_s > 0 else 0.0


def _existing_schema(spark: SparkSession, target: Target) -> StructType | None:
    if target.kind in ("parquet", "csv"):
        if not pq.target_exists(spark, target.path):
            return None
        schema = pq.read_table(spark, target.path, FILES[target.kind]).schema
        if target.partition_by:
            schema = StructType([f for f in schema.fields if f.name not in target.partition_by])
        return schema
    return jdbc_sink.table_schema(spark, target.url, target.table, **target.options)


class KeyBuckets(dict):
    """Partition columns that follow from the key alone, so a key never moves."""


def key_buckets(keys: list[str], buckets: int, name: str = "key_bucket") -> dict:
    """``Target.partition_by`` for a large upsert target: a hash bucket of the
    key, so an upsert reads and rewrites only the buckets its keys fall in."""
    return KeyBuckets({name: lambda df: F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(buckets)).cast("int")})


def _with_partitions(df: DataFrame, target: Target) -> DataFrame:
    if not target.partition_by:
        return df
    return df.select("*", *[fn(df).alias(name) for name, fn in target.partition_by.items()])


def _write(spark: SparkSession, name: str, batch: DataFrame, target: Target, plan: SchemaPlan,
           mode: str, batch_name: str, key: str | None, hooks: PublishHooks, scratch: list[str],
           loaded: Callable[[], jdbc_sink.Loaded | None]) -> None:
    parts = list(target.partition_by) if target.partition_by else None
    files = FILES.get(target.kind)
    if mode in ("overwrite", "append"):
        aligned = _with_partitions(align_to_schema(batch, plan.out_schema), target)
        if target.kind == "parquet" and target.options.get("versioned"):
            if mode != "overwrite":
                raise LoadError("versioned object-store targets support overwrite only")
            hooks.fire_before(target.path)
            versioned.write_version(aligned, target.path, target.compression)
            hooks.fire_after(target.path)
        elif target.kind in FILES:
            if mode == "overwrite":
                pq.write_overwrite(aligned, target.path, target.compression, parts, hooks, files)
            else:
                pq.write_append(aligned, target.path, target.compression, batch_name, parts, hooks, files)
        else:
            # A database write takes more than one pass (value checks, then the
            # parallel insert): materialise the batch first so the observed
            # metrics fire on one complete scan and retries re-read staged files.
            staged_batch = new_work_dir(spark, f"batch-{name}")
            scratch.append(staged_batch)
            aligned.write.mode("overwrite").parquet(staged_batch)
            jdbc_sink.write_table(spark.read.parquet(staged_batch), target.url, target.table, mode, plan,
                                  hooks=hooks, loaded=loaded() if mode == "append" else None, **target.options)
        return
    keys = parse_key_list(target.unique_key)
    if not keys:
        raise LoadError(f"upsert into {target.name!r} needs unique_key")
    rank_by = target.rank_by if target.rank_by is not None else ([key] if key else [])
    # Materialise the batch once in the shared work area: the observed metrics
    # fire on this single write, and every later step reads the same rows.
    staged_batch = new_work_dir(spark, f"batch-{name}")
    scratch.append(staged_batch)
    batch.write.mode("overwrite").parquet(staged_batch)
    staged = spark.read.parquet(staged_batch)
    top = top_per_key(staged, keys, rank_by, join_keys=target.kind in FILES)
    if target.kind == "jdbc":
        jdbc_sink.write_table(align_to_schema(top, plan.out_schema), target.url, target.table, "upsert",
                              plan, keys=keys, hooks=hooks, **target.options)
        return
    exists = pq.target_exists(spark, target.path)
    old = pq.read_table(spark, target.path, files) if exists else None
    keep = None
    if target.keep_higher_ranked and rank_by:
        keep = {"keep_higher": rank_columns(staged, keys, rank_by), "rank_by": rank_by}
    if not parts:
        pq.write_overwrite(merge_into(old, top, keys, plan.out_schema, **(keep or {})), target.path,
                           target.compression, None, hooks, files)
        return
    top_p = _with_partitions(top, target)
    out_schema = StructType(list(plan.out_schema.fields)
                            + [StructField(p, top_p.schema[p].dataType, True) for p in parts])
    receiving = top_p.select(*parts)
    if old is not None and not isinstance(target.partition_by, KeyBuckets):
        incoming = top.select(*[F.col(f"`{k}`").alias(f"__in_{i}") for i, k in enumerate(keys)])
        same = [F.col(f"`{k}`").eqNullSafe(F.col(f"__in_{i}")) for i, k in enumerate(keys)]
        holding = old.join(incoming, same, "left_semi").select(*parts)
        receiving = receiving.unionByName(holding)
    # Partition values only (bounded by the partitioning, never by row count).
    affected = [tuple(r) for r in receiving.distinct().collect()]
    old_part = None if old is None else old.where(pq.partition_filter(parts, affected))
    merged = merge_into(old_part, top_p, keys, out_schema, **(keep or {}))
    pq.write_partitions(merged, target.path, parts, affected, target.compression, hooks, files)


def run_load(spark: SparkSession, name: str, source: Source, target: Target,
             state: WatermarkStore | None = None, history: RunHistory | None = None,
             options: RunOptions | None = None, hooks: PublishHooks | None = None) -> LoadResult:
    """Run one load and return its result; failures are recorded, then raised."""
    options = options or RunOptions()
    hooks = hooks or PublishHooks()
    start = time.perf_counter()
    warnings: list[str] = []
    scratch: list[str] = []
    try:
        if target.kind not in TARGET_KINDS:
            raise LoadError(f"unsupported target type {target.kind!r}")
        mode = target.mode
        if mode not in MODES:
            raise LoadError(f"unsupported mode {mode!r}")
        if target.kind in ("parquet",):
            pq.check_codec(target.compression)
        if options.sample_rows is not None and not 1 <= options.sample_rows <= MAX_SAMPLE_ROWS:
            raise LoadError(f"sample_rows must lie in 1..{MAX_SAMPLE_ROWS}")
        key = source.incremental_key
        if key and not name:
            raise LoadError("an incremental load needs a pipeline name")
        if key and state is None:
            raise LoadError("an incremental load needs a state store")
        df = source.read(spark)
        stored = None
        if key and not options.full_refresh:
            stored = state.read(name)
            if stored is not None and stored.status == "unreadable":
                raise StateError(f"stored mark of {name!r} cannot be read: {stored.text!r} ({stored.mark_type})")
            if target.kind == "jdbc" and mode == "append":
                reached = stored.text if stored is not None and stored.usable else NO_MARK
                committed = jdbc_sink.last_load(spark, target.url, target.table, name, **target.options)
                if committed is not None and committed.start == reached:
                    # The last run died after its rows were committed and before its mark was saved.
                    state.save(name, committed.mark, committed.mark_type)
                    stored = state.read(name)
        old_mark = (mark_literal(stored.text, stored.mark_type, df.schema[key].dataType)
                    if stored is not None and stored.usable else None)
        if options.full_refresh and mode == "append":
            warnings.append("full refresh with append adds the whole source to the existing target")
            log.warning(warnings[-1])
        if mode == "overwrite" and key and not options.full_refresh and old_mark is not None:
            warnings.append("incremental run in overwrite mode leaves only the new batch in the target")
            log.warning(warnings[-1])
        batch = incremental_filter(df, key, old_mark, source.lookback_window)
        if key and options.until is not None:
            batch = batch.where(F.col(f"`{key}`") <= F.lit(options.until).cast(df.schema[key].dataType))
        if key and options.before is not None:
            batch = batch.where(F.col(f"`{key}`") < F.lit(options.before).cast(df.schema[key].dataType))

        evolution = options.schema_evolution or target.schema_evolution
        plan = plan_schema(batch.schema, _existing_schema(spark, target), mode, evolution, target.name)
        if plan.dropped:
            warnings.append(f"dropped source columns absent from the target: {plan.dropped}")
            log.warning(warnings[-1])

        preview = batch.limit(options.sample_rows) if options.sample_rows else None
        summary = None
        if options.compute_summary:
            from quayside.operators.profile import profile_columns
            summary = profile_columns(batch)

        obs = Observation(f"load-{uuid.uuid4().hex[:8]}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if key:
            metrics.append(exact(F.max(F.col(f"`{key}`")), df.schema[key].dataType).alias("new_mark"))
        observed = batch.observe(obs, *metrics)
        start_text = stored.text if stored is not None and stored.usable else NO_MARK
        # Only an incremental batch can be replayed; any other load adds all its rows each time.
        batch_name = (f"{name}|{start_text}|{source.lookback_window or ''}|{mode}" if key and not options.full_refresh
                      else uuid.uuid4().hex)
        write_start = time.perf_counter()

        def loaded() -> jdbc_sink.Loaded | None:
            mark = obs.get.get("new_mark") if key and not options.full_refresh else None
            return None if mark is None else jdbc_sink.Loaded(name, start_text, mark_text(mark), mark_type_for(df.schema[key].dataType))

        _write(spark, name, observed, target, plan, mode, batch_name, key, hooks, scratch, loaded)
        got = obs.get
        rows = int(got["rows"])
        new_mark = got.get("new_mark") if key else None
        write_s = time.perf_counter() - write_start

        saved = False
        if key and options.until_is_mark and options.until is not None:
            bound = spark.range(1).select(
                exact(F.lit(options.until).cast(df.schema[key].dataType), df.schema[key].dataType).alias("m")).first()["m"]
            new_mark = bound if new_mark is None else max(new_mark, bound)
        if key and new_mark is not None:
            if source.lookback_window and stored is not None and stored.usable:
                previous = spark.range(1).select(exact(old_mark, df.schema[key].dataType).alias("m")).first()["m"]
                new_mark = max(new_mark, previous) if previous is not None else new_mark
            state.save(name, mark_text(new_mark), mark_type_for(df.schema[key].dataType))
            saved = True
        duration = time.perf_counter() - start
        reported = rows if options.compute_counts else "N/A"
        if history is not None:
            history.record(name, reported, duration, SUCCESS)
        timings = {"prepare_s": round(write_start - start, 4), "write_s": round(write_s, 4),
                   "total_s": round(duration, 4)}
        return LoadResult(name, SUCCESS, reported, new_mark, saved, preview, summary, plan, duration, warnings,
                          timings)
    except Exception:
        if history is not None:
            try:
                history.record(name or "default", 0, time.perf_counter() - start, FAILED)
            except Exception as exc:
                log.error("could not record the failed run: %s", exc)
        raise
    finally:
        # Staged copies of the batch were made by this run; the target no longer needs them.
        for path in scratch:
            fs.delete(spark, path)
