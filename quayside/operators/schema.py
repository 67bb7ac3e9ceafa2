"""Schema handling: describe, compare, and decide how a batch meets its target.

Drift is found by exact, case-sensitive column name.  Settings:

* ``fail``   - new source columns abort the load before anything is written,
               naming them; appending or upserting to a missing target aborts.
* ``evolve`` - new source columns are added after the target's columns, with
               the source's types; older rows read NULL there.
* ``ignore`` - new source columns are dropped from the batch and reported.

Overwrite never aborts on drift: it replaces the schema.  Shared columns always
take the target's type, and values are matched by name, never position.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from quayside.functions.columns import sql_type_name

EVOLUTIONS = ("fail", "evolve", "ignore")
DEFAULT_EVOLUTION = "fail"


class SchemaMismatchError(RuntimeError):
    def __init__(self, target: str, columns: list[StructField]):
        self.columns = columns
        names = [c.name for c in columns]
        super().__init__(f"source has columns {names} that target {target!r} lacks; "
                         "schema_evolution is 'fail' (use 'evolve' to add them, or overwrite)")


class MissingTargetError(RuntimeError):
    pass


@dataclass
class SchemaPlan:
    out_schema: StructType
    added: list[StructField] = field(default_factory=list)
    dropped: list[str] = field(default_factory=list)
    retyped: list[tuple[str, str, str]] = field(default_factory=list)


def plan_schema(source: StructType, target: StructType | None, mode: str,
                evolution: str | None, target_name: str = "target") -> SchemaPlan:
    """How the batch's columns map onto the target's; raises before any write."""
    evolution = evolution or DEFAULT_EVOLUTION
    if evolution not in EVOLUTIONS:
        raise ValueError(f"unknown schema_evolution {evolution!r}")
    if target is None:
        if mode in ("append", "upsert") and evolution == "fail":
            raise MissingTargetError(f"target {target_name!r} does not exist; "
                                     "run once in overwrite mode to create it")
        return SchemaPlan(out_schema=source)
    if mode == "overwrite":
        return SchemaPlan(out_schema=source)
    target_names = set(target.names)
    added = [f for f in source.fields if f.name not in target_names]
    retyped = [(f.name, sql_type_name(f.dataType), sql_type_name(target[f.name].dataType))
               for f in source.fields if f.name in target_names and f.dataType != target[f.name].dataType]
    if added and evolution == "fail":
        raise SchemaMismatchError(target_name, added)
    if evolution == "evolve":
        out = StructType(list(target.fields) + [StructField(f.name, f.dataType, True) for f in added])
        return SchemaPlan(out_schema=out, added=added, retyped=retyped)
    return SchemaPlan(out_schema=target, dropped=[f.name for f in added], retyped=retyped)


def schema_rows(table_name: str, schema: StructType) -> list[tuple]:
    return [(table_name, i + 1, f.name, sql_type_name(f.dataType)) for i, f in enumerate(schema.fields)]


def describe_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: name, 1-based position and type name.

    Only schemas are used (Parquet footers); no rows are read.
    """
    rows = [r for name, df in tables.items() for r in schema_rows(name, df.schema)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def diff_schemas(spark: SparkSession, source: StructType, target: StructType) -> DataFrame:
    """Compare two schemas by exact column name: added, target_only, retyped or same."""
    src = {f.name: (i + 1, sql_type_name(f.dataType)) for i, f in enumerate(source.fields)}
    tgt = {f.name: (i + 1, sql_type_name(f.dataType)) for i, f in enumerate(target.fields)}
    names = list(source.names) + [n for n in target.names if n not in src]
    rows = []
    for name in names:
        s, t = src.get(name), tgt.get(name)
        change = ("added" if t is None else "target_only" if s is None
                  else "retyped" if s[1] != t[1] else "same")
        rows.append((name, s[0] if s else None, t[0] if t else None,
                     s[1] if s else None, t[1] if t else None, change))
    return spark.createDataFrame(rows, "column_name string, source_position int, target_position int, "
                                       "source_type string, target_type string, change string")


def retype_report(source: DataFrame, target: StructType) -> DataFrame:
    """For each shared column whose type differs: how many source values are
    set and how many would not survive the target's type (overflow, lost
    fraction, unreadable text), from one aggregation over the source."""
    from pyspark.sql import functions as F
    items, aggs = [], []
    for i, f in enumerate(source.schema.fields):
        if f.name not in target.names or target[f.name].dataType == f.dataType:
            continue
        c = F.col(f"`{f.name}`")
        as_target = c.try_cast(target[f.name].dataType)
        lossy = c.isNotNull() & (as_target.isNull() | ~as_target.cast(f.dataType).eqNullSafe(c))
        aggs += [F.count(c).alias(f"n{i}"), F.count_if(lossy).alias(f"u{i}")]
        items.append(F.struct(F.lit(f.name).alias("column_name"),
                              F.lit(sql_type_name(f.dataType)).alias("source_type"),
                              F.lit(sql_type_name(target[f.name].dataType)).alias("target_type"),
                              F.col(f"n{i}").alias("rows"), F.col(f"u{i}").alias("unfit_rows")))
    if not items:
        return source.sparkSession.createDataFrame(
            [], "column_name string, source_type string, target_type string, rows bigint, unfit_rows bigint")
    return source.agg(*aggs).select(F.inline(F.array(*items)))


def refused_columns(spark: SparkSession, error: SchemaMismatchError) -> DataFrame:
    """The refusal of a ``fail`` load as rows: each new column and its source type."""
    return spark.createDataFrame([(f.name, sql_type_name(f.dataType)) for f in error.columns],
                                 "column_name string, source_type string")
