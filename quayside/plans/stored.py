"""Run a stored load definition (a ``pipeline_configs`` row) by name.

The definition is validated first, with call-time overrides in place of the
stored options they beat; one breaking any rule is refused before anything
runs.  Relative paths resolve against a base folder, and database endpoints
come from a mapping of connection settings by source or target type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.catalog import check_configs
from quayside.plans.runner import LoadError, LoadResult, RunOptions, Source, Target, run_load
from quayside.sources.object_store import is_object_store, normalise_path
from quayside.state.history import RunHistory
from quayside.state.watermarks import WatermarkStore

OVERRIDABLE = ("full_refresh", "compute_counts", "sample_rows", "compute_summary", "schema_evolution",
               "mode", "compression")


def _resolve(base: str, path: str | None) -> str | None:
    if path is None:
        return None
    if is_object_store(path):
        return normalise_path(path)
    if path.startswith("/") or "://" in path:
        return path
    return f"{base.rstrip('/')}/{path}"


def definition(configs: DataFrame, name: str, overrides: dict | None = None) -> dict:
    """The named definition, overrides applied, and its rule violations (one row)."""
    # An override without a value leaves the stored option; a value of the wrong type becomes NULL.
    given = {k: F.lit(v).try_cast(configs.schema[k].dataType) for k, v in (overrides or {}).items()
             if k in OVERRIDABLE and k in configs.columns and v not in (None, "")}
    named = configs.where(F.col("pipeline") == name).withColumns(given)
    row = named.join(check_configs(named), "pipeline").first()
    if row is None:
        raise LoadError(f"no stored load named {name!r}")
    return row.asDict()


def build(defn: dict, base: str, connections: dict | None = None, overrides: dict | None = None):
    """Source, target and options of a definition, overrides applied."""
    overrides = dict(overrides or {})
    unknown = set(overrides) - set(OVERRIDABLE)
    if unknown:
        raise LoadError(f"cannot override {sorted(unknown)}")
    connections = connections or {}
    stype, ttype = defn["source_type"], defn["target_type"]
    if stype in ("postgres", "snowflake"):
        conn = connections.get(stype) or {}
        source = Source("jdbc", url=conn.get("url"), table=defn["source_object"], query=defn["source_query"],
                        incremental_key=defn["incremental_key"], lookback_window=defn["lookback_window"],
                        options={k: v for k, v in conn.items() if k != "url"})
        if not source.url:
            raise LoadError(f"no connection settings for the {stype} source")
    else:
        source = Source(stype, path=_resolve(base, defn["source_path"]), query=defn["source_query"],
                        incremental_key=defn["incremental_key"], lookback_window=defn["lookback_window"])
    mode = overrides.pop("mode", None) or defn["mode"]
    compression = overrides.pop("compression", None) or defn["compression"]
    if ttype in ("postgres", "snowflake"):
        conn = connections.get(ttype) or {}
        if not conn.get("url"):
            raise LoadError(f"no connection settings for the {ttype} target")
        target = Target("jdbc", url=conn["url"], table=defn["target_table"], mode=mode,
                        unique_key=defn["unique_key"], schema_evolution=defn["schema_evolution"],
                        options={k: v for k, v in conn.items() if k != "url"})
    else:
        target = Target(ttype, path=_resolve(base, defn["target_path"]), mode=mode, compression=compression,
                        unique_key=defn["unique_key"], schema_evolution=defn["schema_evolution"])
    options = RunOptions(sample_rows=int(defn["sample_rows"]), compute_summary=bool(defn["compute_summary"]))
    for key, value in overrides.items():
        setattr(options, key, value)
    return source, target, options


def run_stored(spark: SparkSession, configs: DataFrame, name: str, base: str, state: WatermarkStore,
               history: RunHistory, overrides: dict | None = None, connections: dict | None = None) -> LoadResult:
    """Validate, build and run one stored load, recording it in the history."""
    defn = definition(configs, name, overrides)
    if defn["problems"]:
        history.record(name, 0, 0.0, "FAILED")
        raise LoadError(f"stored load {name!r} breaks rules {defn['problems']}")
    source, target, options = build(defn, base, connections, overrides)
    return run_load(spark, name, source, target, state, history, options)
