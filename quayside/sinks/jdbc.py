"""JDBC targets: overwrite, append and upsert through a staging table.

The batch is written in parallel into a fresh staging table (each executor
commits its own partition there, which no reader of the target sees).  Then one
transaction on the driver's connection publishes it:

* overwrite - drop the old table and rename the staging table into its place;
* append    - add new columns, then ``INSERT INTO t (cols) SELECT cols`` by name;
* upsert    - add new columns, then one ``MERGE`` on the key.

Incremental appends note their mark in the table LEDGER, in the same transaction as
their rows.  If a process dies before the mark is saved elsewhere, the next run
finds it there and does not load those rows again.

Readers see the table before or after, never between.  Lists and structs are
stored as JSON text.  Where a database has no NaN, infinities or -0.0, a column
holding one gets a text column beside it for them, and reading puts them back.
"""

from __future__ import annotations

import uuid
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, ByteType, DataType, DateType,
                               DecimalType, DoubleType, FloatType, IntegerType, LongType, MapType,
                               ShortType, StringType, StructType, TimestampNTZType, TimestampType)

from quayside.sinks.parquet import PublishHooks
from quayside.sources.jdbc import SPECIAL_FLOATS, _reader, connection_error, load, quote_name, require_credentials, sql_state


LEDGER = "quayside_loads"
# SQL states for a table or schema that does not exist, as the known databases report them.
_NO_SUCH_TABLE = ("42X05", "42Y07", "42P01", "3F000", "42S02", "02000")


@dataclass(frozen=True)
class Loaded:
    """An incremental load of a pipeline: the mark it started from and the one it reached."""

    pipeline: str
    start: str
    mark: str
    mark_type: str


def dialect(url: str) -> str:
    for prefix, name in (("jdbc:derby:", "derby"), ("jdbc:postgresql:", "postgres"),
                         ("jdbc:snowflake:", "snowflake")):
        if url.startswith(prefix):
            return name
    return "generic"


def ddl_type(dtype: DataType, flavour: str, is_key: bool = False) -> str:
    """Column type for a Spark type.  Derby gets CLOB and BLOB for text and
    bytes (the types Spark binds NULLs as there), except VARCHAR for key
    columns, which must be comparable in a MERGE."""
    if flavour == "derby" and isinstance(dtype, StringType):
        return "VARCHAR(32672)" if is_key else "CLOB"
    if flavour == "derby" and isinstance(dtype, BinaryType):
        return "BLOB"
    return _ddl_type(dtype, flavour)


def _ddl_type(dtype: DataType, flavour: str) -> str:
    if isinstance(dtype, LongType):
        return "BIGINT"
    if isinstance(dtype, (IntegerType, ShortType, ByteType)):
        return "INTEGER"
    if isinstance(dtype, (DoubleType, FloatType)):
        return "DOUBLE" if flavour == "derby" else "DOUBLE PRECISION"
    if isinstance(dtype, BooleanType):
        return "BOOLEAN"
    if isinstance(dtype, TimestampNTZType):
        return "TIMESTAMP"
    if isinstance(dtype, TimestampType):
        return "TIMESTAMP" if flavour == "derby" else "TIMESTAMP WITH TIME ZONE"
    if isinstance(dtype, DateType):
        return "DATE"
    if isinstance(dtype, DecimalType):
        return f"DECIMAL({dtype.precision},{dtype.scale})"
    if isinstance(dtype, BinaryType):
        return {"derby": "VARCHAR(32672) FOR BIT DATA", "postgres": "BYTEA"}.get(flavour, "BINARY")
    return {"derby": "VARCHAR(32672)", "postgres": "TEXT"}.get(flavour, "VARCHAR")


def to_storable(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text with their NULL fields; everything else unchanged."""
    return df.select(*[(F.to_json(F.col(f"`{f.name}`"), {"ignoreNullFields": "false"}) if isinstance(f.dataType, (ArrayType, StructType, MapType))
                        else F.col(f"`{f.name}`")).alias(f.name) for f in df.schema.fields])


def _with_special_floats(df: DataFrame, flavour: str, existing: list[str]) -> DataFrame:
    """Number columns with a text column for the values that the database has no number for.

    Only columns that hold such values get one, and those of a table that has it already.
    """
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    if flavour != "derby" or not floats:
        return df
    text = {c: F.col(f"`{c}`").cast("string") for c in floats}
    special = {c: text[c].isin("NaN", "Infinity", "-Infinity", "-0.0") for c in floats}
    found = df.agg(*[F.coalesce(F.bool_or(special[c]), F.lit(False)) for c in floats]).first()
    apart = [c for c, held in zip(floats, found) if held or c + SPECIAL_FLOATS in existing]
    return df.select(*[(F.when(~special[c], F.col(f"`{c}`")) if c in apart else F.col(f"`{c}`")).alias(c) for c in df.columns],
                     *[F.when(special[c], text[c]).alias(c + SPECIAL_FLOATS) for c in apart])


def _connection(spark: SparkSession, url: str, user: str | None, password: str | None):
    jvm = spark._jvm
    props = jvm.java.util.Properties()
    if user:
        props.setProperty("user", user)
    if password:
        props.setProperty("password", password)
    try:
        return jvm.java.sql.DriverManager.getConnection(url, props)
    except Exception as error:
        failed = connection_error(error, url, user)
        if failed:
            raise failed from None  # the original error may quote the connection's settings
        raise


def table_schema(spark: SparkSession, url: str, table: str, user: str | None = None,
                 password: str | None = None, driver: str | None = None) -> StructType | None:
    """The table's schema, or None when it does not exist; any other failure is raised."""
    conn = _connection(spark, url, user, password)
    try:
        if _columns(conn, table) is None:
            return None
    finally:
        conn.close()
    return read_table(spark, url, table, user, password, driver).schema


def _columns(conn, table: str) -> list[str] | None:
    """The names of a table's stored columns, or None when it does not exist."""
    statement = conn.createStatement()
    try:
        found = statement.executeQuery(f"SELECT * FROM {quote_name(table)} WHERE 1 = 0").getMetaData()
        return [found.getColumnName(i) for i in range(1, found.getColumnCount() + 1)]
    except Exception as error:
        if sql_state(error) in _NO_SUCH_TABLE:
            return None
        raise
    finally:
        statement.close()


def last_load(spark: SparkSession, url: str, table: str, pipeline: str, user: str | None = None, password: str | None = None,
              driver: str | None = None) -> Loaded | None:
    """The pipeline's last load that was committed to ``table``, or None."""
    if table_schema(spark, url, table, user, password, driver) is None:
        return None
    conn = _connection(spark, url, user, password)
    try:
        if not _has_ledger(conn):
            return None
        query = conn.prepareStatement(f"SELECT start_mark, mark, mark_type FROM {quote_name(LEDGER)} WHERE pipeline = ? AND target = ?")
        query.setString(1, pipeline)
        query.setString(2, table)
        found = query.executeQuery()
        return Loaded(pipeline, *(found.getString(i) for i in (1, 2, 3))) if found.next() else None
    finally:
        conn.close()


def _row_count(conn, table: str) -> int:
    statement = conn.createStatement()
    try:
        found = statement.executeQuery(f"SELECT COUNT(*) FROM {quote_name(table)}")
        found.next()
        return found.getLong(1)
    finally:
        statement.close()


def _has_ledger(conn) -> bool:
    return conn.getMetaData().getTables(None, None, LEDGER, None).next()


def _note_load(conn, table: str, loaded: Loaded) -> None:
    """Replace the pipeline's row in the ledger, within the open transaction."""
    if not _has_ledger(conn):
        conn.createStatement().execute(f"CREATE TABLE {quote_name(LEDGER)} (target VARCHAR(250), pipeline VARCHAR(250), "
                                       "start_mark VARCHAR(250), mark VARCHAR(250), mark_type VARCHAR(20))")
    old = conn.prepareStatement(f"DELETE FROM {quote_name(LEDGER)} WHERE target = ? AND pipeline = ?")
    new = conn.prepareStatement(f"INSERT INTO {quote_name(LEDGER)} (target, pipeline, start_mark, mark, mark_type) VALUES (?, ?, ?, ?, ?)")
    for statement, values in ((old, (table, loaded.pipeline)), (new, (table, *astuple(loaded)))):
        for i, value in enumerate(values, 1):
            statement.setString(i, value)
        statement.executeUpdate()


def _create_sql(name: str, schema: StructType, flavour: str, keys: list[str] | None = None) -> str:
    cols = ", ".join(f"{quote_name(f.name)} {ddl_type(f.dataType, flavour, f.name in (keys or []))}"
                     for f in schema.fields)
    return f"CREATE TABLE {quote_name(name)} ({cols})"


def _rename_sql(src: str, dst: str, flavour: str) -> str:
    if flavour == "derby":
        return f"RENAME TABLE {quote_name(src)} TO {quote_name(dst.split('.')[-1])}"
    return f"ALTER TABLE {quote_name(src)} RENAME TO {quote_name(dst.split('.')[-1])}"


def write_table(df: DataFrame, url: str, table: str, mode: str, plan=None, keys: list[str] | None = None,
                user: str | None = None, password: str | None = None, driver: str | None = None,
                hooks: PublishHooks | None = None, batch_size: int = 10_000, loaded: Loaded | None = None) -> None:
    """Write ``df`` (already aligned to the target's columns) into ``table``.

    ``loaded`` is noted in the ledger together with the rows.
    """
    spark = df.sparkSession
    flavour = dialect(url)
    require_credentials(url, {k: v for k, v in (("user", user), ("password", password)) if v})
    hooks = hooks or PublishHooks()
    prefix = table.rsplit(".", 1)[0] + "." if "." in table else ""
    staging = f"{prefix}stg_{uuid.uuid4().hex[:12]}"
    conn = _connection(spark, url, user, password)
    try:
        stored = None if mode == "overwrite" else _columns(conn, table)
        data = _with_special_floats(to_storable(df), flavour, stored or [])
        stmt = conn.createStatement()
        stmt.execute(_create_sql(staging, data.schema, flavour, keys))
        props = {k: v for k, v in (("user", user), ("password", password), ("driver", driver)) if v}
        (data.write.format("jdbc").option("url", url).option("dbtable", quote_name(staging))
         .option("batchsize", str(batch_size)).options(**props).mode("append").save())
        # A task that is run again after its rows were committed stages them twice.
        staged, expected = _row_count(conn, staging), data.count()
        if staged != expected:
            raise RuntimeError(f"{staged} of {expected} rows were staged for {table}; nothing was published")
        hooks.fire_before(staging)
        existing = _columns(conn, table)
        conn.setAutoCommit(False)
        try:
            if mode == "overwrite" or existing is None:
                if existing is not None:
                    stmt.execute(f"DROP TABLE {quote_name(table)}")
                stmt.execute(_rename_sql(staging, table, flavour))
            else:
                for f in data.schema.fields:
                    if f.name not in existing:
                        stmt.execute(f"ALTER TABLE {quote_name(table)} ADD COLUMN {quote_name(f.name)} "
                                     f"{ddl_type(f.dataType, flavour)}")
                cols = ", ".join(quote_name(c) for c in data.columns)
                if mode == "append":
                    stmt.execute(f"INSERT INTO {quote_name(table)} ({cols}) SELECT {cols} FROM {quote_name(staging)}")
                elif mode == "upsert":
                    _ensure_key_index(conn, staging, keys or [])
                    _ensure_key_index(conn, table, keys or [])
                    for sql in _merge_statements(table, staging, data.columns, keys or []):
                        stmt.execute(sql)
                else:
                    raise ValueError(f"unsupported mode {mode!r}")
                stmt.execute(f"DROP TABLE {quote_name(staging)}")
            if loaded:
                _note_load(conn, table, loaded)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.setAutoCommit(True)
        hooks.fire_after(table)
    except Exception:
        try:
            conn.createStatement().execute(f"DROP TABLE {quote_name(staging)}")
        except Exception:
            pass
        raise
    finally:
        conn.close()


def _ensure_key_index(conn, table: str, keys: list[str]) -> None:
    """An index on the key columns so the merge probes instead of scanning.
    An index that already exists is kept (a savepoint undoes the failed try)."""
    if not keys:
        return
    name = "ix_" + uuid.uuid5(uuid.NAMESPACE_OID, f"{table}|{','.join(keys)}").hex[:16]
    savepoint = conn.setSavepoint()
    try:
        conn.createStatement().execute(
            f"CREATE INDEX {quote_name(name)} ON {quote_name(table)} ({', '.join(quote_name(k) for k in keys)})")
    except Exception:
        conn.rollback(savepoint)


def _merge_statements(table: str, staging: str, columns: list[str], keys: list[str]) -> list[str]:
    """The upsert as statements for one transaction.

    Rows whose keys are all set go through one ``MERGE`` on plain equality, so
    the key index is used.  Rows with a NULL key part (matched NULL-safe) are
    few; their old versions are deleted and the new ones inserted.
    """
    q = quote_name
    tq, sq = q(table), q(staging)
    on = " AND ".join(f"t.{q(k)} = s.{q(k)}" for k in keys)
    all_set = " AND ".join(f"s.{q(k)} IS NOT NULL" for k in keys)
    any_null = " OR ".join(f"{q(k)} IS NULL" for k in keys)
    sets = ", ".join(f"{q(c)} = s.{q(c)}" for c in columns if c not in keys)
    cols = ", ".join(q(c) for c in columns)
    vals = ", ".join(f"s.{q(c)}" for c in columns)
    null_safe = " AND ".join(f"({tq}.{q(k)} = s.{q(k)} OR ({tq}.{q(k)} IS NULL AND s.{q(k)} IS NULL))" for k in keys)
    matched = f"WHEN MATCHED THEN UPDATE SET {sets} " if sets else ""
    return [
        f"MERGE INTO {tq} t USING {sq} s ON {on} {matched}"
        f"WHEN NOT MATCHED AND {all_set} THEN INSERT ({cols}) VALUES ({vals})",
        f"DELETE FROM {tq} WHERE ({any_null}) AND EXISTS (SELECT 1 FROM {sq} s WHERE {null_safe})",
        f"INSERT INTO {tq} ({cols}) SELECT {cols} FROM {sq} WHERE {any_null}",
    ]


def read_table(spark: SparkSession, url: str, table: str, user: str | None = None,
               password: str | None = None, driver: str | None = None) -> DataFrame:
    props = {k: v for k, v in (("user", user), ("password", password)) if v}
    return load(_reader(spark, url, driver, props).option("dbtable", quote_name(table)), url, user)
