"""JDBC sources: tables, views and queries of relational databases.

Large tables are read in parallel key ranges: Spark issues one query per range,
and its first and last ranges are open-ended (the first also takes NULL keys),
so rows outside the bounds used to split are never lost.  The bounds come from
one MIN/MAX query run by the database itself.

A table written by this library may hold floating-point values that its database
has no number for; they stand as text in a column beside their own and are put
back on reading.  Errors of a connection never carry the password.
"""

from __future__ import annotations

import re

from py4j.java_gateway import is_instance_of
from pyspark import SparkContext
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

SYSTEM_SCHEMAS = ("information_schema", "pg_catalog")
# Ends the name of the text column that holds a number column's NaN, infinities and -0.0.
SPECIAL_FLOATS = "__special"
# SQL states by which databases refuse a login: the standard's class 28, and Derby's own.
_REFUSED_LOGIN = re.compile("28...|08004")


def quote_name(name: str) -> str:
    """Quote each part of a dotted identifier (``a.b`` -> ``"a"."b"``)."""
    if name.startswith('"'):
        return name
    return ".".join('"' + part.replace('"', '""') + '"' for part in name.split("."))


class MissingCredentialsError(RuntimeError):
    pass


class ConnectionFailedError(RuntimeError):
    """A database refused the login or could not be reached."""


def _without_secrets(url: str) -> str:
    return re.sub(r"(?i)((?:password|pwd|passcode|token)=)[^;&]*", r"\1***", re.sub(r"//[^/@]*@", "//", url))


def sql_state(error: Exception) -> str | None:
    """The SQL state of a database error, or None for an error of another kind."""
    cause = getattr(error, "java_exception", None)
    while cause is not None:
        if is_instance_of(SparkContext._gateway, cause, "java.sql.SQLException"):
            return cause.getSQLState() or ""
        cause = cause.getCause()
    return None


def connection_error(error: Exception, url: str, user: str | None) -> ConnectionFailedError | None:
    """What to report for a failed connection; None if the error has another cause."""
    state = sql_state(error)
    if state is not None and _REFUSED_LOGIN.fullmatch(state):
        return ConnectionFailedError(f"{_without_secrets(url)} refused the login of {user or 'a user without a name'}")
    if state is not None and state.startswith("08"):
        return ConnectionFailedError(f"{_without_secrets(url)} cannot be reached (SQL state {state})")
    return None


def load(reader: DataFrameReader, url: str, user: str | None = None) -> DataFrame:
    """The reader's rows, with special floating-point values back in their columns."""
    try:
        df = reader.load()
    except Exception as error:
        failed = connection_error(error, url, user)
        if failed:
            raise failed from None  # the original error may quote the connection's settings
        raise
    held = [c for c in df.columns if c + SPECIAL_FLOATS in df.columns]
    if not held:
        return df
    return df.select(*[F.coalesce(F.col(f"`{c}{SPECIAL_FLOATS}`").cast(df.schema[c].dataType), F.col(f"`{c}`")).alias(c)
                       if c in held else F.col(f"`{c}`")
                       for c in df.columns if c.removesuffix(SPECIAL_FLOATS) == c or c.removesuffix(SPECIAL_FLOATS) not in held])


def require_credentials(url: str, properties: dict | None) -> None:
    """Warehouse endpoints need credentials; fail before touching anything."""
    props = properties or {}
    if url.startswith("jdbc:snowflake:"):
        has_password = props.get("user") and (props.get("password") or props.get("private_key_file"))
        if not (has_password or props.get("token") or "authenticator=" in url.lower()):
            raise MissingCredentialsError("warehouse connection needs user and password, a key file or a token")


def _reader(spark: SparkSession, url: str, driver: str | None, properties: dict | None):
    require_credentials(url, properties)
    reader = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", "true")
    if driver:
        reader = reader.option("driver", driver)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, num_partitions: int | None = None,
              lower_bound=None, upper_bound=None, driver: str | None = None,
              properties: dict | None = None, fetch_size: int = 10_000,
              user: str | None = None, password: str | None = None) -> DataFrame:
    """Read a table, or a query (which wins over the table), optionally in ranges.

    ``user`` and ``password`` may be given as for database targets, or in ``properties``.
    """
    properties = {**(properties or {}), **{k: v for k, v in (("user", user), ("password", password)) if v}}
    if not table and not query:
        raise ValueError("a jdbc source needs a table or a query")
    relation = f"({query}) src" if query else quote_name(table)
    reader = _reader(spark, url, driver, properties).option("fetchsize", str(fetch_size))
    if not partition_column:
        return load(reader.option("query", query) if query else reader.option("dbtable", relation), url, properties.get("user"))
    if lower_bound is None or upper_bound is None:
        col = quote_name(partition_column)
        bounds = load(_reader(spark, url, driver, properties)
                      .option("query", f"SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {relation}"), url, properties.get("user")).first()
        lower_bound = bounds[0] if lower_bound is None else lower_bound
        upper_bound = bounds[1] if upper_bound is None else upper_bound
    if lower_bound is None:
        return load(reader.option("dbtable", relation), url, properties.get("user"))
    parts = num_partitions or spark.sparkContext.defaultParallelism
    if upper_bound <= lower_bound:
        parts = 1
        upper_bound = lower_bound + 1
    return load(reader.option("dbtable", relation)
                .option("partitionColumn", quote_name(partition_column))
                .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                .option("numPartitions", str(parts)), url, properties.get("user"))


def user_tables(catalog: DataFrame) -> DataFrame:
    """User tables of an ``information_schema.tables`` listing as ``schema.table``
    names, with their 1-based position in code-point order.

    System schemas are compared exactly (a mixed-case look-alike stays).  The
    ranking runs over range partitions, so no single task sees the listing.
    """
    from quayside.functions.ordering import sorted_positions
    names = (catalog.where(~F.col("table_schema").isin(*SYSTEM_SCHEMAS))
             .select(F.concat_ws(".", "table_schema", "table_name").alias("name")))
    return sorted_positions(names, ["name"]).select("position", "name")


# Catalog listing per database; Derby keeps it in its SYS tables and marks
# system tables with type 'S'.
_LISTING = {
    "derby": ("SELECT 'derby' AS table_catalog, s.SCHEMANAME AS table_schema, t.TABLENAME AS table_name, "
              "CASE t.TABLETYPE WHEN 'V' THEN 'VIEW' ELSE 'BASE TABLE' END AS table_type "
              "FROM SYS.SYSTABLES t JOIN SYS.SYSSCHEMAS s ON t.SCHEMAID = s.SCHEMAID WHERE t.TABLETYPE <> 'S'"),
    "default": "SELECT table_catalog, table_schema, table_name, table_type FROM information_schema.tables",
}


def list_tables(spark: SparkSession, url: str, driver: str | None = None,
                properties: dict | None = None) -> DataFrame:
    """A database's user tables as sorted ``schema.table`` names."""
    query = _LISTING["derby" if url.startswith("jdbc:derby:") else "default"]
    catalog = load(_reader(spark, url, driver, properties).option("query", query), url, (properties or {}).get("user"))
    return user_tables(catalog.toDF("table_catalog", "table_schema", "table_name", "table_type"))
