"""Column expressions used across operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

# Unicode-aware white space, used for "trimmed" comparisons (Spark's trim only
# strips the space character).
_EDGE_WS = r"(?U)^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, _EDGE_WS, "")


def is_blank(col: Column) -> Column:
    """True for empty or white-space-only text."""
    return col.rlike(r"(?U)^\s*$")


def sql_type_name(dtype: DataType) -> str:
    """Lower-case SQL type name with nested types spelled out and no spaces,
    e.g. ``bigint``, ``timestamp_ntz``, ``decimal(18,4)``, ``array<string>``."""
    return dtype.simpleString()


def digits_only(col: Column) -> Column:
    """True when the text is a whole number written with ASCII digits only."""
    return col.rlike(r"^[0-9]+\z")


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name, casting to its types; columns the
    frame lacks become typed NULLs.  Never matches by position."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            src_type = df.schema[field.name].dataType
            c = F.col(f"`{field.name}`")
            cols.append((c if src_type == field.dataType else c.cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
