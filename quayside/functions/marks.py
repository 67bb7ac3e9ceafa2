"""High-water marks: their text form, their type names, and reading them back.

A mark is stored as text plus a type name so that every type survives the round
trip (timestamps keep microseconds, decimals every digit).  Reading is done with
column expressions so the same rules apply to one mark or to a whole state table.
"""

from __future__ import annotations

import datetime as _dt
import decimal as _decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DataType, DateType, DecimalType, DoubleType, FloatType,
                               IntegerType, LongType, ShortType, StringType, TimestampNTZType,
                               TimestampType)

# The type names a stored mark may carry.
MARK_TYPES = ("timestamp", "date", "bigint", "decimal", "string")

# Accepted text forms per mark type.
_TS_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
_BIGINT_TEXT = r"^[+-]?\d+\z"
_DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

MARK_NUM_TYPE = DecimalType(38, 10)


def mark_type_for(dtype: DataType) -> str:
    """The stored type name for a key column of type ``dtype``."""
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return "timestamp"
    if isinstance(dtype, DateType):
        return "date"
    if isinstance(dtype, (LongType, IntegerType, ShortType, ByteType)):
        return "bigint"
    if isinstance(dtype, (DecimalType, DoubleType, FloatType)):
        return "decimal"
    if isinstance(dtype, StringType):
        return "string"
    raise TypeError(f"unsupported incremental key type: {dtype.simpleString()}")


def mark_text(value) -> str:
    """Text form of a mark value taken from the batch (a Python scalar)."""
    if isinstance(value, _dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, _dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        raise TypeError("boolean marks are not supported")
    if isinstance(value, float):
        return repr(value)
    if isinstance(value, _decimal.Decimal):
        return format(value, "f")
    return str(value)


def exact(mark: Column, dtype: DataType) -> Column:
    """``mark`` in a form that reaches the driver unchanged.

    A zoned timestamp becomes its wall-clock time in the session's zone, which
    is also how its text is read back; the driver's own zone plays no part.
    """
    return mark.cast("timestamp_ntz") if isinstance(dtype, TimestampType) else mark


def value_literal(value, dtype: DataType) -> Column:
    """A literal of ``dtype`` for a value collected from a column of that type.

    Timestamps and dates go through their text form, so no session time zone
    can shift a time-zone-free value on the way."""
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(value, (_dt.date, _dt.datetime)):
        return F.lit(mark_text(value)).cast(dtype)
    return F.lit(value).cast(dtype)


def parse_mark(text: Column, mark_type: Column) -> dict[str, Column]:
    """Column expressions reading a stored mark.

    Returns ``status`` (``ok``, ``missing`` or ``unreadable``), ``mark_ts``
    (timestamp, or a date at midnight), ``mark_num`` (bigint or decimal) and
    ``mark_text`` (string marks), each NULL unless the mark is ok.
    """
    ts = F.when(text.rlike(_TS_TEXT), F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))
    date = F.when(text.rlike(_DATE_TEXT), text.try_cast("date"))
    bigint = F.when(text.rlike(_BIGINT_TEXT), text.try_cast("bigint"))
    dec = F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(MARK_NUM_TYPE))
    missing = text.isNull() | (text == "")
    ts_value = (F.when(mark_type == "timestamp", ts)
                .when(mark_type == "date", date.cast("timestamp_ntz")))
    num_value = (F.when(mark_type == "bigint", bigint.cast(MARK_NUM_TYPE))
                 .when(mark_type == "decimal", dec))
    readable = (F.when(mark_type == "timestamp", ts.isNotNull())
                .when(mark_type == "date", date.isNotNull())
                .when(mark_type == "bigint", bigint.isNotNull())
                .when(mark_type == "decimal", dec.isNotNull())
                .when(mark_type == "string", F.lit(True))
                .otherwise(F.lit(False)))
    status = (F.when(missing, F.lit("missing"))
              .when(mark_type.isNull() | ~readable, F.lit("unreadable"))
              .otherwise(F.lit("ok")))
    ok = status == "ok"
    return {
        "status": status,
        "mark_ts": F.when(ok, ts_value),
        "mark_num": F.when(ok, num_value),
        "mark_text": F.when(ok & (mark_type == "string"), text),
    }


def mark_literal(text: str, mark_type: str, key_type: DataType) -> Column:
    """A literal of the key column's type for a stored mark (the literal is cast,
    never the column, so the comparison reaches the scan as a pushed filter)."""
    if mark_type in ("timestamp", "date"):
        return F.lit(text.replace("T", " ")).cast(key_type)
    if mark_type in ("bigint", "decimal"):
        # Only a whole-number key needs the detour: it would cut other keys to ten decimals.
        whole = mark_type == "decimal" and mark_type_for(key_type) == "bigint"
        return (F.lit(text).cast(MARK_NUM_TYPE) if whole else F.lit(text)).cast(key_type)
    return F.lit(text).cast(key_type)
