"""CSV targets that read back without loss.

Writing: a header line, standard quoting (quotes doubled), white space kept,
timestamps with microseconds.  NULL is an empty unquoted field and the empty
string is ``""``, so the two stay apart.  Lists, structs and maps become JSON
text; binary becomes standard base64 with padding.

Reading back uses the same options plus ``multiLine`` (quoted values may hold
line breaks) and maps the quoted-empty marker back to the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructField, StructType

from quayside.sinks.parquet import DATA, PublishHooks, read_manifest, read_table, write_append, write_overwrite

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
# Marker the reader substitutes for a quoted empty field; mapped back to "".
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "emptyValue": _EMPTY_MARK}


def encode_for_csv(df: DataFrame) -> DataFrame:
    """Nested columns to JSON text and binary to base64, other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (ArrayType, StructType, MapType)):
            c = F.to_json(c)
        elif isinstance(f.dataType, BinaryType):
            c = F.base64(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def csv_schema(schema: StructType) -> StructType:
    """The schema of ``encode_for_csv``'s output."""
    fields = []
    for f in schema.fields:
        dtype = StringType() if isinstance(f.dataType, (ArrayType, StructType, MapType, BinaryType)) else f.dataType
        fields.append(StructField(f.name, dtype, True))
    return StructType(fields)


class CsvFiles:
    """Rows as CSV files; the table's schema, kept in its manifest, brings every value back in its type."""

    @staticmethod
    def write(df: DataFrame, folder: str, codec: str, partition_by: list[str]) -> None:
        encode_for_csv(df).write.options(**CSV_OPTIONS).partitionBy(*partition_by).csv(folder)

    @staticmethod
    def read(spark: SparkSession, base: str, folders: list[str], schema: StructType) -> DataFrame:
        encoded = _read_encoded(spark.read.option("basePath", base), folders, csv_schema(schema))
        return encoded.select(*[_decoded(f.name, f.dataType).alias(f.name) for f in schema.fields])

    @staticmethod
    def read_plain(spark: SparkSession, path: str) -> DataFrame:
        """Plain files with a header; every column is text."""
        names = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path).schema
        return _read_encoded(spark.read, [path], names)


def _decoded(name: str, dtype: DataType) -> Column:
    if isinstance(dtype, (ArrayType, StructType, MapType)):
        return F.from_json(F.col(f"`{name}`"), dtype)
    return F.unbase64(F.col(f"`{name}`")) if isinstance(dtype, BinaryType) else F.col(f"`{name}`")


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", hooks: PublishHooks | None = None, batch_name: str | None = None) -> None:
    """Write a CSV target, published in one step like every file target."""
    if mode == "overwrite":
        write_overwrite(df, path, hooks=hooks, files=CsvFiles)
    elif mode == "append":
        write_append(df, path, batch_name=batch_name, hooks=hooks, files=CsvFiles)
    else:
        raise ValueError(f"CSV targets support overwrite and append, not {mode!r}")


def _read_encoded(reader: DataFrameReader, folders: list[str], schema: StructType) -> DataFrame:
    raw = reader.options(**READ_OPTIONS).schema(schema).csv(folders)
    return with_empty_text(raw.select(*[f"`{name}`" for name in schema.names]))


def with_empty_text(df: DataFrame) -> DataFrame:
    """Rows read with READ_OPTIONS, with quoted empty fields as empty text."""
    return df.select(*[(F.when(F.col(f"`{f.name}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`"))
                        if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")).alias(f.name) for f in df.schema.fields])


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, decode_binary: list[str] | None = None) -> DataFrame:
    """A CSV target in its stored types, or its encoded text under the given schema of ``csv_schema``."""
    if schema is None:
        return read_table(spark, path, CsvFiles)
    base = f"{path.rstrip('/')}/{DATA}"
    encoded = _read_encoded(spark.read, [f"{base}/{folder}" for folder in read_manifest(spark, path).folders], schema)
    return encoded.select(*[(F.unbase64(f"`{c}`") if c in (decode_binary or []) else F.col(f"`{c}`")).alias(c) for c in schema.names])


def binary_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, BinaryType)]
