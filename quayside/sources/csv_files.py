"""CSV files with headers, each read by its own delimiter and column order.

The files of a folder may differ in both.  One pass takes every file's header
line; files with the same header are read together and the results are joined
by column name.  Reading uses the quoting and white-space options of the CSV
writer, with ``multiLine`` for quoted line breaks.  An empty field is NULL, a
quoted empty one is empty text; a column holding such a field is inferred as text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from quayside.sinks.csv import READ_OPTIONS, with_empty_text

CANDIDATES = (",", ";", "\t", "|")
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'


def headers(spark: SparkSession, path: str) -> DataFrame:
    """(header, files): each distinct header line with the files that start with it."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                         F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"))
    first = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    return first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))


def delimiter_of(spark: SparkSession, header: str) -> str:
    """The candidate that parts the header into most names; a comma if none does."""
    text = F.regexp_replace(F.lit(header), _QUOTED, "")
    counts = spark.range(1).select(*[F.length(text) - F.length(F.replace(text, F.lit(d), F.lit(""))) for d in CANDIDATES]).first()
    return CANDIDATES[max(range(len(CANDIDATES)), key=lambda i: (counts[i], -i))]


def sniff_delimiter(spark: SparkSession, path: str) -> str:
    """The delimiter of the header most files share."""
    top = headers(spark, path).orderBy(F.size("files").desc(), "header").first()
    return delimiter_of(spark, top["header"]) if top else ","


def _shared_types(frames: list[DataFrame]) -> list[DataFrame]:
    """Columns whose inferred types differ become double if all are numbers, text otherwise."""
    types: dict[str, list] = {}
    for frame in frames:
        for field in frame.schema:
            types.setdefault(field.name, []).append(field.dataType)
    casts = {name: "double" if all(isinstance(t, NumericType) for t in found) else "string"
             for name, found in types.items() if len(set(found)) > 1}
    return [frame.select(*[F.col(f"`{c}`").cast(casts[c]).alias(c) if c in casts else F.col(f"`{c}`") for c in frame.columns])
            for frame in frames]


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, sep: str | None = None) -> DataFrame:
    """All records below ``path``; types from ``schema`` or inferred when none is given.

    Columns are matched by name; a column that a file lacks reads NULL there.
    """
    reader = spark.read.options(**READ_OPTIONS)
    groups = headers(spark, path).orderBy("header").collect()  # as many rows as there are different headers
    frames = []
    for group in groups:
        options = reader.option("sep", sep or delimiter_of(spark, group["header"]))
        files = path if len(groups) == 1 else group["files"]
        frames.append(with_empty_text(options.option("inferSchema", str(schema is None).lower()).csv(files)))
    if not frames:
        return spark.createDataFrame([], schema or StructType([]))
    if schema is None:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), _shared_types(frames))
    if len(frames) == 1 and frames[0].columns == schema.names:
        return with_empty_text(options.schema(schema).csv(path))
    typed = [frame.select(*[(F.col(f"`{f.name}`") if f.name in frame.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                            for f in schema]) for frame in frames]
    return reduce(DataFrame.unionByName, typed)
