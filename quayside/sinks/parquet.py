"""File targets: overwrite, append and upsert, each published in one step.

Every load writes its rows into a new folder under ``_data``.  The file
``_manifest.json`` beside it lists the folders that make up the table, with the
table's schema.  A load becomes visible, whole, when it replaces that one small
file.  Until then readers see the last finished load, and a process that dies
leaves nothing behind but a folder that no manifest names.  Readers change nothing.

* overwrite - the manifest lists only the new folder.
* append - the new folder joins the others.  A batch can have a name: if one of
  that name was published before, only the rows it did not hold are added, so a
  crash between publishing and saving the mark never loads rows twice.
* upsert - on a partitioned target only the partitions that hold batch keys or
  receive batch rows are replaced; the others' folders are neither read nor changed.
* newest - for a stream of changes to a large table: a load writes only its own
  rows, and readers get each key's highest-ranked one.  The manifest names the keys.

No file is moved or renamed, so the work on the driver does not grow with the
number of files, and object stores need no atomic rename of folders.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from dataclasses import dataclass, field, replace
from typing import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.ranking import top_per_key
from quayside.sinks import fs
from quayside.sources.object_store import is_object_store

CODECS = ("zstd", "snappy", "gzip", "none")
DEFAULT_CODEC = "zstd"
MANIFEST = "_manifest.json"
DATA = "_data"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# So many loads of one size class are merged into one; each class is so many times larger than the one before.
MERGE_LOADS = 16


class UnknownCodecError(ValueError):
    pass


def check_codec(codec: str | None) -> str:
    """Validate a codec name before anything is written."""
    codec = DEFAULT_CODEC if codec is None else codec
    if codec not in CODECS:
        raise UnknownCodecError(f"unsupported parquet compression {codec!r}; use one of {CODECS}")
    return codec


@dataclass
class PublishHooks:
    """Callbacks around the publish step (used to inject or observe failures)."""
    before_publish: Callable[[str], None] | None = None
    after_publish: Callable[[str], None] | None = None

    def fire_before(self, staged: str) -> None:
        if self.before_publish:
            self.before_publish(staged)

    def fire_after(self, target: str) -> None:
        if self.after_publish:
            self.after_publish(target)


@dataclass
class WriteOutcome:
    path: str
    mode: str
    partitions_rewritten: list = field(default_factory=list)


@dataclass(frozen=True)
class Manifest:
    """What makes up a table: its schema and live folders, relative to ``_data``."""

    schema: StructType
    folders: list[str]
    partition_by: list[str] = field(default_factory=list)
    # If set, the table is the row of each key that ranks highest among all rows in the folders.
    keys: list[str] = field(default_factory=list)
    rank_by: list[str] = field(default_factory=list)

    def values(self, folder: str) -> tuple:
        """The partition values of a folder as text, None for NULL."""
        found = (unquote(part.split("=", 1)[1]) for part in folder.split("/")[1:])
        return tuple(None if value == _NULL_PARTITION else value for value in found)


def read_manifest(spark: SparkSession, path: str) -> Manifest | None:
    text = fs.read_text(spark, f"{path.rstrip('/')}/{MANIFEST}") if fs.is_dir(spark, path) else None
    if not text:
        return None
    found = json.loads(text)
    return Manifest(**found | {"schema": StructType.fromJson(found["schema"])})


def publish(spark: SparkSession, path: str, manifest: Manifest) -> None:
    """Make the listed folders the table, in one step."""
    text = json.dumps(vars(manifest) | {"schema": manifest.schema.jsonValue()})
    # An object store shows a new object only when it is complete; elsewhere a rename does the same.
    write = fs.write_text if is_object_store(path) else fs.replace_text
    write(spark, f"{path.rstrip('/')}/{MANIFEST}", text)


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of earlier loads, and of loads that died, that the table no longer needs."""
    manifest = read_manifest(spark, path)
    live = {folder.split("/")[0] for folder in manifest.folders} if manifest else set()
    return [f"{path.rstrip('/')}/{DATA}/{name}" for name in fs.list_names(spark, f"{path.rstrip('/')}/{DATA}") if name not in live]


class ParquetFiles:
    """How the rows of a target are written to folders and read again."""

    @staticmethod
    def write(df: DataFrame, folder: str, codec: str, partition_by: list[str]) -> None:
        df.write.option("compression", codec).partitionBy(*partition_by).parquet(folder)

    @staticmethod
    def read(spark: SparkSession, base: str, folders: list[str], schema: StructType) -> DataFrame:
        return spark.read.schema(schema).option("basePath", base).parquet(*folders)

    @staticmethod
    def read_plain(spark: SparkSession, path: str) -> DataFrame:
        return spark.read.option("mergeSchema", "true").parquet(path)


def stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """The table schema, if a load of this library wrote the table."""
    manifest = read_manifest(spark, path)
    return manifest.schema if manifest else None


def _widened(old: StructType, new: StructType) -> StructType:
    """``old``'s columns in order, then columns only ``new`` has."""
    have = set(old.names)
    return StructType(list(old.fields) + [f for f in new.fields if f.name not in have])


def _read_folders(spark: SparkSession, path: str, manifest: Manifest, folders: list[str], files=ParquetFiles) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], manifest.schema)
    base = f"{path.rstrip('/')}/{DATA}"
    return files.read(spark, base, [f"{base}/{folder}" for folder in folders], manifest.schema).select(*[f"`{c}`" for c in manifest.schema.names])


def read_table(spark: SparkSession, path: str, files=ParquetFiles) -> DataFrame:
    """The table as the last finished load left it; columns added later read NULL in older rows.

    Plain files that this library did not write are read as they are.
    """
    manifest = read_manifest(spark, path)
    if manifest is None:
        return files.read_plain(spark, path)
    rows = _read_folders(spark, path, manifest, manifest.folders, files)
    return top_per_key(rows, manifest.keys, manifest.rank_by) if manifest.keys else rows


def target_exists(spark: SparkSession, path: str) -> bool:
    if not fs.is_dir(spark, path):
        return fs.exists(spark, path)
    return read_manifest(spark, path) is not None or fs.has_data_files(spark, path)


def batch_token(name: str) -> str:
    """File-name-safe token identifying a published batch."""
    return hashlib.sha1(name.encode("utf-8")).hexdigest()[:16]


def _partition_folders(spark: SparkSession, root: str, folder: str, depth: int) -> list[str]:
    if not depth:
        return [folder]
    return [found for name in fs.list_names(spark, f"{root}/{folder}") if "=" in name
            for found in _partition_folders(spark, root, f"{folder}/{name}", depth - 1)]


def _write_folder(df: DataFrame, path: str, token: str, codec: str, partition_by: list[str], files) -> list[str]:
    """Write rows to a new folder; the folders to list for them, one for each partition."""
    spark, root = df.sparkSession, f"{path.rstrip('/')}/{DATA}"
    folder = f"__load=b{token}-{uuid.uuid4().hex[:8]}"
    try:
        files.write(df, f"{root}/{folder}", codec, partition_by)
    except Exception:
        fs.delete(spark, f"{root}/{folder}")
        raise
    return _partition_folders(spark, root, folder, len(partition_by))


def _current(spark: SparkSession, path: str, codec: str, partition_by: list[str], files) -> Manifest | None:
    """The manifest to build on.  Plain files that stand there without one are taken over as a first load."""
    manifest = read_manifest(spark, path)
    if manifest is None and target_exists(spark, path):
        plain = files.read_plain(spark, path)
        manifest = Manifest(plain.schema, _write_folder(plain, path, batch_token(""), codec, partition_by, files), partition_by)
    return manifest


def write_overwrite(df: DataFrame, path: str, compression: str | None = None, partition_by: list[str] | None = None,
                    hooks: PublishHooks | None = None, files=ParquetFiles) -> WriteOutcome:
    spark, hooks, parts = df.sparkSession, hooks or PublishHooks(), partition_by or []
    codec = check_codec(compression)
    folders = _write_folder(df, path, batch_token(uuid.uuid4().hex), codec, parts, files)
    hooks.fire_before(path)
    publish(spark, path, Manifest(df.schema, folders, parts))
    hooks.fire_after(path)
    return WriteOutcome(path, "overwrite")


def write_append(df: DataFrame, path: str, compression: str | None = None, batch_name: str | None = None,
                 partition_by: list[str] | None = None, hooks: PublishHooks | None = None, files=ParquetFiles) -> WriteOutcome:
    """Append a batch exactly once under its name.

    If a batch of that name is in the table, only the rows it does not hold are
    added, as a multiset: replaying a batch never duplicates rows, and nothing
    published earlier is removed.
    """
    spark, hooks = df.sparkSession, hooks or PublishHooks()
    codec, token = check_codec(compression), batch_token(batch_name or uuid.uuid4().hex)
    old = _current(spark, path, codec, partition_by or [], files)
    parts = old.partition_by if old else partition_by or []
    folders = _write_folder(df, path, token, codec, parts, files)
    earlier = [folder for folder in old.folders if folder.startswith(f"__load=b{token}-")] if old else []
    if earlier:
        # Taken from the written batch, so that the batch itself is computed and measured once.
        written = Manifest(df.schema, folders, parts)
        added = _read_folders(spark, path, written, folders, files).exceptAll(_read_folders(spark, path, written, earlier, files))
        folders = _write_folder(added, path, token, codec, parts, files)
    hooks.fire_before(path)
    publish(spark, path, replace(old, schema=_widened(old.schema, df.schema), folders=old.folders + folders) if old else Manifest(df.schema, folders, parts))
    hooks.fire_after(path)
    return WriteOutcome(path, "append")


def write_newest(df: DataFrame, path: str, keys: list[str], rank_by: list[str], compression: str | None = None,
                 hooks: PublishHooks | None = None) -> WriteOutcome:
    """Upsert rows that replace their key's stored row only if they rank higher.

    Stored rows are neither read nor rewritten: the batch joins them, and readers
    choose.  Neither the order of batches nor a replay changes the table.  Once
    ``MERGE_LOADS`` loads of like size have come together, they are merged into one,
    so that a row is rewritten a few times in all, however many loads follow.
    """
    spark, hooks, codec = df.sparkSession, hooks or PublishHooks(), check_codec(compression)
    old = read_manifest(spark, path)
    if target_exists(spark, path) and (old is None or (old.keys, old.rank_by) != (keys, rank_by)):
        # A table of another kind stands there: its rows are taken over once.
        df, old = read_table(spark, path).unionByName(df, allowMissingColumns=True), None
    written = _write_folder(top_per_key(df, keys, rank_by), path, batch_token(uuid.uuid4().hex), codec, [], ParquetFiles)
    manifest = (replace(old, schema=_widened(old.schema, df.schema), folders=old.folders + written) if old
                else Manifest(df.schema, written, keys=keys, rank_by=rank_by))
    hooks.fire_before(path)
    publish(spark, path, manifest)
    classes: dict[int, list[str]] = {}
    for folder in manifest.folders:
        size = sum(fs.file_sizes(spark, f"{path.rstrip('/')}/{DATA}/{folder}"))
        classes.setdefault(int(math.log(max(size, 1 << 20), MERGE_LOADS)), []).append(folder)
    for alike in classes.values():
        if len(alike) >= MERGE_LOADS:
            rows = top_per_key(_read_folders(spark, path, manifest, alike), keys, rank_by)
            merged = _write_folder(rows, path, batch_token(uuid.uuid4().hex), codec, [], ParquetFiles)
            manifest = replace(manifest, folders=[folder for folder in manifest.folders if folder not in alike] + merged)
            publish(spark, path, manifest)
    hooks.fire_after(path)
    return WriteOutcome(path, "newest")


def write_partitions(new_rows: DataFrame, path: str, partition_by: list[str], affected: list[tuple], compression: str | None = None,
                     hooks: PublishHooks | None = None, files=ParquetFiles) -> WriteOutcome:
    """Replace the ``affected`` partitions of a partitioned target with ``new_rows``.

    Rows of other partitions among them join what those partitions hold.
    """
    spark, hooks, codec = new_rows.sparkSession, hooks or PublishHooks(), check_codec(compression)
    old = _current(spark, path, codec, partition_by, files)
    folders = _write_folder(new_rows, path, batch_token(uuid.uuid4().hex), codec, partition_by, files)
    hooks.fire_before(path)
    replaced = {tuple(None if v is None else str(v) for v in values) for values in affected}
    kept = [folder for folder in old.folders if old.values(folder) not in replaced] if old else []
    publish(spark, path, Manifest(_widened(old.schema, new_rows.schema) if old else new_rows.schema, kept + folders, partition_by))
    hooks.fire_after(path)
    return WriteOutcome(path, "upsert", partitions_rewritten=list(affected))


def compact(spark: SparkSession, path: str, file_bytes: int = 512 << 20, hooks: PublishHooks | None = None, files=ParquetFiles) -> DataFrame:
    """Merge small files, partition by partition; (partition, files, bytes, files_after) for each one that held several.

    A partition's rows are packed into files of about ``file_bytes``.  Partitions
    that would not get fewer files stay as they are, so a second run changes
    nothing.  The rows are counted again before the result is published.
    """
    report = "partition string, files int, bytes long, files_after int"
    manifest = read_manifest(spark, path)
    root = f"{path.rstrip('/')}/{DATA}"
    sizes: dict[tuple, list[int]] = {}
    for folder in manifest.folders if manifest else []:
        sizes.setdefault(manifest.values(folder), []).extend(fs.file_sizes(spark, f"{root}/{folder}"))
    small = {values: -(-sum(found) // file_bytes) for values, found in sizes.items() if -(-sum(found) // file_bytes) < len(found)}
    if not small:
        return spark.createDataFrame([], report)
    crowded = [folder for folder in manifest.folders if manifest.values(folder) in small]
    rows = _read_folders(spark, path, manifest, crowded, files)
    # Rows of one partition go to as many tasks as it gets files.
    key = F.concat_ws("/", *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(_NULL_PARTITION)) for c in manifest.partition_by])
    names = {values: "/".join(_NULL_PARTITION if v is None else v for v in values) for values in small}
    parts = spark.createDataFrame([(names[values], n) for values, n in small.items()], "__key string, __files int")
    dealt = (rows.withColumn("__key", key).join(F.broadcast(parts), "__key", "left")
             .withColumn("__file", F.floor(F.rand(7) * F.coalesce("__files", F.lit(1))).cast("int")))
    packed = dealt.repartition(sum(small.values()), "__key", "__file").select(*[f"`{c}`" for c in manifest.schema.names])
    folders = _write_folder(packed, path, batch_token("compaction"), DEFAULT_CODEC, manifest.partition_by, files)
    before, after = rows.count(), _read_folders(spark, path, manifest, folders, files).count()
    if before != after:
        raise RuntimeError(f"compaction of {path} wrote {after} of {before} rows; nothing was published")
    (hooks or PublishHooks()).fire_before(path)
    publish(spark, path, replace(manifest, folders=[folder for folder in manifest.folders if folder not in set(crowded)] + folders))
    (hooks or PublishHooks()).fire_after(path)
    return spark.createDataFrame([(names[values], len(sizes[values]), sum(sizes[values]), n) for values, n in small.items()], report)


def partition_filter(partition_by: list[str], affected: list[tuple]):
    """Predicate selecting rows of the listed partitions (NULL-safe)."""
    if not affected:
        return F.lit(False)
    cond = None
    for values in affected:
        term = None
        for c, v in zip(partition_by, values):
            eq = F.col(c).isNull() if v is None else (F.col(c) == F.lit(v))
            term = eq if term is None else term & eq
        cond = term if cond is None else cond | term
    return cond
