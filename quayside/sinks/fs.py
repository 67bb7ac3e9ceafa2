"""File-system operations through Hadoop's FileSystem API.

Only metadata calls (list, rename, delete, small text files) run on the Spark
driver; data is always read and written by executors.  Using Hadoop's API keeps
the same code working for local paths, HDFS and object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def delete(spark: SparkSession, path: str) -> None:
    """Delete a path this library created itself (staging and backup folders)."""
    fs, p = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _path(spark, src)
    d = spark._jvm.org.apache.hadoop.fs.Path(dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"rename failed: {src} -> {dst}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))


def file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Bytes of each visible file directly in a folder."""
    fs, p = _path(spark, path)
    return [int(st.getLen()) for st in fs.listStatus(p) if st.isFile() and not str(st.getPath().getName()).startswith(("_", "."))]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small file in one step: readers see the old text or the new one."""
    part = sibling(path, uuid.uuid4().hex)
    write_text(spark, part, text)
    jvm = spark._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(part), jvm.org.apache.hadoop.fs.Path(path)
    kind = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(kind, 1)
    options[0] = kind.OVERWRITE
    file_system = source.getFileSystem(spark._jsc.hadoopConfiguration())
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(file_system.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(file_system.makeQualified(source), file_system.makeQualified(target), options)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when a folder holds at least one visible (not ``_`` or ``.``) entry."""
    return any(not n.startswith(("_", ".")) for n in list_names(spark, path))


def sibling(path: str, tag: str) -> str:
    """A hidden path next to ``path`` (``parent/.name.tag``); readers skip it."""
    path = path.rstrip("/")
    parent, _, name = path.rpartition("/")
    return f"{parent}/.{name}.{tag}"
