"""Tables made of parts, changed in one atomic step.

A table root holds folders of data files, its parts, and a folder ``_log``
with one small file per version that names the parts the version consists of.
A writer fills new folders, which no reader sees yet, and then adds the next
version's file.  Only one writer can add it; another one that wanted the same
number applies its change to the new version instead.  Readers take the
latest version, so they see every row once while streams append and
maintenance replaces parts; a job that stops midway leaves the last version
live.  Nothing is overwritten or deleted: files being read stay in place.

A part may carry a ``key``, such as the date or the bucket all its rows belong
to, by which readers skip parts and maintenance replaces only some, and a
``tag`` that names the write, so that repeating the write replaces its parts.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = "_log"


class Part(NamedTuple):
    """A folder of data files, relative to the table root."""

    path: str
    key: str = ""
    tag: str = ""


class Version(NamedTuple):
    """What a table consists of: its parts, and the last batch that each stream added."""

    number: int
    parts: tuple[Part, ...]
    done: dict[str, int]


class ChangedMeanwhile(RuntimeError):
    """Parts that a job wanted to replace are no longer live: another job replaced them first."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def names(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder, none if it doesn't exist."""
    fs, jvm = _fs(spark, folder)
    path = jvm.org.apache.hadoop.fs.Path(folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def latest(spark: SparkSession, root: str) -> Version | None:
    """The live version of the table at ``root``, None if there is no such table."""
    numbers = [int(name.removesuffix(".json")) for name in names(spark, f"{root}/{LOG}") if name.endswith(".json") and name[0] != "."]
    if not numbers:
        return None
    fs, jvm = _fs(spark, root)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{root}/{LOG}/{max(numbers):010d}.json"))
    try:
        content = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return Version(max(numbers), tuple(Part(*part) for part in content["parts"]), content["done"])


def _add_version(spark: SparkSession, root: str, version: Version) -> bool:
    """Add the version's file unless its number is taken."""
    fs, jvm = _fs(spark, root)
    hadoop = jvm.org.apache.hadoop.fs
    staged = hadoop.Path(f"{root}/{LOG}/.staged-{uuid.uuid4().hex}")
    out = fs.create(staged, False)
    out.write(bytearray(json.dumps({"parts": version.parts, "done": version.done}).encode()))
    out.close()
    keep = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    keep[0] = getattr(hadoop.Options.Rename, "NONE")  # fail rather than replace
    target = hadoop.Path(f"{root}/{LOG}/{version.number:010d}.json")
    try:
        hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(staged, target, keep)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def commit(
    spark: SparkSession,
    root: str,
    add: Iterable[Part],
    drop: Iterable[Part] | None = (),
    stream: str | None = None,
    batch: int = 0,
    tag: str = "",
) -> Version:
    """Make ``add`` live in place of ``drop`` (None: of all parts), and of parts with the same ``tag``, in one step.

    With ``stream``, the parts are batch number ``batch`` of that stream: a
    batch that is already in the table, even if its rows have since moved to
    other parts, changes nothing.
    """
    add = tuple(add)
    while True:
        now = latest(spark, root) or Version(0, (), {})
        if stream is not None and now.done.get(stream, -1) >= batch:
            return now
        gone = set(now.parts if drop is None else drop)
        if not gone <= set(now.parts):
            raise ChangedMeanwhile(f"another job has replaced parts of {root}; run this one again")
        kept = tuple(part for part in now.parts if part not in gone and (not tag or part.tag != tag))
        done = now.done if stream is None else now.done | {stream: batch}
        new = Version(now.number + 1, kept + add, done)
        if _add_version(spark, root, new):
            return new


def write_parts(
    df: DataFrame, root: str, by: str | None = None, tag: str = "", fmt: str = "parquet", options: dict[str, str] | None = None
) -> list[Part]:
    """Write ``df`` under ``root`` as parts that aren't live yet: one, or one for each value of the column ``by``."""
    folder = f"part-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if by is None:
        writer.save(f"{root}/{folder}")
        return [Part(folder, "", tag)]
    writer.partitionBy(by).save(f"{root}/{folder}")
    found = [name for name in names(df.sparkSession, f"{root}/{folder}") if name.startswith(f"{by}=")]
    return [Part(f"{folder}/{name}", name.removeprefix(f"{by}="), tag) for name in sorted(found)]


def read_parts(spark: SparkSession, root: str, parts: Iterable[Part], schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The rows of some parts of a table."""
    paths = [f"{root}/{part.path}" for part in parts]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(paths)


def read_current(
    spark: SparkSession, root: str, schema: T.StructType, fmt: str = "parquet", keys: Callable[[str], bool] | None = None
) -> DataFrame:
    """The live rows of a table, none if it doesn't exist; with ``keys`` only the parts whose key it accepts."""
    version = latest(spark, root)
    parts = version.parts if version else ()
    return read_parts(spark, root, [part for part in parts if keys is None or keys(part.key)], schema, fmt)


def publish(df: DataFrame, root: str, fmt: str = "parquet", by: str | None = None, options: dict[str, str] | None = None) -> str:
    """Replace the whole table at ``root`` by ``df``; return the folder that holds its data."""
    parts = write_parts(df, root, by, fmt=fmt, options=options)
    commit(df.sparkSession, root, parts, drop=None)
    return f"{root}/{parts[0].path}" if by is None else root


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder with the data of a table published as a whole, None if there is no such table."""
    version = latest(spark, root)
    return f"{root}/{version.parts[0].path}" if version and version.parts else None


def replace_rows(key: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """New rows replace the old ones with the same ``key``."""
    return lambda old, new: old.join(new, key, "left_anti").select(*new.columns).unionByName(new)


def merge(
    changes: DataFrame,
    root: str,
    key: str,
    resolve: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    buckets: int = 64,
    stream: str | None = None,
    batch: int = 0,
) -> None:
    """Merge rows into a table that holds one current row per ``key``.

    ``resolve`` makes the current rows of old and new ones; by default new
    rows replace old ones.  The table is kept in ``buckets`` parts by the
    key's hash, the same number in every call, and only parts that receive a
    change are read and written again.  Without changes no data file is written.
    """
    spark = changes.sparkSession
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")
    now = latest(spark, root) or Version(0, (), {})
    if stream is not None and now.done.get(stream, -1) >= batch:
        return
    touched = {str(row.bucket) for row in changes.select(bucket).distinct().collect()}  # at most one row per bucket
    if not touched:
        return
    old = [part for part in now.parts if part.key in touched]
    merged = (resolve or replace_rows(key))(read_parts(spark, root, old, changes.schema), changes)
    parts = write_parts(merged.select("*", bucket).hint("rebalance", F.col("bucket")), root, by="bucket")
    commit(spark, root, parts, drop=old, stream=stream, batch=batch)
