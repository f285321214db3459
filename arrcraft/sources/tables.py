"""Published tables that readers always see whole.

Every write of a table goes to a folder of its own. What the table consists of
is named by a small numbered version file, which is put in place last, in one
step. A publish that stops anywhere therefore leaves the version before it, and
readers never meet half of one. Earlier versions stay readable by number;
nothing is deleted.

A version can name several parts, such as a fact and the sums behind it, which
then change together. It also keeps how far each source has been applied, so
that a repeated batch can be told from a new one.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MAIN = "table"
_VERSIONS = "_versions"


class PublishConflict(RuntimeError):
    """Another publish of the same table finished first."""


@dataclass(frozen=True)
class Part:
    """One part of a table: its columns and the folders that hold its rows,
    each named relative to the part."""

    schema: StructType
    folders: tuple[str, ...]

    def without(self, partitions: set[str]) -> tuple[str, ...]:
        """The folders that hold none of the named partitions."""
        return tuple(f for f in self.folders if f.rsplit("/", 1)[-1] not in partitions)


@dataclass(frozen=True)
class Version:
    """What a table consists of, and the last batch applied from each source."""

    number: int = 0
    parts: dict[str, Part] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)


def _files(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, path: str) -> list[str]:
    folder, files = _files(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []


def versions(spark: SparkSession, path: str) -> list[int]:
    """The numbers of all versions of the table at ``path``, oldest first."""
    names = _names(spark, f"{path.rstrip('/')}/{_VERSIONS}")
    return [int(n[:-5]) for n in names if n.endswith(".json")]


def version(spark: SparkSession, path: str, number: int | None = None) -> Version:
    """A version of the table, by default the last. A table that was never
    published has version 0 without parts."""
    found = versions(spark, path)
    if number is None:
        number = found[-1] if found else 0
    if not number:
        return Version()
    if number not in found:
        raise FileNotFoundError(f"{path} has no version {number}")
    file, files = _files(spark, f"{path.rstrip('/')}/{_VERSIONS}/{number:09d}.json")
    stream = files.open(file)
    try:
        stored = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    parts = {name: Part(StructType.fromJson(p["schema"]), tuple(p["folders"])) for name, p in stored["parts"].items()}
    return Version(number, parts, stored["applied"])


def write_part(df: DataFrame, path: str, part: str = MAIN, partition_by: list[str] | tuple[str, ...] = ()) -> Part:
    """Write rows beside the table. No reader sees them until a version names
    them."""
    spark, folder = df.sparkSession, f"publish_id={uuid.uuid4().hex}"
    target = f"{path.rstrip('/')}/{part}/{folder}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.option("compression", "zstd").parquet(target)
    if not partition_by:
        return Part(df.schema, (folder,))
    return Part(df.schema, tuple(f"{folder}/{name}" for name in _names(spark, target) if "=" in name))


def commit(spark: SparkSession, path: str, after: Version, parts: dict[str, Part],
           applied: dict[str, int] | None = None) -> Version:
    """Make ``parts`` the table's next version, if ``after`` is still the last
    one; parts that are not given stay as they were."""
    new = Version(after.number + 1, {**after.parts, **parts}, {**after.applied, **(applied or {})})
    text = json.dumps({
        "parts": {name: {"schema": p.schema.jsonValue(), "folders": p.folders} for name, p in new.parts.items()},
        "applied": new.applied,
    })
    folder = f"{path.rstrip('/')}/{_VERSIONS}"
    draft, files = _files(spark, f"{folder}/.{uuid.uuid4().hex}")
    stream = files.create(draft)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    target, _ = _files(spark, f"{folder}/{new.number:09d}.json")
    if files.exists(target) or not files.rename(draft, target):
        raise PublishConflict(f"version {new.number} of {path} was published by another run")
    return new


def read_part(spark: SparkSession, path: str, part: Part, name: str = MAIN) -> DataFrame:
    """The rows of one part, with its columns in their declared order."""
    if not part.folders:
        return spark.createDataFrame([], part.schema)
    root = f"{path.rstrip('/')}/{name}"
    rows = spark.read.schema(part.schema).option("basePath", root).parquet(*[f"{root}/{f}" for f in part.folders])
    return rows.select(*part.schema.fieldNames())


def read_table(spark: SparkSession, path: str, number: int | None = None, part: str = MAIN) -> DataFrame:
    """The published table at ``path`` as its last version, or version
    ``number``, left it."""
    found = version(spark, path, number).parts.get(part)
    if found is None:
        raise FileNotFoundError(f"no table has been published at {path}")
    return read_part(spark, path, found, part)
