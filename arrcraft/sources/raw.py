"""Reading the eight CRM sources under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from arrcraft.schemas import SOURCES, TABLES, schema_mismatches


class SchemaMismatch(ValueError):
    """A source or fact whose columns differ from its declaration."""


def source_path(base: str, name: str, fmt: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{fmt}"


# Tables whose file footers were found to match their declaration.
_checked: set[tuple] = set()


def _check_footers(spark: SparkSession, path: str, name: str, fmt: str, files: list[str]) -> None:
    """Compare the columns of all part files with the declaration, once for each
    state of the table in the life of this process."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(folder)
    state = (name, path, status.getModificationTime(), status.getLen(), hash(frozenset(files)))
    if state in _checked:
        return
    bad = schema_mismatches(spark.read.format(fmt).option("mergeSchema", True).load(path).schema, TABLES[name])
    if bad:
        raise SchemaMismatch(f"{name} at {path} does not match its declaration: {bad}")
    _checked.add(state)


def read_source(spark: SparkSession, path: str, name: str, fmt: str = "parquet", line_breaks: bool = True) -> DataFrame:
    """Read one source and check its columns against the declaration.

    Parquet carries its own types, which must equal the declared ones (names
    and types; nullability is not a type). The check covers the footers of all
    part files, so a single one with a renamed or retyped column fails the read.
    CSV is parsed under the declared schema with header checking and fail-fast
    parsing, so a renamed column or an unparseable value raises instead of
    turning into NULL. Quoted text may hold commas, doubled quotes and line
    breaks; an empty field is NULL, quoted or not. A CSV file is read by one
    task, because a line break may stand inside a field; without ``line_breaks``
    there are none, and large files are split across tasks.
    """
    declared = TABLES[name]
    if fmt == "csv":
        df = (
            spark.read.schema(declared)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("multiLine", line_breaks)
            .option("escape", '"')
            .csv(path)
        )
        return df.select(*[
            F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType == StringType() else f.name
            for f in declared.fields
        ])
    df = spark.read.schema(declared).format(fmt).load(path)
    _check_footers(spark, path, name, fmt, df.inputFiles())
    return df


class Sources:
    """The eight sources of one build, as lazy DataFrames: a source is opened
    and checked the first time a job touches it."""

    def __init__(self, frames: dict[str, DataFrame] | None = None, loader=None):
        self._frames = dict(frames or {})
        self._loader = loader

    @classmethod
    def read(cls, spark: SparkSession, base: str, fmt: str = "parquet", names=None) -> "Sources":
        """Sources under ``base`` (``<base>/<name>.<fmt>``). ``names`` is
        accepted for symmetry; reading is lazy either way."""
        return cls(loader=lambda name: read_source(spark, source_path(base, name, fmt), name, fmt))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            if self._loader is None:
                raise AttributeError(f"source {name} was not given")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SOURCES}

    def replace(self, **frames: DataFrame) -> "Sources":
        return Sources({**self._frames, **frames}, self._loader)
