"""Publishing models as Parquet tables.

A model is replaced whole on every run; a fact is partitioned by its
snapshot date so readers prune to the months they ask for. Facts with a
declared contract are checked before anything is written. ``read_table`` in
``arrcraft.sources.tables`` reads what is published here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from arrcraft.schemas import schema_mismatches
from arrcraft.sources import tables
from arrcraft.sources.raw import SchemaMismatch


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model under ``name`` for SQL in this session (a lazy view:
    it is recomputed from its sources on every use)."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = ()) -> None:
    """Replace the table at ``path`` whole (every partition, also ones the new
    rows no longer have). Readers see the old table until the new one is
    complete, also when the run stops on the way."""
    before = tables.version(df.sparkSession, path)
    tables.commit(df.sparkSession, path, before, {tables.MAIN: tables.write_part(df, path, partition_by=partition_by)})


def check_contract(df: DataFrame, declared: StructType, name: str) -> None:
    bad = schema_mismatches(df.schema, declared)
    if bad:
        raise SchemaMismatch(f"{name} does not match its contract (column, declared, actual): {bad}")


def publish_with_contract(df: DataFrame, declared: StructType, path: str, name: str,
                          partition_by: list[str] | tuple[str, ...] = ()) -> None:
    """Publish ``df`` only if its column names and types equal the contract;
    otherwise raise before writing anything. Columns are written in the
    declared order."""
    check_contract(df, declared, name)
    publish_table(df.select(*[f.name for f in declared.fields]), path, partition_by)
