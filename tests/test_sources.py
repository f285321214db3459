"""Reading sources under their declared schemas, from Parquet and CSV."""

import pytest

from arrcraft.operators import metrics
from arrcraft.schemas import SOURCES
from arrcraft.sources.raw import SchemaMismatch, read_source
from arrcraft.sources.sinks import publish_view
from tests.conftest import d


def test_csv_with_declared_schema(spark, tmp_path):
    path = tmp_path / "accounts.csv"
    path.write_text("account_id,account_name,segment,region\nA1,Acme,SMB,Europe\nA2,,Enterprise,\n")
    rows = read_source(spark, str(path), "accounts", fmt="csv").collect()
    assert [tuple(r) for r in rows] == [("A1", "Acme", "SMB", "Europe"), ("A2", None, "Enterprise", None)]


def test_csv_with_a_renamed_column_fails(spark, tmp_path):
    path = tmp_path / "accounts.csv"
    path.write_text("account_id,name,segment,region\nA1,Acme,SMB,Europe\n")
    with pytest.raises(Exception):
        read_source(spark, str(path), "accounts", fmt="csv").collect()


def test_parquet_with_another_type_fails(spark, tmp_path):
    df = spark.createDataFrame([("P1", "n", "f", "recurring", "yes")],
                               "product_id string, product_name string, product_family string, charge_type string, "
                               "is_arr_eligible string")
    df.write.parquet(str(tmp_path / "products.parquet"))
    with pytest.raises(SchemaMismatch):
        read_source(spark, str(tmp_path / "products.parquet"), "products")


def test_views_and_detail_order(spark):
    snap = spark.createDataFrame([(d("2025-02-28"), "A2", "S1", None, None), (d("2025-01-31"), None, "S1", "F", None)],
                                 "snapshot_date date, account_id string, subscription_id string, "
                                 "product_family string, ending_arr decimal(18,2)")
    publish_view(metrics.snapshot_detail(snap), "snapshot_detail_view")
    got = [r["snapshot_date"] for r in spark.sql("SELECT * FROM snapshot_detail_view").collect()]
    assert got == [d("2025-01-31"), d("2025-02-28")]


def test_a_part_file_with_a_renamed_column_fails_the_read(spark, tmp_path):
    """Both part files are made up for the test."""
    path = str(tmp_path / "accounts.parquet")
    rows = spark.createDataFrame([("A1", "One", "SMB", "APAC")], SOURCES["accounts"])
    rows.write.parquet(path)
    rows.withColumnRenamed("segment", "tier").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_source(spark, path, "accounts")
