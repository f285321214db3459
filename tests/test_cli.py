"""The command line runs a job and publishes its result."""

import pytest

from arrcraft.__main__ import _job_names, main
from arrcraft.plans import jobs
from arrcraft.plans.validation import ValidationFailed
from arrcraft.sources.tables import read_table


def test_cli_publishes_a_job_result(spark, data_root, tmp_path):
    assert {"arr_over_time", "arr_movements", "full_build"} <= set(_job_names())
    out = tmp_path / "arr_over_time"
    src = f"{data_root.rstrip('/')}/sf0.001"
    main(["arr_over_time", src, "--output", str(out)])
    written = read_table(spark, str(out))
    assert written.count() > 0
    assert written.exceptAll(jobs.arr_over_time(spark, src)).isEmpty()


def test_cli_passes_dates_and_expected_values(spark, data_root, tmp_path, capsys):
    src = f"{data_root.rstrip('/')}/sf0.001"
    out, expected = str(tmp_path / "out"), str(tmp_path / "expected.csv")
    main(["arr_snapshot", src, "--reporting-end", "2024-02-10", "--output", out, "--partition-by", "snapshot_date"])
    assert str(read_table(spark, out).selectExpr("max(snapshot_date)").first()[0]) == "2024-01-31"
    jobs.arr_over_time(spark, src).withColumnRenamed("ending_arr", "expected_ending_arr").toPandas().to_csv(expected, index=False)
    main(["reconcile_totals", src, "--expected", expected])
    assert "20" not in capsys.readouterr().out
    for wrong in [["reconcile_totals", src], ["arr_over_time", src, "--expected", expected],
                  ["order_booking_lag", src, "--policy-date", "2025-01-01"], ["arr_over_time", src, "--target", out]]:
        with pytest.raises(SystemExit):
            main(wrong)


def test_cli_fails_when_a_semantic_check_fails(spark, data_root, tmp_path):
    """Some accounts of the test data are unknown or listed twice, so ARR does not survive the join."""
    with pytest.raises(ValidationFailed, match="arr_join_preserved"):
        main(["semantic_contract_validation", f"{data_root.rstrip('/')}/sf0.001", "--target", str(tmp_path)])
    assert read_table(spark, str(tmp_path / "semantic_checks")).count() == 4
