"""Publishes, refreshes and stream batches that stop on the way. Whatever step
a run reaches, readers see the whole table of before or the whole new one, and
running again gives the right result. All rows are made up for the tests."""

import collections

import pytest

from arrcraft.operators import arr
from arrcraft.sources import tables
from arrcraft.sources.sinks import publish_table
from arrcraft.streaming import snapshot as stream
from tests.conftest import GOLDEN_CFG, make_sources
from tests.test_rules import P, line, sub


class Stopped(Exception):
    """Stands for a lost driver."""


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def stop_after(monkeypatch, steps: int) -> None:
    """Lets ``steps`` writes and switches of versions finish, then stops the run."""
    left = [steps]

    def counted(step):
        def run(*args, **kwargs):
            if not left[0]:
                raise Stopped
            left[0] -= 1
            return step(*args, **kwargs)
        return run

    monkeypatch.setattr(tables, "write_part", counted(tables.write_part))
    monkeypatch.setattr(tables, "commit", counted(tables.commit))


def run_in_steps(monkeypatch, run, look):
    """Runs ``run`` again and again, each time one step further, until it ends.
    Returns what ``look`` saw after every stop, and the number of stops."""
    seen = []
    for steps in range(20):
        with monkeypatch.context() as patch:
            stop_after(patch, steps)
            try:
                run()
                return seen
            except Stopped:
                pass
        seen.append(look())
    raise AssertionError("the run never ended")


def lines_of(spark, *lines, subs=None):
    s = make_sources(spark, products=P, subscriptions=subs or [sub("S1"), sub("S2")], subscription_lines=list(lines))
    return arr.arr_lines(s.subscription_lines, s.subscriptions, s.products, GOLDEN_CFG)


def test_a_stopped_publish_leaves_the_table_before(spark, tmp_path):
    path = str(tmp_path / "t")
    old, new = spark.range(5).selectExpr("id", "id % 2 AS part"), spark.range(9).selectExpr("id", "id % 3 AS part")
    publish_table(old, path, ["part"])
    with pytest.MonkeyPatch.context() as patch:
        seen = run_in_steps(patch, lambda: publish_table(new, path, ["part"]), lambda: rows(tables.read_table(spark, path)))
    assert len(seen) == 2 and all(s == rows(old) for s in seen)
    assert rows(tables.read_table(spark, path)) == rows(new)
    # A version file that was never put in place does not count.
    (tmp_path / "t" / "_versions" / ".draft").write_text("{")
    assert rows(tables.read_table(spark, path)) == rows(new)
    assert rows(tables.read_table(spark, path, number=1)) == rows(old)


def test_of_two_publishes_at_once_only_one_counts(spark, tmp_path):
    path = str(tmp_path / "t")
    publish_table(spark.range(1), path)
    before = tables.version(spark, path)
    publish_table(spark.range(2), path)
    with pytest.raises(tables.PublishConflict):
        tables.commit(spark, path, before, {tables.MAIN: tables.write_part(spark.range(3), path)})
    assert tables.read_table(spark, path).count() == 2


def test_a_table_without_rows_keeps_its_columns(spark, tmp_path):
    path = str(tmp_path / "t")
    publish_table(spark.range(0).selectExpr("id", "id AS part"), path, ["part"])
    assert tables.read_table(spark, path).columns == ["id", "part"]
    with pytest.raises(FileNotFoundError):
        tables.read_table(spark, str(tmp_path / "none"))


def test_a_stream_batch_counts_once_however_often_it_is_replayed(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "snapshot")
    s = make_sources(spark, products=P, subscriptions=[sub("S1"), sub("S2")])
    batches = [[line("L1"), line("L1")], [line("L2", sid="S2"), line("L3", sid="unknown")], []]
    make = [make_sources(spark, subscription_lines=b).subscription_lines for b in batches]
    for number, batch in enumerate(make):
        add = lambda: stream.add_batch(batch, number, "lines", s.subscriptions, s.products, path, GOLDEN_CFG)
        run_in_steps(monkeypatch, add, lambda: None)
        add()
    whole = lines_of(spark, *batches[0], *batches[1])
    assert rows(tables.read_table(spark, path)) == rows(arr.arr_snapshot(whole, GOLDEN_CFG))
