"""Streams that stop in the middle, and two writers of one table."""

from __future__ import annotations

import pytest

from tillflow.plans import gateway, streams
from tillflow.sources.commits import CommitConflict, Commits, PartitionedTables
from tillflow.sources.sinks import publish_snapshot, read_snapshot


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("job", [streams.stream_gateway_dedup, streams.stream_backfill, streams.stream_daily_stats])
def test_a_stopped_stream_goes_on_without_loss_or_repeats(spark, small, tmp_path, monkeypatch, job):
    commit, stops = PartitionedTables.commit, {1: "before", 2: "after"}

    def stopping(tables, batch=None):
        stop = stops.pop(batch, None)
        if stop == "before":
            raise RuntimeError("stopped before the commit")
        commit(tables, batch)
        if stop == "after":
            raise RuntimeError("stopped after the commit")

    monkeypatch.setattr(PartitionedTables, "commit", stopping)
    base = str(tmp_path / "stream")
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            job(spark, small, base)
    assert not stops
    resumed = rows(job(spark, small, base))
    assert resumed == rows(job(spark, small))
    # With nothing new, another start changes nothing.
    assert rows(job(spark, small, base)) == resumed


def test_only_one_of_two_writers_publishes(spark, tmp_path, monkeypatch):
    base = str(tmp_path / "table")
    publish_snapshot(spark.createDataFrame([(1,)], "x int"), base)
    add = Commits.add

    def overtaken(commits, number, contents):
        monkeypatch.setattr(Commits, "add", add)
        publish_snapshot(spark.createDataFrame([(2,)], "x int"), base)
        add(commits, number, contents)

    monkeypatch.setattr(Commits, "add", overtaken)
    with pytest.raises(CommitConflict):
        publish_snapshot(spark.createDataFrame([(3,)], "x int"), base)
    assert [r.x for r in read_snapshot(spark, base).collect()] == [2]


def test_an_unfinished_commit_counts_for_nothing(spark, tmp_path):
    commits = Commits(spark, str(tmp_path))
    assert commits.newest() == (0, {})
    commits.add(1, {"version": "a"})
    (tmp_path / "_commits" / "000000000002").write_text('{"vers')
    assert commits.newest() == (2, {"version": "a"})


def test_a_second_run_replaces_the_published_table(spark, small, tmp_path):
    base = str(tmp_path)
    first = gateway.publish_snapshot(spark, small, base)
    number, version = Commits(spark, base).newest()
    second = gateway.publish_snapshot(spark, small, base)
    assert Commits(spark, base).newest()[0] == number + 1
    assert rows(first) == rows(second) == rows(read_snapshot(spark, base))
    assert Commits(spark, base).newest()[1] != version


def test_a_batch_of_transactions_reads_only_its_days(spark, tmp_path):
    tables = PartitionedTables(spark, str(tmp_path))
    for batch, day in enumerate(["2025-01-01", "2025-01-02", "2025-01-01"]):
        tables.append("txns", spark.createDataFrame([(batch, day)], "n int, day string"), "day")
        tables.commit(batch)
    held = tables.read("txns", "n int, day string", ["2025-01-01"])
    assert sorted(r.n for r in held.collect()) == [0, 2]
    assert len(held.inputFiles()) == 2 and all("2025-01-01" in f for f in held.inputFiles())
