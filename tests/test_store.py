"""Versioned table publication: atomic versions, partition replacement and appends."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.sources.store import ConcurrentWrite, TableStore


def test_versions_and_partition_replacement(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = [(1, dt.date(2024, 1, 1), "a"), (2, dt.date(2024, 2, 1), "b"), (3, None, "c")]
    df = spark.createDataFrame(rows, "k bigint, m date, v string")
    assert store.publish("t", df, partition_by=["m"]) == 1
    new = spark.createDataFrame([(2, dt.date(2024, 2, 1), "B"), (4, None, "d")], "k bigint, m date, v string")
    touched = spark.createDataFrame([(dt.date(2024, 2, 1),), (None,)], "m date")
    assert store.publish("t", new, partition_by=["m"], replace_partitions=touched) == 2
    assert sorted(tuple(r) for r in store.read("t").collect()) == [
        (1, dt.date(2024, 1, 1), "a"), (2, dt.date(2024, 2, 1), "B"), (4, None, "d")]
    assert sorted(r.k for r in store.read("t", version=1).collect()) == [1, 2, 3]


def test_append_keeps_previous_files(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish("log", spark.range(3))
    store.publish("log", spark.range(3, 5), append=True, stream=("feed", 7))
    assert sorted(r.id for r in store.read("log").collect()) == [0, 1, 2, 3, 4]
    assert store.latest("log").streams == {"feed": 7}


def test_empty_and_missing_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert not store.exists("nothing")
    with pytest.raises(FileNotFoundError):
        store.read("nothing")
    store.publish("empty", spark.createDataFrame([], "a int, b string"))
    assert store.read("empty").count() == 0 and store.read("empty").columns == ["a", "b"]


def test_a_failed_publish_stands_in_nobodys_way(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    store.publish("t", spark.range(3))
    monkeypatch.setattr(TableStore, "_commit", lambda *_: (_ for _ in ()).throw(OSError("stopped here by the test")))
    with pytest.raises(OSError):
        store.publish("t", spark.range(9))
    monkeypatch.undo()
    for writer in (store, TableStore(spark, str(tmp_path))):
        assert writer.read("t").count() == 3
    other = TableStore(spark, str(tmp_path))
    assert other.publish("t", spark.range(5)) == 2
    assert store.publish("t", spark.range(6), append=True) == 3
    assert other.read("t").count() == 11


def test_two_writers_of_one_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish("t", spark.range(3))
    with pytest.raises(ConcurrentWrite):
        store._commit("t", store.latest("t"))
    assert store.versions("t") == [1]


def test_clean_keeps_what_is_needed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish("t", spark.range(1), base=True)
    for n in (2, 3, 4):
        store.publish("t", spark.range(n))
    assert store.clean("t", keep=2) == 1
    assert [store.read("t", v).count() for v in (1, 3, 4)] == [1, 3, 4]
    assert TableStore(spark, str(tmp_path)).clean("t", keep=1) == 0


def test_appends_never_rewrite(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for n in range(12):
        before = store.latest("log")
        store.publish("log", spark.range(2), append=True)
        assert before is None or store.latest("log").folders[:-1] == before.folders
    assert store.read("log").count() == 24
    store.publish("log", store.read("log"))
    assert store.read("log").count() == 24 and len(store.latest("log").folders) == 1
