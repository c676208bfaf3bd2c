"""Settings that depend on the size of the input."""

from __future__ import annotations

from tillroll.session import PARTITION_BYTES, size_partitions
from tillroll import session


def test_larger_input_gets_more_partitions(spark, sf0001, monkeypatch):
    """A few bytes stand for a partition here, so small tables count as large ones."""
    names = ["spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        spark.conf.set(names[1], "1m")
        session.size_partitions(spark, sf0001)
        assert spark.conf.get(names[0]) == spark.conf.get("spark.sql.shuffle.partitions")
        monkeypatch.setattr(session, "PARTITION_BYTES", 10_000)
        session.size_partitions(spark, sf0001)
        assert int(spark.conf.get(names[0])) > 50
        assert spark.conf.get(names[1]) == "1m"
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_scans_are_split_like_shuffles(spark, tmp_path):
    """A task that reads a file gets no more of it when the file grows; a size set for the session is kept."""
    session = spark.newSession()
    size_partitions(session, str(tmp_path))
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == str(PARTITION_BYTES)
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000000")
    size_partitions(session, str(tmp_path))
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1000000"
