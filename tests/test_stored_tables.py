import json

import pytest

from tallyshire.sources import keyed_table
from tallyshire.sources.keyed_table import KeyedTable
from tallyshire.sources.output import Output
from tallyshire.sources.partitioned_log import PartitionedLog
from tests.support.compare import assert_rows

SCHEMA = "k string, v bigint"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])


@pytest.fixture
def rows(spark):
    return lambda **values: spark.createDataFrame(
        list(values.items()), SCHEMA
    ).coalesce(1)


def test_upsert_keeps_latest_value_per_key_including_null(table, rows):
    assert_rows(table.read(), [])
    table.upsert(rows(a=1, b=2))
    table.upsert(rows(b=None, c=3))
    assert_rows(table.read(), [("a", 1), ("b", None), ("c", 3)])
    assert_rows(table.read(before=1), [("a", 1), ("b", 2)])
    assert_rows(table.read(matching=rows(c=0, z=0)), [("c", 3)])


def test_add_is_idempotent_for_replayed_batch(table, rows):
    table.add(rows(a=1), version=0)
    table.add(rows(a=10, b=5), version=1)
    table.add(rows(a=10, b=5), version=1)
    assert_rows(table.read(), [("a", 11), ("b", 5)])


def test_uncommitted_write_is_ignored_and_then_overwritten(table, rows, tmp_path):
    table.upsert(rows(a=1))
    uncommitted_writer = rows(a=99).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(str(tmp_path / f"{1:012d}"))
    assert_rows(table.read(), [("a", 1)])
    table.upsert(rows(b=2))
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_upsert_rejects_stale_version_after_checkpoint_loss(table, rows):
    table.upsert(rows(a=1), version=0)
    table.upsert(rows(a=2), version=1)
    with pytest.raises(ValueError, match="expects batch 2"):
        table.upsert(rows(a=3), version=0)


def test_read_starts_from_latest_snapshot(table, rows, monkeypatch):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", 2)
    for version, key in enumerate("abac"):
        table.add(rows(**{key: 1}), version)
    assert_rows(table.read(), [("a", 2), ("b", 1), ("c", 1)])
    assert {int(file.split("/")[-2]) for file in table.read().inputFiles()} == {2, 3}


def test_store_overwrites_only_target_table_and_preserves_column_order(
    spark, rows, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep me")
    output = Output(spark, tmp_path)
    output.store("figures", rows(old=1), partition_by=["k"])
    assert_rows(output.store("figures", rows(new=2), partition_by=["k"]), [("new", 2)])
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_publish_json_preserves_null_fields(spark, rows, tmp_path):
    Output(spark, tmp_path).publish_json("layer", rows(a=None))
    (part_file,) = (tmp_path / "layer").glob("part-*")
    assert json.loads(part_file.read_text()) == {"k": "a", "v": None}


def test_partitioned_log_prunes_partitions_and_reads_compacted_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyshire.sources.partitioned_log.MERGE_EVERY", 2)
    log = PartitionedLog(spark, str(tmp_path), "month int, batch int", "month")
    for batch_id in (0, 1, 2, 3, 3, 4, 5):
        log.write(
            spark.sql(f"SELECT {batch_id % 2} AS month, {batch_id} AS batch"), batch_id
        )
    assert_rows(log.write(spark.sql("SELECT 0 AS month, 6 AS batch"), 6), [(0, 6)])
    assert_rows(log.before(6), [(0, 0), (0, 2), (0, 4)])
    assert [file.split("/")[-2] for file in log.before(6).inputFiles()] == [
        "part=0"
    ] * 2
