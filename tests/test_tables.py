"""Tests for table storage: partial rewrites, crash recovery, and scratch space."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from salesmart.sources import runs
from salesmart.sources.files import Location
from salesmart.sources.scratch import materialize, materialized, scratch_scope
from salesmart.sources.tables import (
    BucketedTable,
    PartitionedTable,
    SchemaConflictError,
    Table,
    TableExistsError,
)
from tests.support import SimulatedCrash, create_df, measure_row_counts, stop, values

TABLE_SCHEMA = "id int, month string"
INITIAL_ROWS = [(1, "2024-01"), (2, "2024-02"), (3, "2024-02"), (4, "2024-03")]
MERGED_ROWS = [(1, "2024-01"), (2, "2024-04"), (3, "2024-02"), (5, "2024-02")]


@pytest.fixture
def table(spark, folder):
    partitioned_table = PartitionedTable(folder / "table", "month")
    partitioned_table.write(create_df(spark, TABLE_SCHEMA, INITIAL_ROWS))
    return partitioned_table


def merge(spark, table):
    """Run a merge that moves one row to a new partition, deletes another partition's only row, and inserts a row."""
    return table.merge(
        create_df(spark, TABLE_SCHEMA, [(2, "2024-04"), (5, "2024-02")]),
        create_df(spark, "id int", zip([2, 4, 5])),
    )


def test_merge_rewrites_only_affected_partitions(spark, table):
    def get_january_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(table.location.uri, "month=2024-01").iterdir()
        }

    mtimes_before = get_january_mtimes()
    assert merge(spark, table) == ["2024-02", "2024-03", "2024-04"]
    assert values(table.read()) == MERGED_ROWS
    assert get_january_mtimes() == mtimes_before


@pytest.mark.parametrize("step", ["_save", "_publish", "_empty", "_note"])
def test_merge_can_be_retried_after_crash(spark, table, monkeypatch, step):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, step, stop)
        merge(spark, table)
    merge(spark, table)
    assert values(table.read()) == MERGED_ROWS


def test_recover_restores_partition_lost_during_publish(spark, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "_publish", stop)
        merge(spark, table)
    Table(table.location / "month=2024-02").write(create_df(spark, "id int", []))
    table.recover()
    assert values(table.read()) == MERGED_ROWS


def test_recover_completes_merge_interrupted_between_renames(spark, table, monkeypatch):
    original_move = Location.move_to

    def crash_on_april_move(source, target):
        return (
            stop() if target.uri.endswith("2024-04") else original_move(source, target)
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "move_to", crash_on_april_move)
        merge(spark, table)
    table.recover()
    assert values(table.read()) == MERGED_ROWS


def test_merge_clears_partitions_with_no_remaining_rows(spark, table):
    table.merge(
        create_df(spark, TABLE_SCHEMA, [(9, "2024-03")]),
        create_df(spark, "month string", zip(["2024-02", "2024-03"])),
    )
    assert values(table.read()) == [(1, "2024-01"), (9, "2024-03")]
    table.merge(
        create_df(spark, TABLE_SCHEMA, []),
        create_df(spark, "month string", zip(["2024-01", "2024-03"])),
    )
    assert values(table.read()) == []


def test_merge_writes_each_row_of_affected_partitions_once(spark, table):
    assert measure_row_counts(spark, lambda: merge(spark, table)).written == 3


def test_bucket_count_scales_with_table_size(spark, folder):
    table = BucketedTable(folder / "table", ["id"], rows_per_bucket=100)
    table.write(spark.range(200))
    assert table.buckets() == 2
    table.merge(spark.range(150, 1000), replaced=spark.range(150, 1000))
    assert table.buckets() == 10 and values(table.read()) == list(range(1000))
    assert (
        measure_row_counts(
            spark, lambda: table.merge(spark.range(1), replaced=spark.range(1))
        ).written
        < 150
    )
    assert values(table.find(spark.range(998, 1002))) == [998, 999]


@pytest.mark.parametrize(
    "most_probes", [256, 0], ids=["pages skipped", "all pages read"]
)
def test_sorted_runs_return_latest_row_per_key(spark, folder, monkeypatch, most_probes):
    monkeypatch.setattr(runs, "_MOST_PROBES", most_probes)
    table, expected = runs.SortedRuns(folder / "table", ["id"]), {}
    for version, (start, end) in enumerate(
        [(0, 500), (5, 30), (9, 11), (0, 0), (8, 11), (0, 20), (300, 900)]
    ):
        table.merge(
            spark.range(start, end).withColumn("version", F.lit(version)),
            spark.range(end, end + 1),
        )
        expected |= dict.fromkeys(range(start, end), version)
        expected.pop(end, None)
        assert dict(values(table.find(spark.range(40)))) == {
            key: expected[key] for key in expected if key < 40
        }
    assert dict(values(table.read())) == expected
    assert spark.read.parquet(table.location.uri).select("run").distinct().count() == 1


@pytest.mark.parametrize(
    "layout",
    [Table, lambda location: PartitionedTable(location, "month")],
    ids=["plain", "partitioned"],
)
def test_failed_overwrite_preserves_existing_rows(spark, folder, layout):
    table = layout(folder / "table")
    table.write(create_df(spark, TABLE_SCHEMA, INITIAL_ROWS))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.write(table.read().withColumn("id", 1 / (F.col("id") - 3)))
    assert values(table.read()) == INITIAL_ROWS
    table.write(table.read().filter("id = 1").withColumn("id", F.lit("one")))
    assert values(table.read()) == [("one", "2024-01")]
    assert folder.names() == ["table"]


def test_failed_layout_change_preserves_existing_rows(spark, folder):
    unpartitioned = Table(folder / "table")
    partitioned = PartitionedTable(folder / "table", "month")
    unpartitioned.write(create_df(spark, TABLE_SCHEMA, INITIAL_ROWS))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        partitioned.write(unpartitioned.read().withColumn("id", 1 / (F.col("id") - 3)))
    partitioned.write(unpartitioned.read())
    assert values(partitioned.read(["2024-02"])) == INITIAL_ROWS[1:3]


@pytest.mark.parametrize("files_moved", [0, 2])
def test_recover_completes_overwrite_interrupted_during_renames(
    spark, folder, monkeypatch, files_moved
):
    table = Table(folder / "table")
    sibling_table = Table(folder / "table-2")
    original_move = Location.move_to
    for current_table in (table, sibling_table):
        current_table.write(spark.range(3))

    def crash_on_nth_part_file(source, target):
        return (
            stop()
            if f"/part-{files_moved:05}" in target.uri
            else original_move(source, target)
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "move_to", crash_on_nth_part_file)
        table.write(spark.range(10, 14, numPartitions=4))
    for current_table in (sibling_table, table, table):
        current_table.recover()
    assert values(table.read()) == [10, 11, 12, 13] and values(
        sibling_table.read()
    ) == [0, 1, 2]


def test_plain_parquet_reader_sees_appended_columns_until_overwrite(spark, folder):
    table = Table(folder / "table")
    table.write(spark.range(40, numPartitions=40))
    for column in ("first", "second"):
        table.write(spark.range(1).select(F.lit("new").alias(column), "id"), "append")
    appended_df = spark.read.parquet(table.location.uri).filter("id = 0")
    assert values(appended_df) == [(0, None, None), (0, None, "new"), (0, "new", None)]
    table.write(spark.range(1))
    assert spark.read.parquet(table.location.uri).columns == ["id"]


def test_append_allows_new_columns_but_rejects_type_changes(spark, folder):
    table = Table(folder / "table")
    table.write(spark.range(40, numPartitions=40))
    table.write(spark.range(1).withColumn("note", F.lit("new")), "append")
    with pytest.raises(SchemaConflictError, match="stores id as bigint"):
        table.write(create_df(spark, "id string", zip(["text"])), "append")
    assert values(Table(folder / "table").read().groupBy("note").count()) == [
        (None, 40),
        ("new", 1),
    ]


def test_scratch_scope_deletes_its_tables_on_exit(spark):
    with scratch_scope(spark):
        scratch_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_path.exists()
    assert not scratch_path.exists()


def test_merge_refuses_to_create_table_over_unrelated_data(spark, folder):
    (folder / "notes.txt").write_text("keep")
    with pytest.raises(TableExistsError):
        merge(spark, PartitionedTable(folder, "month"))
    assert folder.data_names() == ["notes.txt"]


def test_write_rejects_unknown_save_mode(spark, folder):
    with pytest.raises(ValueError, match="upsert"):
        Table(folder / "table").write(spark.range(1), "upsert")


def test_materialized_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    with materialized(spark.range(3)) as df:
        scratch_path = Path(urlparse(df.inputFiles()[0]).path)
        checkpoint_dir = spark.conf.get(
            "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
        )
        assert scratch_path.is_relative_to(urlparse(checkpoint_dir).path)
        assert values(df) == [0, 1, 2]
    assert not scratch_path.exists()


def test_large_runs_are_compacted_in_batches(spark, folder, monkeypatch):
    monkeypatch.setattr(runs, "_CHEAP_ROWS", 10)
    monkeypatch.setattr(runs, "_RUNS_AT_ONCE", 2)
    table = runs.SortedRuns(folder / "table", ["id"])
    run_counts = []
    for start in (0, 10, 20):
        table.merge(spark.range(start, start + 20))
        run_counts.append(
            spark.read.parquet(table.location.uri).select("run").distinct().count()
        )
    assert run_counts == [1, 2, 1] and values(table.read()) == list(range(40))


def test_amend_appends_files_then_compacts_partition_at_file_limit(
    spark, table, monkeypatch
):
    monkeypatch.setattr("salesmart.sources.tables._MOST_FILES", 2)

    def amend_and_count_written_rows(key):
        df = create_df(spark, TABLE_SCHEMA, [(key, "2024-02")])
        return measure_row_counts(
            spark, lambda: table.amend(df, df.select("id"), ["2024-02"])
        ).written

    assert [amend_and_count_written_rows(5), amend_and_count_written_rows(6)] == [1, 4]
    assert values(table.read(["2024-02"]), "id") == [2, 3, 5, 6]
