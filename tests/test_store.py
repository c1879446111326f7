"""Test stored tables: atomic replacement, partitioning, upserts and file cleanup."""

import tempfile
from itertools import permutations
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyward import runtime
from tallyward.session import CHECKPOINT_DIR_KEY, new_work_folder, shared_folder
from tallyward.sources import store
from tallyward.sources.csv import with_file_position
from tallyward.sources.folder import Journal
from tallyward.sources.store import StoredTable, get_named_table, publish_table
from tests.support import assert_rows_equal, get_physical_plan, table

SCHEMA = "year string, key string, version int, note string"


def inject_write_failure(df):
    """Return a DataFrame that raises an error partway through a write."""
    return df.repartition(2).withColumn(
        "note", F.when(F.col("version") > 1, F.raise_error("stop")).otherwise("ok")
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    target = StoredTable(spark, str(tmp_path), ["year"])
    initial = [("2020", "a", 1, "kept")]
    updates = [("2020", "b", 1, "x"), ("2020", "a", 2, "y")]
    target.replace(table(spark, SCHEMA, *initial), tag="one")
    with pytest.raises(Exception, match="stop"):
        target.upsert(
            inject_write_failure(table(spark, SCHEMA, *updates)),
            ["year", "key"],
            ["version"],
        )
    reopened = StoredTable(spark, str(tmp_path), ["year"])
    assert reopened.tag == "one"
    assert_rows_equal(reopened.read(), initial)
    assert_rows_equal(
        reopened.upsert(table(spark, SCHEMA, *updates), ["year", "key"], ["version"]),
        updates,
    )


def test_partition_overwrite_preserves_files_of_other_partitions(spark, tmp_path):
    years = ["2020", "2020-21", "", None, "_null", "a/b é"]
    target = StoredTable(spark, str(tmp_path), ["year"])
    target.replace_partitions(
        table(spark, SCHEMA, *[(year, "a", 1, None) for year in years])
    )
    original_dirs = set(target.folders())
    result_df = target.replace_partitions(table(spark, SCHEMA, (None, "b", 2, None)))
    assert_rows_equal(
        result_df.select("year", "version"),
        [(year, 2 if year is None else 1) for year in years],
    )
    assert len(original_dirs & set(target.folders())) == len(years) - 1


def test_append_rejects_schema_mismatch(spark, tmp_path):
    target = StoredTable(spark, str(tmp_path))
    target.append(spark.range(2))
    assert target.append(spark.range(3)).count() == 5
    with pytest.raises(ValueError, match="do not fit"):
        target.append(spark.range(1).selectExpr("string(id)"))


@pytest.mark.parametrize("small_batch_share", [0, 1000], ids=["shuffled", "looked up"])
def test_upserts_are_order_independent_and_idempotent(
    spark, tmp_path, monkeypatch, small_batch_share
):
    monkeypatch.setattr(store, "SMALL_BATCH_SHARE", small_batch_share)
    batches = [
        [
            ("2020", None, 1, "old"),
            ("2020", "a", 5, "stays"),
            ("2021", "a", 1, "alone"),
        ],
        [
            ("2020", None, 2, None),
            ("2020", None, 0, "older"),
            ("2020", "", 1, "other key"),
        ],
    ]
    for i, order in enumerate(permutations(batches)):
        target = StoredTable(spark, f"{tmp_path}/{i}", ["year"])
        for batch in (*order, order[0], []):
            target.upsert(table(spark, SCHEMA, *batch), ["year", "key"], ["version"])
        assert_rows_equal(target.read(), [*batches[0][1:], *batches[1][::2]])


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    target = StoredTable(spark, str(tmp_path), ["year", "left(key, 1)"])
    target.replace(
        table(spark, SCHEMA, *[("2020", key, 1, None) for key in ("a1", "a2", "b1")])
    )
    _, partition_b_dir = target.folders()
    merged_df = target.upsert(
        table(spark, SCHEMA, ("2020", "a2", 2, None)), ["year", "key"], ["version"]
    )
    assert_rows_equal(
        merged_df.select("key", "version"), [("a1", 1), ("a2", 2), ("b1", 1)]
    )
    assert partition_b_dir in target.folders()
    with pytest.raises(AnalysisException, match="year"):
        target.upsert(merged_df, ["key"], ["version"])


@pytest.mark.parametrize("partition_by", [[], ["id % 2"]])
def test_run_deletes_only_its_own_old_versions(spark, tmp_path, partition_by):
    (tmp_path / "notes.txt").write_text("not ours")
    previous_run = StoredTable(spark, str(tmp_path))
    previous_run.replace(spark.range(1))
    (previous_dir,) = previous_run.folders()
    current_run = StoredTable(spark, str(tmp_path), partition_by)
    for size in range(2, 7):
        assert current_run.replace(spark.range(size)).count() == size
    assert sorted(path.name[:9] for path in tmp_path.glob("edition-*")) == [
        "edition-1",
        "edition-5",
        "edition-6",
    ]
    assert (
        current_run.superseded()[0] == previous_dir
        and len(current_run.superseded()) == 2
    )
    assert (tmp_path / "notes.txt").exists()


def test_publish_replaces_only_the_named_table(spark, tmp_path):
    for name, size in (("one", 1), ("two", 2), ("one", 0)):
        publish_table(spark.range(size), str(tmp_path), name)
    assert [
        get_named_table(spark, str(tmp_path), name).read().count()
        for name in ("one", "two")
    ] == [0, 2]
    with pytest.raises(ValueError, match="table name"):
        publish_table(spark.range(1), str(tmp_path), "../outside")
    with pytest.raises(FileNotFoundError):
        get_named_table(spark, str(tmp_path), "three").read()


def test_journal_rejects_duplicate_entry_from_concurrent_writer(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for version in range(1, 12):
        journal.add(version, {"entry": version})
        assert Journal(spark, str(tmp_path)).latest() == (version, {"entry": version})
    with pytest.raises(FileExistsError):
        Journal(spark, str(tmp_path)).add(11, "late")


def test_rows_are_numbered_across_files_of_unequal_size(spark, tmp_path):
    csv_table = StoredTable(spark, str(tmp_path), file_format="csv")
    df = (
        spark.range(0, 900, 1, 9)
        .filter("id % 7 <= id / 150")
        .selectExpr("id", "'two\\nlines' AS text")
    )
    numbered_rows = sorted(
        with_file_position(csv_table.replace(df), "row_no").collect()
    )
    assert len(list(Path(csv_table.folders()[0]).glob("*.csv"))) == 9
    assert [row[:2] for row in numbered_rows] == list(
        enumerate((row.id for row in df.collect()), start=1)
    )


def test_only_a_small_lookup_is_broadcast(spark):
    def get_join_plan(max_rows):
        return get_physical_plan(
            spark.range(10**9).join(
                runtime.broadcast_if_small(spark.range(5), max_rows), "id"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(5)
    assert "SortMergeJoin" in get_join_plan(4)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="at most 4 rows"):
        runtime.collect_bounded(spark.range(5), 4, "rows")


def test_jobs_write_inside_the_shared_folder_by_default(spark):
    assert new_work_folder(spark).startswith(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert new_work_folder(spark) != new_work_folder(spark)


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://cluster.example", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("master", "named"), [("yarn", "hdfs:///scratch"), ("local[2]", None)]
)
def test_checkpoints_use_configured_dir_or_local_temp_dir(
    monkeypatch, tmp_path, master, named
):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    shared_dir = shared_folder(
        SimpleNamespace(sparkContext=context, conf={CHECKPOINT_DIR_KEY: named})
    )
    assert checkpoint_dirs == [shared_dir] and shared_dir.startswith(
        named or str(tmp_path)
    )
