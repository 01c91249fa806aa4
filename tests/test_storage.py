"""Test stored tables, the shared workspace folder, and cleanup of scoped resources."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ordersieve.operators.id_set import LookupIds
from ordersieve.plans import sizing
from ordersieve.plans.costs import count_scanned_rows, measure_shuffle_cost
from ordersieve.plans.reuse import reused
from ordersieve.session import scoped_settings
from ordersieve.sources import storage
from ordersieve.sources.literals import create_dataframe
from ordersieve.sources.stored_table import StoredTable, upsert_totals
from ordersieve.sources.workspace import (
    new_workspace_folder,
    get_shared_folder,
    stage,
    stage_result,
)
from tests.compare import assert_rows_equal

SCHEMA = "name string, n long"


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, key=["name"])
    table.create(rows(spark, ("a", 1), ("b", 1), (None, 1)))
    return table


def rows(spark, *values):
    return create_dataframe(spark, values, SCHEMA)


def test_later_versions_apply_upserts_and_deletes(spark, table):
    table.write_changes(
        1, rows(spark, (None, 2), ("c", 2)), deleted=rows(spark, ("a", 0))
    )
    table.write_changes(2, rows(spark, ("c", 3)))
    assert_rows_equal(table.read(), [("b", 1), (None, 2), ("c", 3)])
    assert_rows_equal(table.read(1), [("b", 1), (None, 2), ("c", 2)])
    assert_rows_equal(table.read(0), [("a", 1), ("b", 1), (None, 1)])
    assert_rows_equal(table.read_changes(), [(None, 2), ("c", 3)])


def test_write_changes_is_idempotent_per_version(spark, tmp_path):
    log_table = StoredTable(spark, str(tmp_path), SCHEMA)
    for version in (1, 1, 2):
        log_table.write_changes(version, rows(spark, ("a", version)))
    assert_rows_equal(log_table.read(), [("a", 1), ("a", 2)])


def test_interrupted_write_preserves_previous_version(spark, table, stop_at_write):
    with stop_at_write(1):
        table.write_changes(1, rows(spark, ("a", 2)))
    assert table.version() == 0
    assert_rows_equal(table.read(), [("a", 1), ("b", 1), (None, 1)])
    table.write_changes(1, rows(spark, ("a", 2)))
    assert_rows_equal(table.read(), [("a", 2), ("b", 1), (None, 1)])


def test_compaction_bounds_folder_count_without_rewriting_base_snapshot(
    spark, table, tmp_path
):
    (snapshot_dir,), expected = tmp_path.iterdir(), {"a": 1, "b": 1, None: 1}
    for version in range(1, 51):
        previous, deleted_key = dict(expected), (
            f"k{version - 7}" if version % 2 else "a"
        )
        table.write_changes(
            version,
            rows(spark, (f"k{version}", 1), (None, version)),
            deleted=rows(spark, (deleted_key, 0)),
        )
        expected = {name: n for name, n in previous.items() if name != deleted_key} | {
            f"k{version}": 1,
            None: version,
        }
        assert len(list(tmp_path.iterdir())) <= 16
    assert snapshot_dir.exists()
    assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(table.read(49), previous.items())
    with pytest.raises(ValueError, match="merged"):
        table.read(2)


def test_lookup_scan_size_stays_bounded_as_table_grows(spark, tmp_path):
    def measure_lookup_scan(num_rows):
        stored_table = StoredTable(
            spark, str(tmp_path / str(num_rows)), "id long, n long", key=["id"]
        )
        stored_table.create(
            spark.range(num_rows).selectExpr(f"id * 7919 % {num_rows} AS id", "1 AS n")
        )
        stored_table.write_changes(
            1, create_dataframe(spark, [(5, 2), (-1, 2)], stored_table.schema)
        )
        matched_df = stored_table.read(
            matching=create_dataframe(
                spark, [(5,), (5,), (150_000,), (None,), (-(2**63),)], "id long"
            )
        )
        assert sorted(map(tuple, matched_df.collect())) == [(5, 2), (150_000, 1)]
        return count_scanned_rows([matched_df])

    assert (
        measure_lookup_scan(2_000_000) <= 1.5 * measure_lookup_scan(200_000) < 100_000
    )


@pytest.mark.parametrize(
    "ids", [[], [None], [5, 5, 63, 64, -1, 70, None, -(2**63), 2**63 - 1]]
)
def test_lookup_ids_are_evaluated_once_across_lookups(spark, tmp_path, ids):
    initial_rows = dict.fromkeys([*range(-70, 70), None, -(2**63), 2**63 - 1], 0)
    changes = {5: 1, 6: 1, 70: 1, None: 1}
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def track_read(key):
        read_count.add(1)
        return key

    stored_table = StoredTable(spark, str(tmp_path), "id long, n long", key=["id"])
    stored_table.create(
        create_dataframe(spark, initial_rows.items(), stored_table.schema)
    )
    stored_table.write_changes(
        1, create_dataframe(spark, changes.items(), stored_table.schema)
    )
    lookup_ids = LookupIds(
        create_dataframe(spark, zip(ids), "id long").select(
            track_read("id").alias("id")
        ),
        "id",
    )
    for version, snapshot in enumerate([initial_rows, initial_rows | changes]):
        assert_rows_equal(
            stored_table.read(version, matching=lookup_ids),
            [row for row in snapshot.items() if row[0] in ids],
        )
    assert read_count.value == len(ids)


def test_cleanup_removes_only_folders_created_by_current_run(
    spark, table, tmp_path, monkeypatch
):
    (previous_run_dir,) = tmp_path.iterdir()
    monkeypatch.setattr(storage, "_own_names", set())
    for n in (2, 3):
        table.start_anew(rows(spark, ("a", n)))
    storage.delete_temp_folder(spark, str(tmp_path))
    assert (
        table.discard_superseded() == [f"file:{previous_run_dir}"]
        and len(list(tmp_path.iterdir())) == 2
    )
    assert_rows_equal(table.read(0), [("a", 3)])


def test_upsert_totals_is_idempotent_and_writes_only_affected_keys(spark, table):
    for _ in range(2):
        upsert_totals(table, 1, rows(spark, (None, 5), ("c", 5)))
    assert_rows_equal(table.read(), [("a", 1), ("b", 1), (None, 6), ("c", 5)])
    assert_rows_equal(table.read_changes(), [(None, 6), ("c", 5)])


def test_data_is_staged_under_checkpoint_dir(spark):
    root = get_shared_folder(spark).removeprefix("file:")
    assert all(root in file for file in stage(spark.range(3), "numbers").inputFiles())
    assert new_workspace_folder(spark, "numbers") != new_workspace_folder(
        spark, "numbers"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_cluster_uses_configured_checkpoint_dir():
    checkpoint_dirs = [None]
    mock_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    mock_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch"}, sparkContext=mock_context
    )
    assert new_workspace_folder(mock_spark, "numbers").startswith(
        "hdfs:///scratch/numbers-"
    )


def test_settings_are_restored_and_caches_released_on_failure(spark):
    original_conf = spark.conf.getAll
    df = spark.range(3)
    overrides = {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False}
    with pytest.raises(InterruptedError), scoped_settings(spark, overrides), reused(df):
        assert (
            spark.conf.get("spark.sql.shuffle.partitions") == "3"
            and df.storageLevel.useMemory
        )
        raise InterruptedError
    assert spark.conf.getAll == original_conf and not df.storageLevel.useMemory


def test_stored_rows_are_not_shuffled_when_changed_ids_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    schema = "id long, n long"
    edge_case_ids = [None, -(2**63), 2**63 - 1]
    initial_rows = dict.fromkeys([*range(-5_000, 5_000), *edge_case_ids], 0)
    changes = dict.fromkeys([*range(-5_001, 5_000, 5), *edge_case_ids[:2]], 1)
    table = StoredTable(spark, str(tmp_path), schema, key=["id"])
    changes_df = create_dataframe(spark, changes.items(), schema)
    table.create(create_dataframe(spark, initial_rows.items(), schema))
    table.write_changes(1, changes_df)
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", 10_000)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        latest_df = table.read()
        replaced_df = table.read(0, matching=changes_df)
        latest_df.collect()
        replaced_df.collect()
    assert measure_shuffle_cost([latest_df, replaced_df]).rows < len(initial_rows) / 2
    assert_rows_equal(latest_df, (initial_rows | changes).items())
    assert_rows_equal(replaced_df, [(key, 0) for key in changes if key in initial_rows])


def test_stage_result_removes_only_its_intermediate_tables_even_on_failure(spark):
    input_df = stage(spark.range(3), "given")

    def duplicate_input():
        return stage_result(spark, lambda: stage(input_df, "interim"), "interim").union(
            input_df
        )

    def stage_and_fail():
        stage(input_df, "interim")
        raise InterruptedError("stopped by the test")

    result_df = stage_result(spark, duplicate_input, "outcome")
    with pytest.raises(InterruptedError):
        stage_result(spark, stage_and_fail, "outcome")
    assert storage.glob(spark, f"{get_shared_folder(spark)}/interim-*") == []
    assert (input_df.count(), result_df.count()) == (3, 6)
