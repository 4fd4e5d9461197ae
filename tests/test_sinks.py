import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from keystrand.jobs.lookups import run_lookups
from keystrand.jobs.tables import SINK_SCHEMA, run_fan_out, run_reading_upsert
from keystrand.jobs.uploads import ReadingStore
from keystrand.operators.items import ITEM_KEY, preview_changes
from keystrand.plans.alerts import sensor_alert_backfill
from keystrand.plans.common import create_table
from keystrand.plans.sensors import sensor_files_load
from keystrand.sinks import folders
from keystrand.sinks.catalog import CatalogTable
from keystrand.sinks.folders import AppendTable, ReplaceTable, UpsertTable
from keystrand.sources.literals import from_messages, from_rows
from keystrand.sources.tables import SCHEMAS, load
from keystrand.sources.uploads import UploadFolder
from keystrand.workspace import new_folder_path
from tests.support import assert_rows, read_table_rows, collect_tuples


def create_df_failing_on_last_row(spark):
    return spark.range(8).select(
        F.when(F.col("id") < 7, F.col("id"))
        .otherwise(F.raise_error("broken"))
        .alias("id")
    )


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id in "a", "b", "a":
        AppendTable(spark, str(tmp_path)).write(spark.range(1), batch_id)
    assert_rows(AppendTable(spark, str(tmp_path)).read(), [(0,), (0,)])


@pytest.mark.parametrize("kind", [AppendTable, ReplaceTable])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path))
    table.write(spark.range(1), "a")
    with pytest.raises(Exception, match="broken"):
        table.write(create_df_failing_on_last_row(spark), "b")
    assert_rows(table.read(), [(0,)])


def test_declared_schema_rejects_mismatched_columns_and_types(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SINK_SCHEMA)
    with pytest.raises(ValueError, match="has the columns"):
        table.write(spark.range(1))
    with pytest.raises(Exception, match="INVALID_COLUMN_OR_FIELD_DATA_TYPE"):
        table.write(from_rows(spark, [("1", "text")], ["id", "data"]))


def test_stale_batch_does_not_overwrite_newer_upsert(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], ["version"], withdrawn="gone")
    schema = "key string, version int, gone boolean"
    stale_df = from_rows(
        spark, [("a", 1, False), ("b", 1, False), (None, 1, False)], schema
    )
    for batch_df in (
        stale_df,
        from_rows(spark, [("a", 2, True), (None, 2, False)], schema),
        stale_df,
    ):
        table.write(batch_df)
    assert_rows(table.read(), [("b", 1), (None, 2)])


def test_compaction_preserves_rows_and_reads_skip_compacted_batches(spark, tmp_path):
    def open_table():
        return UpsertTable(spark, str(tmp_path), ["key"], ["version"], withdrawn="gone")

    def write_batch(batch_id, *rows):
        open_table().write(
            from_rows(spark, rows, "key string, version int, gone boolean"), batch_id
        )

    write_batch("first", ("a", 1, False), ("b", 1, False))
    write_batch("second", ("a", 2, True))
    open_table().compact()
    write_batch("late", ("a", 1, False), ("c", 1, False))
    assert_rows(open_table().read(), [("b", 1), ("c", 1)])
    assert {path.split("/")[-2] for path in open_table().read().inputFiles()} == {
        "rows",
        "batch-late",
    }
    open_table().compact()
    assert_rows(open_table().read(), [("b", 1), ("c", 1)])
    assert all("/base-2/" in path for path in open_table().read().inputFiles())


def test_upsert_table_compacts_automatically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "BATCHES_PER_COMPACTION", 3)
    table = UpsertTable(spark, str(tmp_path), ["key"], ["version"])
    for version in range(4):
        table.write(
            from_rows(spark, [("a", version)], "key string, version int"), str(version)
        )
    assert_rows(table.read(), [("a", 3)])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "rows",
        "batch-3",
    }


def test_backfill_overwrites_previous_output(spark, odd_dir, tmp_path):
    first_run_rows = collect_tuples(
        sensor_alert_backfill(spark, odd_dir, str(tmp_path))
    )
    assert first_run_rows
    assert_rows(sensor_alert_backfill(spark, odd_dir, str(tmp_path)), first_run_rows)


def test_upsert_is_idempotent_and_quarantines_rows_with_missing_keys(
    spark, odd_dir, tmp_path
):
    readings_df = load(spark, odd_dir, "sensor_readings")
    table = UpsertTable(spark, str(tmp_path), ITEM_KEY, ["seq"])
    run_reading_upsert(readings_df, table, create_table(spark, "quarantine"))
    first_run_rows = collect_tuples(table.read())
    quarantine = create_table(spark, "quarantine")
    run_reading_upsert(readings_df, table, quarantine)
    assert_rows(table.read(), first_run_rows)
    missing_key_rows = [
        row
        for row in read_table_rows(odd_dir, "sensor_readings")
        if not row["sensor_id"] or row["event_ms"] is None
    ]
    assert_rows(quarantine.read(), [tuple(row.values()) for row in missing_key_rows])


def test_preview_treats_matching_null_nan_and_signed_zero_as_unchanged(spark):
    nan = float("nan")
    cases = [
        (None, None, "same"),
        (nan, nan, "same"),
        (0.0, -0.0, "same"),
        (None, nan, "update"),
    ]
    stored_items = [
        ("s", str(event_ms), None, old) for event_ms, (old, _, _) in enumerate(cases)
    ]
    readings = [
        (event_ms, "s", None, new, event_ms)
        for event_ms, (_, new, _) in enumerate(cases)
    ]
    changes_df = preview_changes(
        from_rows(spark, readings, SCHEMAS["sensor_readings"]),
        from_rows(spark, stored_items, SCHEMAS["stored_readings"]),
    )
    assert_rows(
        changes_df.select("ts_key", "action"),
        [(str(event_ms), case[2]) for event_ms, case in enumerate(cases)],
    )


def test_unencodable_update_is_quarantined_and_not_stored(spark):
    messages_df = from_messages(
        spark, [{"35": "X", "141": "lost", "58": None}, {"35": "P"}]
    )
    sink = create_table(spark, "lines")
    quarantine = create_table(spark, "quarantine")
    run_lookups(messages_df, sink, quarantine)
    assert_rows(sink.read(), [(1, None, "P", "red alert", "35=P")])
    assert_rows(quarantine.read(), collect_tuples(messages_df.where("seq = 0")))


def test_fan_out_appends_to_both_tables_and_returns_schema(spark, tmp_path):
    sinks = [
        CatalogTable.declare(spark, name, SINK_SCHEMA, str(tmp_path / name))
        for name in ("sink_a", "sink_b")
    ]
    source_df = from_rows(spark, [("Hi", 1), ("Hello", 2)], ["data", "id"])
    for _ in range(2):
        assert (
            run_fan_out(source_df, *sinks).simpleString()
            == "struct<data:string,id:bigint>"
        )
    for sink in sinks:
        assert_rows(sink.read(), [(1, "Hi"), (2, "Hello")] * 2)


def test_incremental_load_ingests_each_file_once_in_order(spark, tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    store = ReadingStore(spark, str(tmp_path / "store"))
    uploads = UploadFolder(spark, str(input_dir))
    # The truncated file is synthetic test data.
    for new_files in (
        {"m.json": ["a", "b"], "n.json": None, "o.json": []},
        {},
        {"b.json": ["c"]},
    ):
        for name, ids in new_files.items():
            (input_dir / name).write_text(
                '[{"id": '
                if ids is None
                else json.dumps([{"id": sensor_id} for sensor_id in ids])
            )
        store.load(uploads)
    assert_rows(
        store.readings().select("seq", "file_id", "sensor_id"),
        [(0, 1, "a"), (1, 1, "b"), (2, 4, "c")],
    )
    assert_rows(store.quarantine().select("file_id", "problem"), [(2, "malformed")])
    assert store.files().count() == 4


def test_sensor_files_load_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = collect_tuples(sensor_files_load(spark, odd_dir, str(tmp_path)))
    assert_rows(sensor_files_load(spark, odd_dir, str(tmp_path)), first_run_rows)


def test_workspace_path_is_under_shared_checkpoint_dir(spark):
    assert new_folder_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_workspace_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder_path(cluster_session, "x")
