"""End-to-end CLI tests for every job, using local directories in place of external services."""

import json
import shutil
import subprocess
import sys
from pathlib import Path

import pytest

from keystrand.cli import main
from keystrand.jobs.topics import ROUTES, read_archive
from keystrand.plans import alerts_sql, messages_sql, topics_sql, totals_sql
from keystrand.sinks.folders import AppendTable
from tests.support import assert_matches_sql, run_sql, read_table_rows


@pytest.fixture
def copy_table(odd_dir, tmp_path):
    def copy(table, dir_name="input"):
        (tmp_path / dir_name).mkdir()
        shutil.copy(f"{odd_dir}/{table}.parquet", tmp_path / dir_name)
        return tmp_path / dir_name

    return copy


def run(command):
    main(command.split())


def test_default_command_prints_two_rows_from_both_sinks(tmp_path, monkeypatch):
    monkeypatch.setenv("PYTHONPATH", str(Path(__file__).parent.parent), prepend=":")
    command = [sys.executable, "-m", "keystrand"]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=300
    )
    output = result.stdout + result.stderr
    assert result.returncode == 0, output
    assert "struct<id:bigint,data:string>" in output
    assert output.count("id=1|data=Hi\n") == output.count("id=2|data=Hello\n") == 2


def test_file_alerts_preserve_arrival_order_with_each_alert_before_its_reading(
    spark, tmp_path
):
    files = {
        "1.json": [("a", 90.5, 9), ("b", 91.2, 8), ("a", 101.2, 7)],
        "2.json": [("b", 89.2, 6), ("a", 5, 5)],
    }
    (tmp_path / "in").mkdir()
    for name, readings in files.items():
        records = [
            {"id": sensor_id, "kind": "temp", "value": value, "timestamp": ts}
            for sensor_id, value, ts in readings
        ]
        (tmp_path / "in" / name).write_text(
            json.dumps([*records, "no object"], indent=2)
        )
    sink_args = f"--sink text:{tmp_path}/out --quarantine table:{tmp_path}/bad"
    run(f"file-alerts --input {tmp_path}/in {sink_args} --threshold 2.5")
    (output_file,) = tmp_path.glob("out/batch-*/part-*")
    assert output_file.read_text().splitlines() == [
        "id=a|kind=temp|value=90.5|timestamp=9",
        "id=b|kind=temp|value=91.2|timestamp=8",
        "id=a|value=101.2|message=Sensor offset alert!|delta=10.700000000000003",
        "id=a|kind=temp|value=101.2|timestamp=7",
        "id=b|kind=temp|value=89.2|timestamp=6",
        "id=a|value=5.0|message=Sensor offset alert!|delta=96.2",
        "id=a|kind=temp|value=5.0|timestamp=5",
    ]
    assert (
        AppendTable(spark, f"{tmp_path}/bad")
        .read()
        .where("problem = 'not_object'")
        .count()
        == 2
    )

    run(f"load-files --input {tmp_path}/in --store {tmp_path}/store")
    assert spark.read.parquet(f"{tmp_path}/store/load-0/readings").count() == 5


def test_file_stream_preserves_series_state_across_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, value in ("z.json", 1), ("a.json", 5):
        (tmp_path / "in" / name).write_text(json.dumps([{"id": "s", "value": value}]))
        run(
            f"file-alerts --input {tmp_path}/in --sink table:{tmp_path}/out --checkpoint {tmp_path}/job --drain"
        )
    assert [
        row.line
        for row in sorted(AppendTable(spark, f"{tmp_path}/out").read().collect())
    ] == [
        "id=s|kind=None|value=1.0|timestamp=None",
        "id=s|value=5.0|message=Sensor offset alert!|delta=4.0",
        "id=s|kind=None|value=5.0|timestamp=None",
    ]


@pytest.mark.parametrize(
    ("job", "table", "streams", "sql"),
    [
        ("running-total", "keyed_amounts", False, totals_sql.RUNNING_TOTALS),
        ("running-total", "keyed_amounts", True, totals_sql.RUNNING_TOTALS),
        ("tag-lookup", "tagged_messages", False, messages_sql.LOOKUP_LINES),
    ],
    ids=["totals", "totals stream", "lookups"],
)
def test_keyed_jobs_match_reference_sql(
    spark, odd_dir, tmp_path, copy_table, job, table, streams, sql
):
    streaming_args = f"--checkpoint {tmp_path}/job --drain" if streams else ""
    run(
        f"{job} --input {copy_table(table)} --sink table:{tmp_path}/out {streaming_args}"
    )
    assert_matches_sql(AppendTable(spark, f"{tmp_path}/out").read(), sql, odd_dir)


def test_streaming_lookup_matches_batch_output_and_quarantine(
    spark, tmp_path, copy_table
):
    def run_lookup(name, extra_args=""):
        sink_args = (
            f"--sink text:{tmp_path}/{name} --quarantine text:{tmp_path}/{name}-bad"
        )
        run(f"tag-lookup --input {input_dir} {sink_args} {extra_args}")
        files_per_sink = [
            tmp_path.glob(f"{sink_dir}/batch-*/part-*")
            for sink_dir in (name, f"{name}-bad")
        ]
        return [
            sorted(line for file in files for line in file.read_text().splitlines())
            for files in files_per_sink
        ]

    input_dir = copy_table("tagged_messages")
    lines, quarantined = run_lookup("batch")
    assert (
        lines
        and quarantined
        and run_lookup("stream", f"--checkpoint {tmp_path}/job --drain")
        == [lines, quarantined]
    )
    run(
        f"lookup-snapshot --checkpoint {tmp_path}/job --snapshot {tmp_path}/snapshots/first"
    )
    assert not spark.read.parquet(f"{tmp_path}/snapshots/first").isEmpty()


def test_restored_stream_reads_only_files_added_after_snapshot(spark, tmp_path):
    command = f"running-total --input {tmp_path}/in --sink table:{tmp_path}/out --drain"
    for seq, name in enumerate("zma", 1):
        amount_df = spark.sql(
            f"SELECT {seq}L AS seq, 'k' AS amount_key, {10**seq}L AS amount"
        )
        amount_df.write.parquet(f"{tmp_path}/in/day {seq}")
        restore_args = f"--restore {tmp_path}/snapshots/LATEST" if seq > 1 else ""
        run(
            f"{command} --checkpoint {tmp_path}/{name} --state-partitions {seq} {restore_args}"
        )
        run(
            f"total-snapshot --checkpoint {tmp_path}/{name} --snapshot {tmp_path}/snapshots/{name}"
        )
        for path in tmp_path.glob("in/*/*.parquet"):
            path.write_text("spoiled for the test, so that opening it again would fail")
    assert sorted(
        row.total for row in AppendTable(spark, f"{tmp_path}/out").read().collect()
    ) == [10, 110, 1110]


def test_multiple_inserts_can_target_same_table(spark, odd_dir, tmp_path, copy_table):
    command = f"sql-inserts --input {copy_table('source_rows')} --output {tmp_path} --checkpoint {tmp_path}/job --drain"
    main(
        [
            *command.split(),
            "--copy-to",
            "t",
            "--sql",
            "insert into t select * from simple_source where id is null",
        ]
    )
    expected_sql = "SELECT row_id AS id, row_data AS data FROM source_rows UNION ALL FROM source_rows WHERE row_id IS NULL"
    assert_matches_sql(
        AppendTable(spark, f"{tmp_path}/t").read(), expected_sql, odd_dir
    )


def test_alert_stream_and_snapshot(spark, odd_dir, tmp_path, copy_table):
    checkpoint_args = f"--checkpoint {tmp_path}/job"
    run(
        f"alert-stream --input {copy_table('sensor_readings')} --sink table:{tmp_path}/out {checkpoint_args} --drain"
    )
    run(f"alert-snapshot {checkpoint_args} --snapshot {tmp_path}/snapshots/first")
    assert_matches_sql(
        AppendTable(spark, f"{tmp_path}/out").read(),
        alerts_sql.ALERTS_AND_READINGS,
        odd_dir,
    )
    snapshot_df = spark.read.parquet(f"{tmp_path}/snapshots/first").withColumnRenamed(
        "reading", "last_reading"
    )
    assert_matches_sql(snapshot_df, alerts_sql.LAST_READINGS, odd_dir)


def test_topic_jobs(spark, odd_dir, tmp_path, copy_table):
    copy_table("topic_records", "input_topic")
    common_args = f"--brokers folder:{tmp_path} --drain"
    for _ in range(2):
        run(f"topic-relay {common_args} --checkpoint {tmp_path}/relay")
    run(
        f"topic-lag --brokers folder:{tmp_path} --checkpoint {tmp_path}/relay --sink table:{tmp_path}/lag"
    )
    assert {
        row.pending for row in AppendTable(spark, f"{tmp_path}/lag").read().collect()
    } == {0}
    relayed_df = spark.read.parquet(f"{tmp_path}/output_topic").select(
        "topic", "payload"
    )
    assert_matches_sql(
        relayed_df, f"SELECT topic, payload FROM ({topics_sql.RELAYED_VALUES})", odd_dir
    )

    target_args = f"--database folder:{tmp_path} --table messages --recipients DESK01 DESK02 DESK05"
    run(f"topic-to-database {common_args} --checkpoint {tmp_path}/job {target_args}")
    assert_matches_sql(
        AppendTable(spark, f"{tmp_path}/messages").read(),
        topics_sql.MESSAGES_WITH_LOOKUPS,
        odd_dir,
    )


def test_topic_maintenance_jobs(spark, odd_dir, tmp_path, copy_table):
    def count_rows(*table_dirs):
        return sum(
            AppendTable(spark, f"{tmp_path}/{table_dir}").read().count()
            for table_dir in table_dirs
        )

    copy_table("topic_records", "input_topic")
    common_args = f"--brokers folder:{tmp_path} --drain --checkpoint {tmp_path}/job"
    run(f"topic-archive {common_args}-1 --output {tmp_path}/archive")
    run(f"topic-route {common_args}-2 --output {tmp_path}")
    run(f"topic-dedup {common_args}-3 --sink table:{tmp_path}/firsts")
    run(
        f"topic-replay {common_args}-4 --sink table:{tmp_path}/replayed --since 2025-03-06T12:00Z"
    )
    total_records = len(run_sql(topics_sql.ROUTED_RECORDS, odd_dir))
    assert (
        read_archive(spark, f"{tmp_path}/archive").count()
        == count_rows(*ROUTES)
        == total_records
    )
    assert (
        count_rows("firsts")
        == len(run_sql(topics_sql.FIRST_COPIES, odd_dir))
        < total_records
    )
    assert (
        count_rows("replayed")
        == len(run_sql(topics_sql.RECORDS_SINCE, odd_dir))
        < total_records
    )


def test_shard_jobs_start_from_latest_position_by_default(
    spark, odd_dir, tmp_path, copy_table
):
    copy_table("shard_records", "input_stream")
    common_args = f"--endpoint folder:{tmp_path} --drain"
    run(f"shard-relay {common_args} --checkpoint {tmp_path}/latest")
    assert spark.read.parquet(f"{tmp_path}/output_stream").isEmpty()
    run(
        f"shard-relay {common_args} --checkpoint {tmp_path}/oldest --position TRIM_HORIZON"
    )
    assert spark.read.parquet(f"{tmp_path}/output_stream").count() == len(
        read_table_rows(odd_dir, "shard_records")
    )

    run(
        f"shard-to-items {common_args} --checkpoint {tmp_path}/job --position TRIM_HORIZON --table items"
    )
    assert not AppendTable(spark, f"{tmp_path}/items").read().isEmpty()

    run(
        f"shard-alerts {common_args} --checkpoint {tmp_path}/alerts --position TRIM_HORIZON --brokers folder:{tmp_path}"
    )
    assert (
        b"Sensor offset alert!"
        in spark.read.parquet(f"{tmp_path}/output_topic").first().payload
    )


def test_runs_builtin_query_by_name(spark, odd_dir, tmp_path):
    run(f"query alerts.alert_episodes --input {odd_dir} --sink table:{tmp_path}")
    assert_matches_sql(
        AppendTable(spark, str(tmp_path)).read(), alerts_sql.EPISODES, odd_dir
    )
    with pytest.raises(SystemExit, match="no query"):
        run(f"query alerts --input {odd_dir}")
