"""Tests for batch and streaming ingestion of uploaded files. The malformed files are synthetic."""

import json
import os
import time

import pytest

from keystrand.cli import main
from keystrand.operators.readings import parse_uploads
from keystrand.sinks.folders import AppendTable
from keystrand.sources.literals import from_rows
from keystrand.sources.tables import SCHEMAS
from tests.support import assert_rows, collect_tuples


def write_upload_file(folder, name, value, days_old=0):
    path = folder / "in" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        value if isinstance(value, str) else json.dumps([{"id": "s", "value": value}])
    )
    os.utime(path, (time.time() - days_old * 86_400,) * 2)


def run_file_alerts(spark, folder, run_name, *extra_args):
    sink_args = f"--sink table:{folder}/{run_name}/lines --quarantine table:{folder}/{run_name}/bad"
    main([*f"file-alerts --input {folder}/in {sink_args}".split(), *extra_args])
    return [
        sorted(
            collect_tuples(AppendTable(spark, f"{folder}/{run_name}/{table}").read())
        )
        for table in ("lines", "bad")
    ]


def test_batch_and_stream_load_and_quarantine_the_same_files(spark, tmp_path):
    valid_files = {
        "a.json": 10,
        "d.JSON": 50,
        "odd [1] {x} 100%.json": 50.5,
        "sub folder/é.json": 20,
    }
    invalid_files = {"_c.json": 1, "b.json": "", "cut.json": "[{", "notes.txt": 2}
    for days_old, (name, value) in enumerate((valid_files | invalid_files).items()):
        write_upload_file(tmp_path, name, value, 4 * days_old)
    lines, quarantined = run_file_alerts(spark, tmp_path, "batch")
    assert [line.split("|")[1] for *_, line in lines if "alert" in line] == [
        "value=50.0",
        "value=20.0",
    ]
    assert len(lines) == 6
    problems = {name.rpartition("/")[2]: problem for _, name, _, problem in quarantined}
    assert problems == dict(
        zip(invalid_files, ["hidden_name", "empty", "malformed", "other_name"])
    )
    stream_args = "--checkpoint", f"{tmp_path}/job", "--drain", "--files-per-batch", "3"
    assert run_file_alerts(spark, tmp_path, "stream", *stream_args) == [
        lines,
        quarantined,
    ]
    assert len(list(tmp_path.glob("stream/lines/batch-*"))) == 3


def test_new_upload_is_processed_regardless_of_modification_time(spark, tmp_path):
    stream_args = "--checkpoint", f"{tmp_path}/job", "--drain", "--pattern", "*.log"
    for name, value, days_old in ("z.log", 1, 0), ("a.log", 5, 8):
        write_upload_file(tmp_path, name, value, days_old)
        lines, quarantined = run_file_alerts(spark, tmp_path, "stream", *stream_args)
    assert [row[:3] for row in lines] == [
        (1, 0, 1),
        (2, 0, 0),
        (2, 0, 1),
    ] and not quarantined


@pytest.mark.parametrize(
    ("field", "problem", "reading"),
    [
        (f'"x": [{"7" * 1100}, "{"7" * 1100}", -0.{"7" * 1100}e5]', None, 1.5),
        (f'"value": 2.{"0" * 1100}', None, 2.0),
        (f'"{"n" * 60_000}": "{"v" * 60_000}"', None, 1.5),
        (f'"x": {"[" * 1100}{"]" * 1100}', "too_deep", None),
        (f'"x": 0{"7" * 1100}', "malformed", None),
        (f'{"7" * 1100}: 1', "malformed", None),
        (f'"{"n" * 60_000}\\x": 1', "malformed", None),
    ],
    ids=[
        "long numbers",
        "long value",
        "long name",
        "deep",
        "leading zero",
        "number as name",
        "bad escape",
    ],
)
def test_parse_uploads_handles_parser_limits(spark, field, problem, reading):
    files_df = from_rows(
        spark,
        [(1, "f", f'[{{"id": "s", "value": 1.5, {field}}}]')],
        SCHEMAS["sensor_files"],
    )
    assert_rows(
        parse_uploads(files_df).select("problem", "reading"), [(problem, reading)]
    )
