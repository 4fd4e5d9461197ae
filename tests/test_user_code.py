import pytest
from pyspark.sql import functions as F

from keystrand.examples import CountAndExtremeTracker, DriftDetector
from keystrand.operators.alerts import SERIES_KEY, jump_alerts
from keystrand.operators.processors import KeyedProcessor, LookupProcessor
from keystrand.operators.user_code import flat_map_records, map_records, process_keyed
from keystrand.plans.common import create_table
from keystrand.sources.literals import from_rows, from_sequence
from keystrand.sources.tables import load
from keystrand.streaming import state as stream_state
from keystrand.streaming.processors import (
    PROCESSOR_STATE_SCHEMA,
    read_processor_state,
    start_processor,
)
from keystrand.streaming.replay import Replay
from keystrand.streaming.runner import start_stream
from keystrand.streaming.snapshots import Snapshot
from tests.support import assert_rows, collect_tuples


class JumpDetector(KeyedProcessor):
    def setup(self, state):
        self.last = state.map("last", "string", "double")

    def store(self, record):
        self.last[record["kind"]] = record["reading"]

    def process(self, record):
        previous = self.last.get(record["kind"])
        current = record["reading"]
        self.store(record)
        if previous and current is not None and abs(previous - current) > 1:
            yield {"seq": record["seq"], "delta": abs(previous - current)}


class ParallelJumpDetector(JumpDetector, LookupProcessor):
    pass


class CountProcessor(KeyedProcessor):
    def setup(self, state):
        self.count = state.value("count", "bigint")

    def process(self, record):
        self.count.set((self.count.get() or 0) + 1)
        yield record["seq"], self.count.get()


class BasketProcessor(KeyedProcessor):
    def setup(self, state):
        self.items = state.map("items", "string", "int")

    def process(self, record):
        self.items.update(dict.fromkeys(record["add"], record["seq"]))
        self.items.pop(record["remove"], None)
        yield record["seq"], "".join(sorted(self.items))


def run_streaming_processor(df, keys, processor, schema):
    """Run the processor on a stream and return its output. Each micro-batch has files with overlapping ``seq`` ranges."""
    replay = Replay(df.repartition(3), ["seq"], min_batches=3)
    sink = create_table(df.sparkSession, "results")
    replay.run(
        lambda: start_processor(
            replay.stream(), keys, ["seq"], processor, schema, sink, replay.options
        )
    )
    return sink.read()


def test_records_reach_user_code_unchanged(spark):
    schema = "i bigint, d double, s string, b binary, l array<int>, m map<string,int>, r struct<x: int>"
    records = [
        (2**63 - 1, float("nan"), "", b"\xff", [1, None], {"k": 1}, {"x": 1}),
        (None,) * 7,
    ]
    df = from_rows(spark, records, schema)
    assert_rows(map_records(df, lambda record: record, schema), collect_tuples(df))


@pytest.mark.parametrize(
    ("result", "schema"),
    [
        ((1.5,), "x bigint"),
        ((2**40,), "x int"),
        ((True,), "x double"),
        ((1,), "x string"),
        (("ab",), "x array<string>"),
        (([1.5],), "x array<int>"),
        (({"k": 1},), "x map<string,string>"),
        ((None,), "x int not null"),
        ((1, 2), "x int"),
        ({"y": 1}, "x int"),
        (None, "x int"),
    ],
)
def test_output_schema_mismatch_fails_job(spark, result, schema):
    with pytest.raises(Exception, match="TypeError"):
        map_records(spark.range(1), lambda _: result, schema).collect()


def test_flat_map_adds_output_index_per_record(spark):
    result_df = flat_map_records(
        spark.range(3), lambda record: [record] * record["id"], "id bigint"
    )
    assert_rows(result_df, [(1, 0), (2, 0), (2, 1)])


def test_map_records_supports_streaming(spark):
    replay = Replay(spark.range(3))
    sink = create_table(spark, "results")
    doubled_df = map_records(
        replay.stream(), lambda record: (2 * record["id"],), "n bigint"
    )
    replay.run(lambda: start_stream(doubled_df, sink.write, replay.options))
    assert_rows(sink.read(), [(0,), (2,), (4,)])


@pytest.mark.parametrize("jumps", [JumpDetector, ParallelJumpDetector])
def test_custom_processor_matches_jump_alerts_in_batch_and_streaming(
    spark, odd_dir, tiny_slices, jumps
):
    readings_df = load(spark, odd_dir, "sensor_readings")
    schema = "seq bigint, delta double"
    expected = collect_tuples(jump_alerts(readings_df).select("seq", "delta"))
    assert_rows(
        process_keyed(readings_df, ["sensor_id"], ["seq"], jumps(), schema), expected
    )
    assert_rows(
        run_streaming_processor(readings_df, ["sensor_id"], jumps(), schema), expected
    )


def test_state_is_preserved_across_all_records_of_a_hot_key(spark, tiny_slices):
    keys = ["hot", "hot", None] * 20 + ["cold"]
    df = from_sequence(spark, [(key,) for key in keys], "key string")
    expected = [(seq, keys[: seq + 1].count(key)) for seq, key in enumerate(keys)]
    assert_rows(
        process_keyed(
            df, ["key"], ["seq"], CountProcessor(), "seq bigint, count bigint"
        ),
        expected,
    )


def test_hot_key_with_increasing_readings_is_processed_in_one_pass(
    spark, tiny_slices, capsys
):
    increasing_readings = [("s", "k", n / 4) for n in range(500)]
    df = from_sequence(
        spark, increasing_readings, "sensor_id string, kind string, reading double"
    )
    result_df = process_keyed(
        df, SERIES_KEY, ["seq"], DriftDetector(), DriftDetector.result
    )
    result_df.explain()
    assert (
        capsys.readouterr().out.count("MapInArrow") == 1 and not result_df.inputFiles()
    )
    assert_rows(
        result_df.select("seq", "anchor_seq"), [(n, n - 5) for n in range(5, 500, 5)]
    )


@pytest.mark.parametrize(
    "fault",
    [
        {"store": lambda self, record: self.last.pop("k", None)},
        {"store": lambda self, record: "k" in self.last},
        {"process": lambda self, record: []},
        {"process": lambda self, record: JumpDetector.store(self, record)},
    ],
    ids=["store removes", "store reads", "process does not store", "process writes"],
)
def test_lookup_processor_contract_violation_fails_on_single_record(spark, fault):
    invalid_processor = type("Broken", (ParallelJumpDetector,), fault)()
    with pytest.raises(Exception, match="TypeError"):
        df = from_sequence(spark, [("k", 1.0)], "kind string, reading double")
        process_keyed(
            df, ["kind"], ["seq"], invalid_processor, "seq bigint, delta double"
        ).collect()


def test_streaming_hot_key_sort_spills_to_disk(spark, monkeypatch):
    class SpillingSorter(stream_state.ExternalSorter):
        def _next_limit(self):
            return 0

    monkeypatch.setattr(stream_state, "ExternalSorter", SpillingSorter)
    df = spark.range(3000).select(F.col("id").alias("seq"), F.lit("hot").alias("key"))
    assert_rows(
        run_streaming_processor(
            df, ["key"], CountProcessor(), "seq bigint, count bigint"
        ),
        [(n, n + 1) for n in range(3000)],
    )


def test_upgrade_rejects_implicitly_dropping_map_state(spark, tmp_path):
    replay = Replay(
        from_sequence(
            spark, [("s", "k", 1.0)], "sensor_id string, kind string, reading double"
        )
    )
    snapshot = Snapshot(spark, str(tmp_path), "old", PROCESSOR_STATE_SCHEMA)
    stream_df = replay.stream()

    def start_query(processor, options, restore_from=None):
        sink = create_table(spark, "results")
        return start_processor(
            stream_df,
            SERIES_KEY,
            ["seq"],
            processor,
            processor.result,
            sink,
            options,
            restore_from,
        )

    replay.run(
        lambda: start_query(CountAndExtremeTracker("lowest", min), replay.options),
        restart=False,
    )
    snapshot.save(read_processor_state(spark, replay.options.checkpoint))
    with pytest.raises(ValueError, match="would drop the saved maps \\['lowest'\\]"):
        start_query(
            CountAndExtremeTracker("highest", max), replay.redeployed(), snapshot
        )


def test_struct_state_survives_a_restart(spark, odd_dir):
    readings_df = load(spark, odd_dir, "sensor_readings")
    expected = collect_tuples(
        process_keyed(
            readings_df, SERIES_KEY, ["seq"], DriftDetector(), DriftDetector.result
        )
    )
    assert_rows(
        run_streaming_processor(
            readings_df, SERIES_KEY, DriftDetector(), DriftDetector.result
        ),
        expected,
    )


def test_state_schema_mismatch_fails_stream(spark):
    changes_df = from_rows(
        spark, [(2**40, 1, "a", None)], "seq bigint, key int, add string, remove string"
    )
    with pytest.raises(Exception, match="TypeError"):
        run_streaming_processor(
            changes_df, ["key"], BasketProcessor(), "seq bigint, items string"
        )


def test_map_state_deletions_survive_a_restart(spark):
    changes_df = from_sequence(
        spark, [("abc", None), ("d", "a"), ("", "b")], "add string, remove string"
    )
    result_df = run_streaming_processor(
        changes_df.withColumn("key", F.lit(1)),
        ["key"],
        BasketProcessor(),
        "seq bigint, items string",
    )
    assert_rows(result_df, [(0, "abc"), (1, "bcd"), (2, "cd")])
