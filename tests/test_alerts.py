import pytest

from keystrand.operators.alert_reports import group_alert_episodes, classify_alerts
from keystrand.operators.alerts import (
    JumpRule,
    alerts_and_readings,
    jump_alerts,
    with_formatted_line,
)
from keystrand.sources.literals import from_sequence
from keystrand.sources.tables import load
from tests.support import assert_rows, collect_tuples

NAN, INF = float("nan"), float("inf")
READING_SCHEMA = "sensor_id string, kind string, reading double, event_ms bigint"


def create_series_df(spark, values):
    """Create a single sensor series with decreasing event times, which must not affect the results."""
    return from_sequence(
        spark,
        [("s", "temp", value, -seq) for seq, value in enumerate(values)],
        READING_SCHEMA,
    )


@pytest.mark.parametrize(
    ("values", "rule", "alerts"),
    [
        ([10, 11, 12.5], JumpRule(), [(2, 1.5)]),
        ([1.2, 2.2], JumpRule(), [(1, 1.0000000000000002)]),
        ([10, 99, 10], JumpRule(), [(1, 89.0), (2, 89.0)]),
        ([10, 10.75, 11.5], JumpRule(), []),
        ([10, 10.75], JumpRule(threshold=0.5), [(1, 0.75)]),
        ([50, 0, 50, -0.0, 50], JumpRule(), [(1, 50.0), (3, 50.0)]),
        ([50, 0, 50], JumpRule(zero_is_missing=False), [(1, 50.0), (2, 50.0)]),
        ([10, None, 50, NAN, 90], JumpRule(), []),
        ([10, INF, INF], JumpRule(), [(1, INF)]),
    ],
)
def test_jump_rule(spark, values, rule, alerts):
    assert_rows(
        jump_alerts(create_series_df(spark, values), rule).select("seq", "delta"),
        alerts,
    )


def test_output_follows_arrival_order_with_out_of_order_event_times(spark):
    events = [
        ("123", 90.5, 1722960137000),
        ("456", 91.2, 1722930000000),
        ("123", 101.2, 1722920123901),
        ("456", 38.5, 1722980000000),
        ("123", 90.5, 1722970137908),
        ("789", 55.1, 1722970137901),
        ("789", 55.4, 1722960191904),
        ("789", 50.99, 1722950115203),
    ]
    readings_df = from_sequence(
        spark,
        [(sensor_id, "temp", value, event_ms) for sensor_id, value, event_ms in events],
        READING_SCHEMA,
    )
    lines_df = (
        with_formatted_line(alerts_and_readings(readings_df))
        .orderBy("seq", "emit_idx")
        .select("line")
    )
    assert [line for (line,) in collect_tuples(lines_df)] == [
        "id=123|kind=temp|value=90.5|timestamp=1722960137000",
        "id=456|kind=temp|value=91.2|timestamp=1722930000000",
        "id=123|value=101.2|message=Sensor offset alert!|delta=10.700000000000003",
        "id=123|kind=temp|value=101.2|timestamp=1722920123901",
        "id=456|value=38.5|message=Sensor offset alert!|delta=52.7",
        "id=456|kind=temp|value=38.5|timestamp=1722980000000",
        "id=123|value=90.5|message=Sensor offset alert!|delta=10.700000000000003",
        "id=123|kind=temp|value=90.5|timestamp=1722970137908",
        "id=789|kind=temp|value=55.1|timestamp=1722970137901",
        "id=789|kind=temp|value=55.4|timestamp=1722960191904",
        "id=789|value=50.99|message=Sensor offset alert!|delta=4.409999999999997",
        "id=789|kind=temp|value=50.99|timestamp=1722950115203",
    ]


def test_readings_of_same_sensor_are_partitioned_by_kind(spark):
    readings = [("s", "temp", 10, 0), ("s", "humidity", 80, 0), ("s", "temp", 10.5, 0)]
    assert jump_alerts(from_sequence(spark, readings, READING_SCHEMA)).isEmpty()


def test_classifies_alerts_and_groups_episodes(spark):
    readings_df = create_series_df(spark, [10, 99, 10, 10, 30, 30.5, 60])
    expected_verdicts = [(1, "spike"), (2, "return"), (4, "shift"), (6, "unclear")]
    assert_rows(
        classify_alerts(readings_df).select("seq", "verdict"), expected_verdicts
    )
    assert_rows(
        group_alert_episodes(readings_df).drop("sensor_id", "kind"),
        [(1, 2, 2, 89.0), (4, 4, 1, 20.0), (6, 6, 1, 29.5)],
    )


def test_alert_lines_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir, capsys):
    with_formatted_line(
        alerts_and_readings(load(spark, sample_dir, "sensor_readings"))
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan
