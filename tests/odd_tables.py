"""Small tables of edge-case values. All data, including the malformed JSON and invalid UTF-8, is synthetic."""

import itertools
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from keystrand.operators.batches import resolve_schemas
from keystrand.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
KEYS = ["hot"] * 6 + [
    None,
    "",
    "Hot",
    "hot ",
    "a|b=c",
    "\u00e9",
    "e\u0301",
    "\U0001f600",
    "\uffee",
    "null",
]
KINDS = ["temperature"] * 4 + ["humidity", "pressure", None, "", "hot"]
READINGS = [10.0, 10.75, 11.0, 11.5, 1.2, 2.2, 99.0] * 3 + [
    None,
    0.0,
    -0.0,
    NAN,
    INF,
    -INF,
    5e-5,
    2e23,
    4e9,
]
EVENT_TIMES = [
    None,
    0,
    -1,
    -86_400_001,
    2**61 + 1,
    2**61 + 21_600_001,
    2**61 + 43_200_002,
] + [1_741_000_000_000 + hours * 3_600_000 for hours in range(0, 120, 3)]
TAG_VALUES = {
    "35": ["X"] * 4 + ["P"] * 4 + ["D", "x", "P ", ""],
    "49": KEYS,
    "56": ["DESK01", "DESK02", "DESK05"] * 2 + ["DESK03", "desk01"],
    "141": ["green", "green", "amber", "", "a=b", "x|141=injected", "two\nlines"],
    "11": list("abcdef"),
    "41": list("abcdefz"),
    "38": [
        "5",
        "-7",
        "+3",
        "007",
        "5\n",
        " 5",
        "1.0",
        "",
        "\u0663",
        "9007199254740993",
        "1" * 19,
    ],
    "44": ["1", "1.5", "-0.25", "+9999999999.99", "1.", ".5", "1.234", "12345678901"],
    "55": ["A", "A", "B", ""],
    "": ["no tag"],
    "a=b": ["c"],
    "135": ["X"],
}
JSON_VALUES = {
    "id": ['"hot"'] * 6
    + [
        '""',
        '"\\u00e9\\"\\\\"',
        '"\\ud83d\\ude00"',
        '"_x"',
        '"end"',
        "7",
        "null",
        '{"id":"x"}',
    ],
    "kind": ['"temperature"'] * 4 + ['"flow"', "null", "true", '["flow"]'],
    "value": [
        "10",
        "11.5",
        "99.25",
        "0",
        "-0.0",
        "-0",
        "5e-5",
        "1E16",
        "1e999",
        "1" * 25,
        '"17.5"',
        '"NaN"',
        "null",
    ],
    "timestamp": [
        "1",
        "2",
        "-3",
        str(2**63 - 1),
        str(2**63),
        "1.0",
        "1e3",
        '"2"',
        '""',
        "null",
        "false",
    ],
    "\\u0069d": ['"escaped name"'],
    "ID": ['"other field"'],
}
MALFORMED_JSON = [
    "",
    " \r\n\t",
    "\f",
    "plain text",
    "null",
    "12",
    '"[]"',
    "[]",
    '[{"id": "cut',
    '[{"id": "a"}',
    '[{"id": "a"}] trailing',
    '[{"id": "a"}],["end"]]',
    '{"id": "a"},"end"]',
    '[{"id": "a"}][]',
    '[{"id": "a"},]',
    "[{'id': 'a'}]",
    '[{"value": NaN}]',
    '[{"value": 01}]',
    '{"id": "a\\x", "timestamp": 1}',
    '{"id": "raw\nbreak", "timestamp": 1}',
    '\ufeff[{"id": "a"}]',
    '{"id": "bare", "timestamp": 1}',
]
EDGE_CASE_TOPICS = ["input_topic"] * 9 + ["Input_Topic", "007", "", "a/b=\u00e9" * 90]
INVALID_UTF8_PAYLOADS = [
    b"35=X|49=\xff",
    b"\xc0\x80",
    b"\xed\xa0\x80",
    b'{"id": "\xe2\x82"}',
]
BASE_TIMESTAMP = datetime(2025, 3, 6, 12, tzinfo=UTC)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)

    def generate_offsets(count: int) -> list[int]:
        increments = [rng.choice([1, 1, 1, 2, 50]) for _ in range(count)]
        return [offset - 3000 for offset in itertools.accumulate(increments)]

    def generate_tag_pairs() -> list[tuple]:
        tags = [
            tag
            for tag, prob in zip(TAG_VALUES, [0.95] * 3 + [0.6] * 6 + [0.05] * 3)
            if rng.random() < prob
        ]
        tags += rng.sample(list(TAG_VALUES), rng.choice([0, 0, 0, 2]))
        rng.shuffle(tags)
        return [(tag, rng.choice(TAG_VALUES[tag])) for tag in tags]

    def generate_json_object() -> str:
        names = [
            name
            for name, prob in zip(JSON_VALUES, [0.9] * 4 + [0.05] * 2)
            if rng.random() < prob
        ]
        names += rng.sample(list(JSON_VALUES), rng.choice([0, 0, 1]))
        return (
            "{"
            + ", ".join(f'"{name}": {rng.choice(JSON_VALUES[name])}' for name in names)
            + "}"
        )

    def generate_json_array() -> str:
        edge_cases = ["null", "3", '"{}"', "[{}]", "{}"]
        elements = [
            generate_json_object() if rng.random() < 0.9 else rng.choice(edge_cases)
            for _ in range(rng.randint(1, 20))
        ]
        return " [" + rng.choice([",", ",\r\n  "]).join(elements) + "]\n"

    def generate_topic_payload() -> bytes | None:
        if rng.random() < 0.15:
            return rng.choice(
                [None, b"", b"no pairs", b"||=|", b"35=X|", *INVALID_UTF8_PAYLOADS]
            )
        return "|".join(
            tag if value is None else f"{tag}={value}"
            for tag, value in generate_tag_pairs()
        ).encode()

    def generate_shard_payload() -> bytes:
        if rng.random() < 0.2:
            return rng.choice(
                [text.encode() for text in MALFORMED_JSON] + INVALID_UTF8_PAYLOADS
            )
        return (generate_json_object() + rng.choice(["", "\n"])).encode()

    def generate_jittered_timestamp(index: int) -> datetime:
        return BASE_TIMESTAMP + timedelta(hours=index // 5 - 30 + rng.randint(-6, 6))

    def sample_with_runs(values: list, count: int) -> list:
        runs = (
            [rng.choice(values)] * rng.choice([1] * 40 + [90])
            for _ in itertools.count()
        )
        return list(itertools.islice(itertools.chain.from_iterable(runs), count))

    bodies = (
        [generate_json_array() for _ in range(25)]
        + MALFORMED_JSON
        + [generate_json_array()] * 6
        + [""]
    )
    rng.shuffle(bodies)
    messages = [
        (
            rng.choice([None, b"", b"k"]),
            generate_topic_payload(),
            generate_jittered_timestamp(i),
        )
        for i in range(300)
    ]
    lineage = [
        ("a", "expired", None),
        ("b", "a", None),
        ("c", "b", None),
        ("d", "a", "c"),
        ("idle", None, "d"),
    ]
    tables = {
        "sensor_readings": [
            (seq, rng.choice(KEYS), rng.choice(KINDS), reading, rng.choice(EVENT_TIMES))
            for seq, reading in zip(
                generate_offsets(1500), sample_with_runs(READINGS, 1500)
            )
        ],
        "sensor_files": [
            (file_id, "same-name.json", body)
            for file_id, body in zip(generate_offsets(len(bodies)), bodies)
        ],
        "stored_readings": [
            (key, ts_key, rng.choice(KINDS), rng.choice(READINGS))
            for key in ["hot", "Hot", "", "only stored"]
            for ts_key in ["", "1", "01", *map(str, EVENT_TIMES[1:20])]
        ],
        "keyed_amounts": [
            (
                seq,
                rng.choice(KEYS),
                rng.choice([None, None, 0, 1, -3, 2**53 + 1, -(2**54)]),
            )
            for seq in generate_offsets(200)
        ],
        "tagged_messages": [
            (
                seq,
                (
                    generate_tag_pairs()
                    if rng.random() < 0.93
                    else rng.choice([None, [], [None], [(None, "v"), ("35", "X")]])
                ),
            )
            for seq in generate_offsets(400)
        ],
        "topic_records": [
            (rng.choice(EDGE_CASE_TOPICS), rng.randint(0, 1), offset, *record, 0)
            for offset, record in zip(
                generate_offsets(400), messages + rng.choices(messages[::10], k=100)
            )
        ],
        "shard_records": [
            (
                rng.choice("abcdu"),
                str(i**21),
                rng.choice(KEYS) or "",
                generate_shard_payload(),
                generate_jittered_timestamp(i),
            )
            for i in range(300)
        ]
        + [
            ("twin", str(i**21), "hot", generate_shard_payload(), BASE_TIMESTAMP)
            for i in range(0, 300, 20)
        ],
        "stream_shards": [(*shard, "0", "1") for shard in lineage],
        "source_rows": [
            (
                rng.choice([None, 1, 1, 2**63 - 1]),
                rng.choice([*KEYS, 'a,"b"\t\\\r\n', "long " * 9000]),
            )
            for _ in range(60)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(output_dir, tables)


def write_empty_tables(output_dir: Path) -> str:
    return write_tables(output_dir, {})


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        _, schema = resolve_schemas(ddl)
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
