import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keystrand.llm.frames import materialize
from keystrand.llm.tables import SCHEMAS, get_column_names
from tests.llm.brute_force import apply_random_edits, generate_text
from tests.llm.test_toxicity import make_examples

TOXIC, COPY, NEAR_COPY, ONLY_MENU, NULL_TEXT, EMPTY_TEXT, LONG = range(1000, 1007)


@pytest.fixture
def write_tables(table, tmp_path):
    def write(documents: list[tuple], labels: list[tuple]) -> str:
        for name, rows in ("documents", documents), ("labels", labels):
            table(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_each_stage_handles_edge_cases_and_column_name_collisions(spark, write_tables):
    rng = random.Random(11)
    examples = make_examples(400, seed=3)
    original = generate_text(rng, 200)
    texts = {n: f"menu\n{text}" for n, (text, _) in enumerate(examples)} | {
        999: original,
        TOXIC: f"{generate_text(rng, 50)} grumph snarkle",
        COPY: f"{original}\nmenu",
        NEAR_COPY: apply_random_edits(rng, original, 1),
        ONLY_MENU: "menu",
        NULL_TEXT: None,
        EMPTY_TEXT: "",
        LONG: generate_text(rng, 30_000),
    }
    rows = [
        (n, text, "en", "src1", text and len(text) or 0) for n, text in texts.items()
    ]
    rows += [rows[1], (None, "an be cor", None, None, None)]
    input_dir = write_tables(
        rows, [(n, 1, label) for n, (_, label) in enumerate(examples)]
    )

    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        wide_df = docs_df.withColumns(
            dict.fromkeys(
                ["score", "n_dropped", "kept", "epoch", "ids"], F.lit("extra")
            )
        )
        docs_df = materialize(stage(spark, wide_df, input_dir), name)
        outputs[name] = docs_df.collect()
        assert name == "encoding" or docs_df.columns == get_column_names("documents")
    ids = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }

    toxic_ids = {n for n, (_, label) in enumerate(examples) if label}
    assert Counter(row[0] for row in rows) - ids["toxicity"] == Counter(
        [*toxic_ids, TOXIC]
    )
    assert ids["toxicity"] - ids["line_dedup"] == {ONLY_MENU: 1}
    assert all(
        "menu" not in row.text and row.n_chars == len(row.text)
        for row in outputs["line_dedup"]
        if row.n_chars
    )
    assert ids["line_dedup"] - ids["near_duplicates"] == {1: 1, COPY: 1, NEAR_COPY: 1}
    assert (
        ids["mixing"].keys() <= ids["near_duplicates"].keys()
        and ids["mixing"][None] == 2
    )
    assert ids["encoding"] == ids["mixing"]
    assert all(len(row.ids) == row.n_tokens for row in outputs["encoding"])
    assert {row.doc_id for row in outputs["encoding"] if not row.ids} == {
        NULL_TEXT,
        EMPTY_TEXT,
    }


def test_empty_input_produces_empty_output(spark, write_tables):
    result_df = corpus_pipeline.run(spark, write_tables([], []))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "ids",
        "decoded_sha256",
    ]


def test_resume_reruns_only_failed_stage(spark, write_tables, tmp_path, monkeypatch):
    input_dir = write_tables([(n, "an be", "en", "src1", 5) for n in range(4)], [])
    checkpoint_dir = tmp_path / "stages"
    calls = []

    def stable_stage(_spark, df, _input_dir):
        calls.append("steady")
        return df.where("doc_id > 0")

    def flaky_stage(_spark, df, _input_dir):
        calls.append("flaky")
        return df.where(
            "doc_id > 1"
            if calls.count("flaky") > 1
            else "assert_true(doc_id < 3, 'lost') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("steady", stable_stage), ("flaky", flaky_stage)]
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.resume(spark, input_dir, str(checkpoint_dir))
    assert [path.name for path in checkpoint_dir.iterdir()] == ["steady"]
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.resume(
            spark, input_dir, str(checkpoint_dir)
        ).collect()
    ) == [2, 3]
    assert calls == ["steady", "flaky", "flaky"]
