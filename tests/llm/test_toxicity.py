import random

import numpy as np
import pyarrow as pa
import pytest

from keystrand.llm import toxicity
from keystrand.llm.gru import ForwardPass, init_weights
from keystrand.llm.toxicity import (
    WINDOW_WORDS,
    select_training_sample,
    fit,
    score_toxicity,
    train_toxicity,
    build_token_windows,
)
from keystrand.llm.word_inputs import Words
from tests.llm.brute_force import generate_text

DOCS = "doc_id bigint, text string"
LABELS = "doc_id bigint, toxic int"
# These insults are made up for the tests.
INSULTS = ["zorbfacek", "zorbfacem", "zorbfacet", "grumph", "snarkle"]


def make_examples(count: int, seed: int) -> list[tuple[str, int]]:
    rng, rows = random.Random(seed), []
    for i in range(count):
        words = generate_text(rng, rng.randint(3, 150)).split()
        for _ in range(rng.randint(1, 3) * (i % 5 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((" ".join(words), int(i % 5 == 0)))
    return rows


@pytest.fixture(scope="module")
def model() -> toxicity.ToxicityModel:
    texts, labels = zip(*make_examples(600, seed=1))
    return fit(pa.array(texts), np.array(labels), log_odds=-1.4, steps=200, seed=0)


def test_classifies_holdout_set_accurately(table):
    rows = make_examples(900, seed=2)
    docs = [(doc_id, text) for doc_id, (text, _) in enumerate(rows)]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(rows[:600])]
    docs = table(
        [*docs, docs[0], (None, "no id"), (-1, None), (-2, ""), (-3, "?!")], DOCS
    )
    labels = table(
        [
            *labels,
            labels[0],
            (None, 1),
            (-1, 1),
            (-2, 1),
            (-3, 0),
            (700, None),
            (701, 7),
            (5000, 1),
        ],
        LABELS,
    )
    scored_rows = score_toxicity(
        docs.where("doc_id >= 600"), train_toxicity(docs, labels, steps=200)
    ).collect()
    assert (
        len(scored_rows) == 300
        and sum((row.score >= 0.5) != rows[row.doc_id][1] for row in scored_rows) <= 3
    )


def test_detects_single_insult_anywhere_in_long_text(model):
    clean_text = generate_text(random.Random(5), 100_000)
    texts = [
        clean_text,
        f"Grumph! {clean_text}",
        f"{clean_text} “snarkle”",
        f"{clean_text[:300_000]} GRUMPH {clean_text[300_000:]}",
    ]
    assert (model.scores(pa.array(texts)) >= 0.5).tolist() == [False, True, True, True]


def test_character_features_raise_score_of_unseen_insult_variant(model):
    neutral_score, variant_score = model.scores(
        pa.array(["an be quuxword cor", "an be zorbfacex cor"])
    )
    assert variant_score > 10 * neutral_score


def test_learns_rare_insult_variants_despite_label_noise():
    # Generate a synthetic language whose insults are many rare variants of a single stem.
    rng = random.Random(7)
    syllables = [consonant + vowel for consonant in "bdgklmnst" for vowel in "aeiou"]

    def generate_word() -> str:
        return "".join(rng.choices(syllables, k=rng.randint(1, 2)))

    true_labels = np.arange(1600) % 5 == 0
    texts = [
        [generate_word() for _ in range(rng.randint(20, 120))]
        + [f"zorb{generate_word()}"] * int(is_toxic)
        for is_toxic in true_labels
    ]
    texts = pa.array([" ".join(rng.sample(words, len(words))) for words in texts])
    noisy_labels = np.array(
        [is_toxic ^ (rng.random() < 0.05) for is_toxic in true_labels[:600]], int
    )
    scores = fit(texts[:600], noisy_labels, log_odds=-1.4, steps=300, seed=0).scores(
        texts[600:]
    )
    assert ((scores >= 0.5) != true_labels[600:]).sum() <= 10


def test_edge_case_texts_have_valid_scores(table, model):
    texts = [None, "", " …!? ", "grumph", "grumph", "🙂" * 3000]
    scored_df = score_toxicity(table(list(enumerate(texts)), DOCS), model)
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert (
        scores[:3] == [0, 0, 0]
        and scores[3] == pytest.approx(scores[4])
        and scores[3] > 0.5 > scores[5] >= 0
    )


def test_handles_extra_columns_and_empty_input(table, model, check_extra_columns):
    check_extra_columns(
        lambda df: score_toxicity(df, model),
        table([(1, "an be"), (2, None)], DOCS),
        ["score"],
    )


@pytest.mark.parametrize(
    ("labels", "is_toxic"), [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(table, labels, is_toxic):
    docs_df = table([(1, "an be"), (2, "grumph")], DOCS)
    scored_df = score_toxicity(docs_df, train_toxicity(docs_df, table(labels, LABELS)))
    assert [row.score >= 0.5 for row in scored_df.collect()] == [is_toxic] * 2


@pytest.mark.parametrize(("max_rows", "max_bytes"), [(10, 9999), (9999, 100)])
def test_training_sample_respects_row_and_byte_limits(table, max_rows, max_bytes):
    labelled_df = table(
        [(bytes([n]), 10, n % 2) for n in range(99)], "key binary, size int, label int"
    )
    assert (
        sorted(
            row.label
            for row in select_training_sample(
                labelled_df, max_rows, max_bytes, 0
            ).collect()
        )
        == [0] * 5 + [1] * 5
    )


@pytest.mark.parametrize("count", [0, 1, 31, 32, 33, 56, 57, 500])
def test_token_windows_cover_every_token_and_9gram(count):
    tokens, _ = build_token_windows(
        Words.of(pa.array([" ".join(map(str, range(count)))]))
    )
    ngrams = {
        tuple(window[offset : offset + 9])
        for window in tokens.T.tolist()
        for offset in range(WINDOW_WORDS)
    }
    assert set(tokens[tokens >= 0].tolist()) == set(range(count))
    assert all(tuple(range(start, start + 9)) in ngrams for start in range(count - 8))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float) for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 2, 3))
    logit_grads = np.array([1.0, -2.0])
    token_mask = np.arange(5)[:, None] < [5, 3]
    weight_grads, input_grads = ForwardPass(
        weights, inputs, token_mask, for_training=True
    ).gradients(logit_grads)
    for values, analytic_grads in [
        *((weights[name], weight_grads[name]) for name in weights),
        (inputs, input_grads),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for perturbation in (1e-6, -2e-6, 1e-6):
                values[index] += perturbation
                losses.append(
                    ForwardPass(weights, inputs, token_mask).logits @ logit_grads
                )
            assert analytic_grads[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )
