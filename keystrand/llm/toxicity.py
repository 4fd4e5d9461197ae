"""Toxicity scoring with a bidirectional GRU over overlapping sliding windows of words."""

import io
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystrand.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)
from keystrand.llm.frames import (
    fingerprint,
    materialize,
    exclusive_running_sum,
    with_computed_columns,
)
from keystrand.llm.gru import Adam, ForwardPass, Weights, init_weights, sigmoid
from keystrand.llm.word_inputs import EMBEDDING_DIM, Embedder, Lexicon, Words

WINDOW_WORDS = 32
WINDOW_STRIDE = 24

_HIDDEN_SIZE = 12
_NUM_FOLDS = 8
_BATCH_SIZE_PER_LABEL = 12
# With a higher learning rate, the embeddings overfit mislabelled texts and override the weight-of-evidence feature.
_NETWORK_RATE, _EMBEDDING_RATE = 0.02, 0.03
_WINDOWS_PER_BATCH = 512
_BATCH_BYTES = 2 << 20
_SAMPLE_SCHEMA = pa.schema(
    {"key": pa.binary(), "label": pa.int32(), "text": pa.string()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """Trained GRU weights and embedding tables. About 10 MB, regardless of the training data."""

    embedder: Embedder
    weights: Weights

    @classmethod
    def from_bytes(cls, data: bytes) -> "ToxicityModel":
        arrays = dict(np.load(io.BytesIO(data)))
        lexicons = [
            Lexicon(arrays.pop(f"{name}_keys"), arrays.pop(f"{name}_vectors"))
            for name in ("words", "grams")
        ]
        return cls(Embedder(*lexicons), arrays)

    def to_bytes(self) -> bytes:
        """Serialize the model as a NumPy ``.npz`` archive."""
        buffer, lexicons = io.BytesIO(), vars(self.embedder).items()
        arrays = {
            f"{name}_{field}": array
            for name, lexicon in lexicons
            for field, array in vars(lexicon).items()
        }
        np.savez(buffer, **arrays, **self.weights)
        return buffer.getvalue()

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum toxicity probability over each text's windows, or 0 for a text without words."""
        words = Words.of(texts)
        windows, doc_indices = build_token_windows(words)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(
            max_logits, doc_indices, self.logits(self.embedder.embed(words), windows)
        )
        return sigmoid(max_logits)

    def logits(self, embeddings: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = np.empty(windows.shape[1])
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            batch = windows[:, start : start + _WINDOWS_PER_BATCH]
            logits[start : start + _WINDOWS_PER_BATCH] = ForwardPass(
                self.weights, embeddings.take(batch, axis=0), batch >= 0
            ).logits
        return logits


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample_rows: int = 40_000,
    sample_bytes: int = 20 << 20,
    steps: int = 300,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity classifier on the ``docs`` labelled 0 or 1 in ``labels``, using text as the only input.

    Whole texts are sampled by hash, up to ``sample_rows`` and ``sample_bytes``, so that training fits in a single task.
    Each label gets half of both limits. The output bias is then corrected to the class prior, the proportion of toxic
    texts in the full labelled set.

    Null ids, other labels and null or empty texts are skipped. Texts are deduplicated and count as toxic if any copy is.
    With a single class, every text with words scores close to that label; with no labels, close to 0.
    """
    valid_text = F.make_valid_utf8(text_column)
    texts = docs.select(
        F.col(id_column).alias("id"),
        fingerprint(text_column).alias("key"),
        valid_text.alias("text"),
    )
    doc_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    text_sizes = texts.select("id", "key", F.octet_length("text").alias("size")).where(
        "size > 0"
    )
    examples = text_sizes.join(
        doc_labels.where("label IN (0, 1)").distinct(), "id"
    ).groupBy("key", "size")
    examples = materialize(
        examples.agg(F.max("label").alias("label")), "labelled-texts"
    )
    label_counts = dict(examples.groupBy("label").count().collect())
    log_odds = math.log(
        (label_counts.get(1, 0) + 1e-6) / (label_counts.get(0, 0) + 1e-3)
    )

    def train(batches: Iterable[pa.RecordBatch]) -> ToxicityModel:
        table = pa.Table.from_batches(
            (batch.cast(_SAMPLE_SCHEMA) for batch in batches), _SAMPLE_SCHEMA
        ).sort_by("key")
        return fit(
            table["text"].combine_chunks(),
            table["label"].to_numpy(),
            log_odds,
            steps,
            seed,
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"model": [train(batches).to_bytes()]})

    sampled_keys = F.broadcast(
        select_training_sample(examples, sample_rows, sample_bytes, seed)
    )
    sample = (
        texts.join(sampled_keys, "key")
        .select(_SAMPLE_SCHEMA.names)
        .distinct()
        .repartition(1)
    )
    # Spark runs no task for an empty sample, so that case falls back to the driver.
    model_row = sample.mapInArrow(train_partition, "model binary").first()
    return ToxicityModel.from_bytes(model_row.model) if model_row else train(())


def select_training_sample(
    examples: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Return ``key`` and ``label`` for a seeded stratified sample, capping each label at half of both limits."""
    order = [F.xxhash64(F.lit(seed), "key"), "key"]
    eligible = examples.where(F.col("size") <= max_bytes // 2)
    non_toxic, toxic = (
        eligible.where(F.col("label") == label).orderBy(*order).limit(max_rows // 2)
        for label in (0, 1)
    )
    candidates = non_toxic.union(toxic).withColumn(
        "filled", exclusive_running_sum("size", ["label"], order) + F.col("size")
    )
    return candidates.where(F.col("filled") <= max_bytes // 2).select("key", "label")


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` in [0, 1], the maximum over all windows, so one toxic passage flags a text of any length.

    Texts without words, including null and empty ones, score 0. The score depends only on the text column.
    """

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(model.scores(texts))]

    return with_computed_columns(
        docs, F.make_valid_utf8(text_column), score_batch, "score double", _BATCH_BYTES
    )


def build_token_windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids with shape (step, window), right-padded with -1, and the document index of each window."""
    token_counts = words.token_counts
    offsets = counts_to_offsets(words.token_counts)
    window_counts = np.where(
        token_counts > 0,
        1 - np.minimum(WINDOW_WORDS - token_counts, 0) // WINDOW_STRIDE,
        0,
    )
    doc_indices = counts_to_parent_indices(window_counts)
    positions = (
        offsets[doc_indices]
        + WINDOW_STRIDE * concat_ranges(0, window_counts)
        + np.arange(WINDOW_WORDS)[:, None]
    )
    return (
        np.where(
            positions < offsets[doc_indices + 1],
            words.tokens.take(positions, mode="clip"),
            -1,
        ),
        doc_indices,
    )


def fit(
    texts: pa.Array, labels: np.ndarray, log_odds: float, steps: int, seed: int
) -> ToxicityModel:
    """Fit a model in memory. Labels are document-level, so each step trains on each text's highest-scoring window."""
    rng = np.random.default_rng(seed)
    indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    num_folds = max(1, min(_NUM_FOLDS, *map(len, indices_by_label)))
    folds = [
        [indices[fold::num_folds] for indices in indices_by_label]
        for fold in range(num_folds)
    ]
    fold_counts = [
        Words.of(texts.take(indices)).label_counts(labels[indices])
        for indices in map(np.concatenate, folds)
    ]
    lexicons, evidence = zip(*(Lexicon.fit(counts) for counts in zip(*fold_counts)))
    model = ToxicityModel(
        Embedder(*lexicons), init_weights(2 * EMBEDDING_DIM, _HIDDEN_SIZE, rng)
    )

    def set_evidence(held_out_fold: int) -> None:
        for lexicon, evidence_by_fold in zip(lexicons, evidence):
            lexicon.vectors[:, 0] = evidence_by_fold[held_out_fold]

    if all(map(len, indices_by_label)):
        optimiser = Adam(model.weights)
        for step in range(steps):
            set_evidence(step % num_folds)
            batch = np.concatenate(
                [
                    rng.choice(indices, _BATCH_SIZE_PER_LABEL)
                    for indices in folds[step % num_folds]
                ]
            )
            _train_step(
                model,
                optimiser,
                Words.of(texts.take(batch)),
                labels[batch],
                pace=min(1.0, 2 - 2 * step / steps),
            )
    else:
        model.weights["output"][:] = 0
    set_evidence(num_folds)
    model.weights["bias"] += log_odds
    return model


def _train_step(
    model: ToxicityModel, optimiser: Adam, words: Words, labels: np.ndarray, pace: float
) -> None:
    (windows, doc_indices), embeddings = build_token_windows(
        words
    ), model.embedder.embed(words)
    order = np.lexsort((model.logits(embeddings, windows), doc_indices))
    top_indices = order[np.diff(doc_indices, append=-1) != 0]
    windows = windows[:, top_indices]
    forward_pass = ForwardPass(
        model.weights, embeddings[windows], windows >= 0, for_training=True
    )
    logit_grads = (
        sigmoid(forward_pass.logits) - labels[doc_indices[top_indices]]
    ) / len(labels)
    weight_grads, input_grads = forward_pass.gradients(logit_grads.astype(np.float32))
    optimiser.step(weight_grads, pace * _NETWORK_RATE)
    model.embedder.descend(
        words, windows[windows >= 0], pace * _EMBEDDING_RATE * input_grads[windows >= 0]
    )
