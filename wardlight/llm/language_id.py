"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled documents. The weights are fitted on a bounded sample by
FTRL-Proximal with an elastic-net penalty (McMahan et al., 2013), in parallel shards whose states are averaged
after each round (McDonald et al., 2010). Scores are then calibrated by temperature scaling on a holdout set.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, pmod, xxhash64

from wardlight.llm.batches import map_chunks, sanitize_text, with_arrow_udf_columns
from wardlight.llm.examples import sample_balanced
from wardlight.llm.words import PUNCTUATION_TABLE
from wardlight.workspace import run_concurrently

UNDETERMINED = "und"

_HASH_BITS = 18
_LONGEST_NGRAM = 4
_EXAMPLES_PER_SHARD = 1000
_CALIBRATION_FOLDS = 8
_EXCERPT_LENGTHS = (20, 80)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader hyperparameters. The optimizer state holds per-weight accumulators z and n."""

    learning_rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    rounds: int = 3

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss. A weight is zero where |z| <= `l1`."""
        z, n = state
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.smoothing + np.sqrt(n)) / self.learning_rate + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the state in place with one sparse example."""
        z, n = active_state = state[:, features]
        weights = self.weights(active_state)
        error = _softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        z += (
            gradient
            - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.learning_rate * weights
        )
        n += gradient**2
        state[:, features] = active_state


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. `weights` has a row for each of the 2**18 hash buckets and a column per language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        features, values = tf_idf(text, self.idf)
        return (values @ self.weights.take(features, axis=0)).astype(
            float
        ) / self.temperature

    def predict(self, text: str) -> dict:
        if not self.languages or not any(map(str.isalpha, text)):
            return {"lang_pred": UNDETERMINED, "score": 0.0}
        probabilities = _softmax(self.logits(text))
        return {
            "lang_pred": self.languages[probabilities.argmax()],
            "score": probabilities.max(),
        }


def fit_language_model(
    docs: DataFrame, max_examples: int = 8000, ftrl: Ftrl = Ftrl()
) -> LanguageModel:
    """Train on `text` and `lang`, ignoring rows with no language label or no letters.

    `max_examples` caps the size of the training sample and is split equally across languages.
    """
    labelled = docs.select("doc_id", "lang", sanitize_text().alias("text")).where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    idf, sample = run_concurrently(
        docs.sparkSession,
        lambda: _compute_idf(labelled.select("text")),
        lambda: sample_balanced(
            labelled, docs.select("doc_id", col("lang").alias("label")), max_examples
        ),
    )
    label_counts = dict(sample.groupBy("label").count().collect())
    languages = sorted(label_counts)
    n_shards = sum(label_counts.values()) // _EXAMPLES_PER_SHARD + 1
    # Exclude rare languages from the holdout set, since they need all their examples for training.
    holdout_languages = [
        language
        for language in languages
        if label_counts[language] >= 2 * _CALIBRATION_FOLDS
    ]
    is_holdout = (crc32("text") % _CALIBRATION_FOLDS == 0) & col("label").isin(
        holdout_languages
    )

    state = np.zeros((2, len(idf), len(languages)), np.float32)
    for _ in range(ftrl.rounds):
        state = _run_parameter_mixing_round(
            sample.where(~is_holdout), n_shards, state, languages, idf, ftrl
        )
    model = LanguageModel(languages, idf, ftrl.weights(state))
    return replace(model, temperature=_calibrate(model, sample.where(is_holdout)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its calibrated probability `score`. Ties go to the language that sorts first.

    The prediction is 'und' with score 0 if the text is null or has no letters, or if the model has no languages.
    """
    return with_arrow_udf_columns(
        docs,
        lambda texts: [*map(model.predict, texts.to_pylist())],
        "lang_pred string, score double",
    )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct hashed n-grams and their counts, after lower-casing and mapping ASCII punctuation to spaces."""
    normalized = f" {text} ".lower().encode().translate(PUNCTUATION_TABLE).decode()
    code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
    ngrams = [np.ones(len(code_points) + 1, np.uint32)]
    for length in range(_LONGEST_NGRAM):
        prefix_hashes = ngrams[-1][:-1]
        ngrams.append(
            (prefix_hashes ^ (prefix_hashes >> 15) ^ code_points[length:])
            * np.uint32(0x9E3779B1)
        )
    return np.unique(
        np.concatenate(ngrams[1:]) >> (32 - _HASH_BITS), return_counts=True
    )


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's sparse, L2-normalized TF-IDF vector, with log-scaled term frequencies."""
    features, counts = count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, values / (np.linalg.norm(values) or 1)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss. Label smoothing keeps it above 0 if all predictions are correct."""
    n_examples, n_classes = logits.shape
    targets = (n_examples * np.eye(n_classes)[labels] + 1) / (n_examples + n_classes)
    # The loss is convex in the inverse temperature, so bisect on the sign of its gradient.
    low, high = 0.05, 20.0
    for _ in range(30):
        middle = (low * high) ** 0.5
        overconfident = ((_softmax(logits / middle) - targets) * logits).sum() > 0
        low, high = (middle, high) if overconfident else (low, middle)
    return middle


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute smoothed IDF per feature, with 0 for unseen features. The last count slot holds the document total."""
    n_slots = 2**_HASH_BITS + 1

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_slots, np.int64)
        for text in (text for batch in batches for text in batch["text"]):
            counts[count_ngrams(text.as_py())[0]] += 1
            counts[-1] += 1
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "amount": counts[counts > 0]}
        )

    counts = _sum_by_slot(
        texts.mapInArrow(count_doc_frequencies, "slot bigint, amount bigint"), n_slots
    )
    return np.where(counts > 0, np.log((1 + counts[-1]) / (1 + counts)) + 1, 0)[
        :-1
    ].astype(np.float32)


def _run_parameter_mixing_round(
    examples: DataFrame,
    n_shards: int,
    state: np.ndarray,
    languages: list[str],
    idf: np.ndarray,
    ftrl: Ftrl,
) -> np.ndarray:
    """Train each shard for one epoch starting from `state`, and average the resulting states."""

    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = state.copy()
        for example in shard.sort_by(
            [("order", "ascending"), ("label", "ascending")]
        ).to_pylist():
            for text in _iter_text_and_excerpts(example["text"]):
                ftrl.learn(
                    local_state, *tf_idf(text, idf), languages.index(example["label"])
                )
        delta = (local_state - state).ravel()
        return pa.table({"slot": np.flatnonzero(delta), "amount": delta[delta != 0]})

    sharded = examples.withColumn("order", xxhash64("text")).withColumn(
        "shard", pmod("order", n_shards).cast("int")
    )
    by_shard = sharded.repartitionById(n_shards, "shard").groupBy("shard")
    total_delta = _sum_by_slot(
        by_shard.applyInArrow(train_shard, "slot bigint, amount float"), state.size
    )
    return state + (total_delta / n_shards).reshape(state.shape).astype(np.float32)


def _calibrate(model: LanguageModel, examples: DataFrame) -> float:
    def score_batch(batch: pa.RecordBatch) -> list[dict]:
        return [
            {
                "logits": model.logits(text),
                "label": model.languages.index(example["label"]),
            }
            for example in batch.to_pylist()
            for text in _iter_text_and_excerpts(example["text"])
        ]

    scored = map_chunks(
        examples, score_batch, "logits array<double>, label int"
    ).collect()
    return fit_temperature(*map(np.array, zip(*scored))) if scored else 1.0


def _iter_text_and_excerpts(text: str) -> Iterator[str]:
    """Yield the full text and short excerpts, so the model also learns to be less confident on short inputs."""
    yield text
    for length in _EXCERPT_LENGTHS:
        if len(text) > length:
            start = zlib.crc32(text.encode()) % (len(text) - length)
            yield text[start : start + length]


def _sum_by_slot(amounts: DataFrame, n_slots: int) -> np.ndarray:
    """Sum `amount` by `slot` on the executors, so the driver collects only one model-sized array."""
    totals = amounts.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    return np.bincount(totals["slot"].to_numpy(), totals["amount"].to_numpy(), n_slots)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
