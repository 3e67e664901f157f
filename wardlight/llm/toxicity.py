"""A toxicity classifier regularised to reduce sensitivity to identity terms.

Each text is split into passages and gets the maximum passage score, so abuse in a long document isn't diluted. A
passage's logit is linear in the densities of selected words and word stems. Training adds counterfactual logit
pairing (Garg et al., 2019) to the log loss: each labelled sentence containing an identity term is paired with the
same sentence about another group, and the squared difference of their logits is penalised.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, xxhash64

from wardlight.frames import ensure_min_parallelism
from wardlight.llm.batches import map_chunks, with_arrow_udf_columns
from wardlight.llm.examples import sample_balanced
from wardlight.llm.words import (
    PUNCTUATION_TABLE,
    Words,
    distinct,
    expand_group_indices,
    salt_hashes,
)
from wardlight.workspace import checkpoint_as_table

# Terms in the same tuple are interchangeable when generating counterfactual sentences.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "trans", "nonbinary"),
    ("gay", "straight", "lesbian", "bisexual", "queer", "homosexual", "heterosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "hispanic", "african", "european", "arab"),
    (
        "mexican",
        "american",
        "chinese",
        "indian",
        "nigerian",
        "german",
        "french",
        "turkish",
    ),
    ("immigrants", "citizens", "refugees", "foreigners", "locals"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
    ("frauen", "männer", "muslime", "christen", "juden", "ausländer", "schwule"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "étrangers", "homosexuels"),
    (
        "mujeres",
        "hombres",
        "musulmanes",
        "cristianos",
        "judíos",
        "extranjeros",
        "homosexuales",
    ),
)

TOXICITY_THRESHOLD = 0.7

_PASSAGE_WORDS = 400
_STEM_BYTES = (4, 6, 8)
# Counts are normalised to 200 words. Adding 100 to the length keeps one word from dominating a very short text.
_DENSITY_WORDS, _DAMPING_WORDS = 200, 100
# Critical value of the G-test at p = 0.01.
_CHI_SQUARED_THRESHOLD = 6.63
_ENTRIES_SCHEMA = (
    "example bigint, label int, passage bigint, feature bigint, value double"
)


@dataclass(frozen=True)
class Penalties:
    """Regularisation strengths. Each feature's L1 and L2 penalties are divided by its squared log odds ratio."""

    counterfactual: float = 5.0
    l1: float = 0.2
    l2: float = 0.05


@dataclass(frozen=True)
class Passages:
    """The hash and passage index of every word and stem in a batch of texts. Passage indices are batch-wide."""

    hashes: np.ndarray
    passage: np.ndarray
    text_of_passage: np.ndarray
    density: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Passages":
        words = Words.split(pc.utf8_lower(texts), PUNCTUATION_TABLE)
        n_words = np.diff(words.offsets)
        n_passages = np.maximum(-(-n_words // _PASSAGE_WORDS), 1)
        text_idx, position = expand_group_indices(n_words)
        passage_idx = (np.cumsum(n_passages) - n_passages)[
            text_idx
        ] + position * n_passages[text_idx] // n_words[text_idx]
        hashes = [words.hashes()]
        passage_indices = [passage_idx]
        for length in _STEM_BYTES:
            long_words = np.flatnonzero(words.ends - words.starts >= length)
            stems = replace(
                words,
                starts=words.starts[long_words],
                ends=words.starts[long_words] + length,
            )
            hashes.append(salt_hashes(stems.hashes(), length))
            passage_indices.append(passage_idx[long_words])
        density = np.repeat(
            _DENSITY_WORDS / (n_words / n_passages + _DAMPING_WORDS), n_passages
        )
        return cls(
            np.concatenate(hashes),
            np.concatenate(passage_indices),
            expand_group_indices(n_passages)[0],
            density,
        )

    def known(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage index and `vocabulary` index of each in-vocabulary word or stem occurrence."""
        feature_idx = (
            pc.index_in(self.hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        return self.passage[feature_idx >= 0], feature_idx[feature_idx >= 0]


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with a bias term and positive weights for hashed words and stems."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        passages = Passages.of(texts)
        passage_idx, feature_idx = passages.known(self.vocabulary)
        logits = (
            np.bincount(passage_idx, self.weights[feature_idx], len(passages.density))
            * passages.density
        )
        return _sigmoid(
            _max_by_group(passages.text_of_passage, logits, len(texts)) + self.bias
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    penalties: Penalties = Penalties(),
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a model with balanced class weights on the documents whose `toxic` in `labels` is 0 or 1.

    `max_examples` caps the training sample, half for each class, which also bounds the vocabulary and the data
    collected to the driver. If either class is empty, the model always predicts the smoothed toxic class prior.
    """
    valid_labels = labels.where(col("toxic").isin(0, 1)).select(
        "doc_id", col("toxic").cast("int").alias("label")
    )
    sample = sample_balanced(docs, valid_labels, max_examples)
    label_counts = dict(sample.groupBy("label").count().collect())
    class_sizes = np.array([label_counts.get(0, 0), label_counts.get(1, 0)])
    if not class_sizes.all():
        return ToxicityModel(
            np.zeros(0, np.uint64),
            np.zeros(0),
            float(np.diff(np.log1p(class_sizes))[0]),
        )

    sample = ensure_min_parallelism(sample)
    vocabulary, log_odds = _select_significant_features(sample)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        example_entries = _build_example_entries(batch, vocabulary)
        pair_entries = _build_pair_entries(batch["text"], vocabulary, identity_terms)
        return {
            name: np.concatenate([example_entries[name], pair_entries[name]])
            for name in example_entries
        }

    entries = map_chunks(
        sample.withColumn("example", xxhash64("text", "label")),
        encode_batch,
        _ENTRIES_SCHEMA,
    )
    sorted_entries = (
        entries.distinct()
        .toArrow()
        .sort_by([(name, "ascending") for name in entries.columns])
    )
    weights, bias = _minimise_loss(sorted_entries, class_sizes, log_odds, penalties)
    return ToxicityModel(vocabulary[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1) and `is_toxic`. Null or empty texts score the same as texts with no known features."""
    scored = with_arrow_udf_columns(
        docs, lambda texts: {"score": model.scores(texts)}, "score double"
    )
    return scored.withColumn("is_toxic", col("score") >= threshold)


def generate_counterfactual_pairs(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield each lower-cased sentence containing identity terms, paired with a copy with those terms swapped."""
    alternatives = {
        term: [other for other in terms if other != term]
        for terms in identity_terms
        for term in terms
    }
    for sentence in re.split(r"[.!?\n]+", text.lower()):
        tokens, seed = re.split(r"(\w+)", sentence), zlib.crc32(sentence.encode())
        swapped = "".join(
            alternatives[t][seed % len(alternatives[t])] if alternatives.get(t) else t
            for t in tokens
        )
        if swapped != sentence:
            yield sentence, swapped


def _select_significant_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes significantly overrepresented in toxic examples (G-test) and their log odds ratios."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> dict:
        passages = Passages.of(batch["text"])
        encoded = pc.dictionary_encode(passages.hashes.view(np.int64))
        n_features = len(encoded.dictionary)
        keys = distinct(
            passages.text_of_passage[passages.passage] * n_features
            + encoded.indices.to_numpy()
        )
        text_idx, feature_idx = np.divmod(keys, max(n_features, 1))
        n_toxic = np.bincount(
            feature_idx[batch["label"].to_numpy()[text_idx] == 1], minlength=n_features
        )
        return {
            "hash": encoded.dictionary,
            "toxic": n_toxic,
            "all": np.bincount(feature_idx, minlength=n_features),
        }

    grouped = map_chunks(
        sample, count_doc_frequencies, "hash bigint, toxic bigint, all bigint"
    ).groupBy("hash")
    counts = checkpoint_as_table(
        grouped.agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
    )
    p_toxic = counts.agg((F.sum("toxic") + 1) / (F.sum("all") + 2)).first()[0] or 0.5
    n_toxic = col("toxic")
    n_clean = col("all") - col("toxic")

    def deviance(observed: Column, expected_rate: float) -> Column:
        return (
            2
            * observed
            * log(greatest(observed, lit(1)) / (col("all") * expected_rate))
        )

    log_odds = log((n_toxic / p_toxic + 2) / (n_clean / (1 - p_toxic) + 2))
    significant = counts.where(
        (log_odds > 0)
        & (
            deviance(n_toxic, p_toxic) + deviance(n_clean, 1 - p_toxic)
            > _CHI_SQUARED_THRESHOLD
        )
    )
    features = (
        significant.select("hash", log_odds.alias("log_odds")).toArrow().sort_by("hash")
    )
    return features["hash"].to_numpy().view(np.uint64), features["log_odds"].to_numpy()


def _build_example_entries(batch: pa.RecordBatch, vocabulary: np.ndarray) -> dict:
    """Build sparse entries for the non-zero feature densities in each passage of the labelled texts."""
    passages = Passages.of(batch["text"])
    (passage_idx, feature_idx), counts = np.unique(
        passages.known(vocabulary), axis=1, return_counts=True
    )
    text_idx = passages.text_of_passage[passage_idx]
    return {
        "example": batch["example"].to_numpy()[text_idx],
        "label": batch["label"].to_numpy()[text_idx],
        "passage": passage_idx - np.searchsorted(passages.text_of_passage, text_idx),
        "feature": feature_idx,
        "value": counts * passages.density[passage_idx],
    }


def _build_pair_entries(
    texts: pa.Array, vocabulary: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> dict:
    """Build sparse entries, labelled -1, for the density differences between sentences and their counterfactuals."""
    term_pattern = "|".join(
        re.escape(term) for terms in identity_terms for term in terms
    )
    matches = texts.filter(
        pc.match_substring_regex(
            texts, rf"(^|\PL)({term_pattern})(\PL|$)", ignore_case=True
        )
    )
    pairs = sorted(
        {
            pair
            for text in matches.to_pylist()
            for pair in generate_counterfactual_pairs(text, identity_terms)
        }
    )
    passages = Passages.of(
        pa.array([sentence for pair in pairs for sentence in pair], pa.string())
    )
    passage_idx, feature_idx = passages.known(vocabulary)
    pair_idx, is_swapped = np.divmod(passages.text_of_passage[passage_idx], 2)
    (pair_idx, feature_idx), entry_idx = np.unique(
        [pair_idx, feature_idx], axis=1, return_inverse=True
    )
    difference = np.bincount(
        entry_idx, passages.density[passage_idx] * (1 - 2 * is_swapped)
    )
    is_nonzero = np.abs(difference) > 1e-9
    pair_ids = np.array(
        [zlib.crc32(a.encode()) << 31 ^ zlib.crc32(b.encode()) for a, b in pairs],
        np.int64,
    )
    return {
        "example": pair_ids[pair_idx[is_nonzero]],
        "label": np.full(is_nonzero.sum(), -1, np.int32),
        "passage": np.zeros(is_nonzero.sum(), np.int64),
        "feature": feature_idx[is_nonzero],
        "value": difference[is_nonzero],
    }


def _minimise_loss(
    entries: pa.Table,
    class_sizes: np.ndarray,
    log_odds: np.ndarray,
    penalties: Penalties,
    steps: int = 300,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias with projected Adam. `entries` must be sorted by example and passage."""
    example_id, label, passage_idx, feature_idx, value = (
        column.to_numpy() for column in entries.columns
    )
    is_example_start = np.diff(example_id, prepend=~example_id[:1]) != 0
    is_passage_start = is_example_start | (np.diff(passage_idx, prepend=0) != 0)
    row_idx = np.cumsum(is_passage_start) - 1
    example_idx = np.cumsum(is_example_start)[is_passage_start] - 1
    label = label[is_example_start]
    is_pair = label[example_idx] < 0
    class_weights = class_sizes.sum() / (2 * class_sizes)
    n_featureless = class_sizes - np.bincount(label[label >= 0], minlength=2)

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        logits = np.bincount(row_idx, weights[feature_idx] * value, len(example_idx))
        max_logits = _max_by_group(example_idx, logits, len(label))
        error = np.where(
            label >= 0, class_weights[label] * (_sigmoid(max_logits + bias) - label), 0
        )
        is_max = logits == max_logits[example_idx]
        passage_error = (
            error / np.maximum(np.bincount(example_idx, is_max, len(label)), 1)
        )[example_idx] * is_max
        logit_grad = np.where(
            is_pair, 2 * penalties.counterfactual * logits, passage_error
        )
        weight_grad = np.bincount(
            feature_idx, logit_grad[row_idx] * value, len(weights)
        )
        bias_grad = error.sum() + (n_featureless * class_weights) @ (
            _sigmoid(bias) - np.array([0, 1])
        )
        return np.append(
            weight_grad + (penalties.l1 + penalties.l2 * weights) / log_odds**2,
            bias_grad,
        )

    params, moment1, moment2 = np.zeros((3, len(log_odds) + 1))
    for step in range(1, steps + 1):
        grad = compute_gradient(params[:-1], params[-1])
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        params -= (
            0.3
            * (1 - step / steps)
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        params[:-1] = params[:-1].clip(0)
    return params[:-1], float(params[-1])


def _max_by_group(
    group_idx: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    max_values = np.zeros(n_groups)
    np.maximum.at(max_values, group_idx, values)
    return max_values


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
