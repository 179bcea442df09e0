"""Document quality classifier: calibrated kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht) approximate a Gaussian kernel, so training on any number
of documents reduces to summing one small matrix across partitions.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastlake.llm.batches import (
    as_matrix,
    as_vectors,
    byte_sizes,
    map_texts,
    slices,
)
from forecastlake.llm.words import Words, as_bytes, count_repeated_lines
from forecastlake.session import materialize

ACCEPTANCE_THRESHOLD = 0.3

# Character classes whose relative frequencies are included in the document statistics.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>{}[]=_~^\\",
    "\n",
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 7
_EXAMPLES_PER_TASK = 25_000


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts, lower=True)
    raw_texts = as_bytes(texts)
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), None, 256) for text in raw_texts]
    )
    class_counts = [
        histograms[:, list(chars.encode())].sum(axis=1) for chars in _CHARACTER_CLASSES
    ]
    num_bytes = np.maximum(byte_sizes(texts), 1)
    num_words = np.maximum(words.counts, 1)

    vocab_size = max(1, len(words.vocabulary))
    doc_term_keys, term_counts = np.unique(
        words.owners() * vocab_size + words.ids, return_counts=True
    )
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, doc_term_keys // vocab_size, term_counts)
    word_lengths = words.lengths()
    return np.column_stack(
        [
            *(np.sqrt(counts / num_bytes) for counts in class_counts),
            np.log1p(words.counts),
            np.log1p(words.sum_per_text(word_lengths) / num_words),
            words.sum_per_text(word_lengths == 1) / num_words,
            words.sum_per_text((word_lengths == 2) | (word_lengths == 3)) / num_words,
            np.bincount(doc_term_keys // vocab_size, minlength=len(texts)) / num_words,
            max_term_counts / num_words,
            [count_repeated_lines(text) for text in raw_texts]
            / (histograms[:, ord("\n")] + 1),
        ]
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``statistics`` vector computed over each row's full text.

    The statistics are language-independent and cover length, word shapes, character classes and
    repetition. Rows without text get all zeros.
    """
    schema = "statistics ARRAY<DOUBLE>"
    return map_texts(
        docs, lambda texts: [as_vectors(_compute_statistics(texts))], schema
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features, plus a constant feature for the intercept.

    Dot products of the cosine features approximate ``exp(-|(x - y) / scales|^2 / 2)``.
    """

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, scales: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample ``num_features`` features from the kernel's spectral distribution."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(scales), num_features)) / scales[:, None]
        return cls(frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, points: np.ndarray) -> np.ndarray:
        cosines = np.cos(points @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(points))])


def isotonic_fit(sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to ``sums / weights`` by pooling adjacent violators (PAVA)."""
    pools = []
    for pool in np.column_stack([sums, weights, np.ones(len(sums))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    return np.concatenate(
        [np.full(int(size), total / weight) for total, weight, size in pools]
    )


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a calibration curve from scores (``knots``) to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def _predict(self, statistics: np.ndarray) -> np.ndarray:
        scores = np.interp(
            self.features(statistics) @ self.weights, self.knots, self.probabilities
        )
        return scores.round(6)

    def score_statistics(self, statistics: Column | str) -> Column:
        """Predict the probability of high quality from a `document_statistics` column."""

        def score_batch(vectors: pa.Array) -> pa.Array:
            return pa.array(self._predict(as_matrix(vectors, _NUM_STATISTICS)))

        return F.arrow_udf(score_batch, "double")(statistics)

    def score_text(self, text: Column | str) -> Column:
        """Predict the probability of high quality from raw text, so filtering needs no join."""

        def score_batch(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for row_slice in slices(byte_sizes(texts)):
                scores[row_slice] = self._predict(_compute_statistics(texts[row_slice]))
            return pa.array(scores)

        return F.arrow_udf(score_batch, "double")(text)


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute the augmented matrix ``[X^T X | X^T y]`` by adding up per-partition sums."""
    num_weights = len(features.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_weights, num_weights + 1))
        for batch in batches:
            design = features(as_matrix(batch["statistics"], _NUM_STATISTICS))
            sums += design.T @ np.column_stack([design, batch["label"].to_numpy()])
        yield pa.record_batch([np.arange(sums.size), sums.ravel()], ["cell", "value"])

    partial_sums = examples.mapInArrow(sum_partition, "cell BIGINT, value DOUBLE")
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return (
        cells.sort_by("cell")["value"].to_numpy().reshape(num_weights, num_weights + 1)
    )


def _fit_calibration(
    examples: DataFrame,
    features: FourierFeatures,
    gram_inverse: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration on leave-one-out scores and return its knots and probabilities.

    Scores are binned in steps of 0.001 from -1 to 2, so at most 3,001 rows are collected.
    """

    def compute_loo_scores(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        design = features(as_matrix(statistics, _NUM_STATISTICS))
        leverage = np.einsum("ij,ij->i", design @ gram_inverse, design)
        scores = (design @ weights - leverage * labels.to_numpy()) / (1 - leverage)
        return pa.array(scores.clip(-1, 2).round(3))

    knot = F.arrow_udf(compute_loo_scores, "double")("statistics", "label").alias(
        "knot"
    )
    bins = (
        examples.select(knot, "label").groupBy("knot").agg(F.sum("label"), F.count("*"))
    )
    knots, label_sums, counts = np.array(sorted(bins.collect())).T
    return knots, isotonic_fit(label_sums, counts)


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    num_features: int = 256,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on all `document_statistics` rows whose ``doc_id`` has a 0 or 1 ``quality`` label.

    ``bandwidth`` is the kernel width in standard deviations of each statistic. Null ids and null
    labels are skipped, multiple labels for one id are averaged, and duplicate documents count once
    per occurrence. Other columns are ignored. With no training examples there is no basis for
    rejecting a document, so all score 1. Null and empty texts get the same score.
    """
    doc_labels = labels.filter("quality IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(F.avg(F.col("quality").cast("double")).alias("label"))
    examples = materialize(
        statistics.select("doc_id", "statistics").join(doc_labels, "doc_id")
    )
    stddevs = [
        F.stddev_pop(F.col("statistics")[index]) for index in range(_NUM_STATISTICS)
    ]
    num_examples, *stddevs = examples.select(F.count("*"), *stddevs).first()
    scales = np.array([max(stddev or 0, 0.05) for stddev in stddevs]) * bandwidth
    features = FourierFeatures.draw(scales, num_features, seed)
    if num_examples == 0:
        return QualityModel(
            features, np.zeros(num_features + 1), np.zeros(1), np.ones(1)
        )

    examples = examples.coalesce(math.ceil(num_examples / _EXAMPLES_PER_TASK))
    equations = _normal_equations(examples, features)
    # Use an eigendecomposition: OpenBLAS's threaded LU can deadlock in a process that forked a JVM.
    gram_inverse = np.linalg.pinv(
        equations[:, :-1] + l2_penalty * np.eye(num_features + 1), hermitian=True
    )
    weights = gram_inverse @ equations[:, -1]
    return QualityModel(
        features, weights, *_fit_calibration(examples, features, gram_inverse, weights)
    )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model and return ``doc_id`` and ``score`` for every row, reading each text once.

    The score depends only on the text. See `fit_quality_model` for null and duplicate handling.
    """
    statistics = materialize(document_statistics(docs))
    model = fit_quality_model(statistics, labels)
    return statistics.select(
        "doc_id", model.score_statistics("statistics").alias("score")
    )
