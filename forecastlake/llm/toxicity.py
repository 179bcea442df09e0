"""Multi-label toxicity scoring with a classifier chain (Read et al.).

Each category has a linear model over the text's terms and the probabilities of the preceding
categories. During training those probabilities are predicted out of fold, so later models learn
how reliable they are on unseen texts.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from forecastlake.llm.batches import as_matrix, map_texts
from forecastlake.llm.logistic import Bags, LinearModel, fit_logistic
from forecastlake.llm.words import Words, as_bytes
from forecastlake.session import materialize

_TERM_BITS = 22
_STEM_LETTERS = 5
_MAX_TERM_FREQUENCY = 5
_UNKNOWN = -1
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for fitting the chain on a reproducible random sample of the labelled documents.

    The sample has at most ``most_examples`` whole documents and ``most_terms`` terms in total,
    counting each term once per document. ``penalty`` is the L1 regularisation strength, which keeps
    spurious terms out of the models.
    """

    most_examples: int = 20_000
    most_terms: int = 5_000_000
    folds: int = 5
    penalty: float = 0.1


def _to_term_ids(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints >> np.uint64(64 - _TERM_BITS)).view(np.int64)


def _build_term_bags(texts: pa.Array) -> Bags:
    """Build hashed bag-of-words features from lowercased, punctuation-free words and their stems.

    Stems let rare inflections share a feature. Term frequencies are capped and normalised by the
    square root of the smoothed text length, so one occurrence in 250 words has a value of 1.
    """
    lowered = (
        text.decode(errors="replace").lower().encode() for text in as_bytes(texts)
    )
    cleaned = pa.array(
        [text.translate(_PUNCTUATION_TO_SPACE) for text in lowered], pa.binary()
    )
    words = Words.of(cleaned.view(pa.string()))
    stems = replace(
        words, vocabulary=pc.utf8_slice_codeunits(words.vocabulary, 0, _STEM_LETTERS)
    )
    row_bits = words.owners() << _TERM_BITS
    word_keys = row_bits | _to_term_ids(words.fingerprints())
    stem_keys = (row_bits | _to_term_ids(~stems.fingerprints()))[
        words.lengths() >= _STEM_LETTERS
    ]
    keys, term_freqs = np.unique(
        np.concatenate([word_keys, stem_keys]), return_counts=True
    )
    rows, terms = np.divmod(keys, 2**_TERM_BITS)
    values = (
        np.minimum(term_freqs, _MAX_TERM_FREQUENCY)
        * np.sqrt(300 / (words.counts + 50))[rows]
    )
    return Bags(len(texts), rows, terms.astype(np.int32), values.astype(np.float32))


def _term_lists(texts: pa.Array) -> list[pa.Array]:
    bags = _build_term_bags(texts)
    offsets = np.searchsorted(bags.rows, np.arange(bags.count + 1))
    return [
        pa.ListArray.from_arrays(offsets, flat) for flat in (bags.terms, bags.values)
    ]


@dataclass(frozen=True)
class ClassifierChain:
    """One linear model per category, in prediction order."""

    models: dict[str, LinearModel]

    @classmethod
    def fit(
        cls,
        bags: Bags,
        labels: dict[str, np.ndarray],
        folds: np.ndarray,
        penalty: float,
    ) -> "ClassifierChain":
        """Fit the chain on in-memory examples. A label is 1, 0, or negative if unknown."""
        models = {}
        chain_features = np.zeros((bags.count, 0))
        for category, label in labels.items():
            is_positive, is_known = label > 0, label >= 0
            models[category] = fit_logistic(
                bags, chain_features, is_positive, is_known, penalty
            )
            if len(models) < len(labels):
                out_of_fold = np.zeros(bags.count)
                for fold in np.unique(folds):
                    model = fit_logistic(
                        bags,
                        chain_features,
                        is_positive,
                        is_known & (folds != fold),
                        penalty,
                    )
                    out_of_fold[folds == fold] = model.probabilities(
                        bags, chain_features
                    )[folds == fold]
                chain_features = np.column_stack([chain_features, out_of_fold])
        return cls(models)

    def probabilities(self, bags: Bags) -> np.ndarray:
        """Predict probabilities, with one row per bag and one column per category."""
        probs = np.zeros((bags.count, 0))
        for model in self.models.values():
            probs = np.column_stack([probs, model.probabilities(bags, probs)])
        return probs

    def score(
        self,
        docs: DataFrame,
        threshold: float = 0.5,
        carry: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Score each row, returning the ``carry`` columns, ``<category>_score`` and ``flagged``.

        A text is flagged if any category's score reaches ``threshold``. A null or empty text is
        scored as if it had no informative terms; long texts are not truncated. Duplicate rows and
        null ids are scored normally. Input columns are dropped unless listed in ``carry``, and are
        replaced by result columns of the same name. No shuffle is required.
        """

        def score_batch(texts: pa.Array) -> list:
            probs = self.probabilities(_build_term_bags(texts))
            return [*probs.T, (probs >= threshold).any(axis=1)]

        score_fields = [
            StructField(f"{category}_score", DoubleType()) for category in self.models
        ]
        return map_texts(
            docs,
            score_batch,
            StructType(score_fields).add("flagged", BooleanType()),
            carry,
        )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig,
) -> pa.Table:
    """Collect a training sample with ``terms``, ``values``, ``labels`` and ``fold`` columns.

    Identical texts are assigned to the same fold.
    """
    label_columns = [
        F.coalesce(F.max(F.col(name).cast("int")), F.lit(_UNKNOWN))
        for name in categories
    ]
    labelled = labels.groupBy("doc_id").agg(F.array(*label_columns).alias("labels"))
    labelled = labelled.filter(F.array_max("labels") > _UNKNOWN)
    labelled = labelled.join(docs.select("doc_id"), "doc_id", "semi")
    sampled = labelled.orderBy(F.xxhash64("doc_id")).limit(config.most_examples)

    texts = docs.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sampled), "doc_id"
    )
    fold = F.pmod(F.xxhash64("text"), F.lit(config.folds))
    texts = texts.distinct().withColumns(
        {"lot": F.xxhash64("doc_id", "text"), "fold": fold}
    )
    feature_schema = "terms ARRAY<INT>, values ARRAY<FLOAT>"
    examples = materialize(
        map_texts(texts, _term_lists, feature_schema, ["lot", "fold", "labels"])
    )

    sizes = (
        examples.select("lot", F.size("terms"))
        .orderBy("lot")
        .limit(config.most_examples)
    )
    sample_keys, sizes = (column.to_numpy() for column in sizes.toArrow().columns)
    selected_keys = sample_keys[np.cumsum(sizes) <= config.most_terms]
    within_budget = (
        F.col("lot") <= int(selected_keys[-1]) if len(selected_keys) else F.lit(False)
    )
    return examples.filter(within_budget).toArrow().sort_by("lot")


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit a chain for ``categories``, which are 0/1 columns of ``labels``, in the order given.

    List specific categories before general ones. A null label is unknown for that category only.
    If a ``doc_id`` has several labels, the maximum is used. Documents are deduplicated and null ids
    are dropped. A category with no positive examples always scores 0, so empty tables produce a
    chain that flags nothing. Other columns are ignored.
    """
    if not categories:
        raise ValueError("name at least one category")
    examples = _sample_training_examples(docs, labels, categories, config)
    terms, values = (examples[name].combine_chunks() for name in ("terms", "values"))
    rows = np.repeat(
        np.arange(len(terms), dtype=np.int32), terms.value_lengths().to_numpy()
    )
    bags = Bags(
        len(terms), rows, terms.flatten().to_numpy(), values.flatten().to_numpy()
    )
    label_matrix = as_matrix(examples["labels"].combine_chunks(), len(categories))
    folds = examples["fold"].to_numpy()
    return ClassifierChain.fit(
        bags, dict(zip(categories, label_matrix.T)), folds, config.penalty
    )
