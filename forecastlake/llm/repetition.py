"""Quality rules that reject documents that are too short or too repetitive."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.llm.batches import map_texts
from forecastlake.llm.suffix_array import maximal_repeats
from forecastlake.llm.words import SPANS_TYPE, Words, as_bytes, count_repeated_lines

# Characters that are typical of markup and menus.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = f"""n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT,
    n_repeat_words BIGINT, repeat_chars BIGINT, n_maximal_repeats BIGINT, longest_repeat BIGINT,
    repeat_spans {SPANS_TYPE}"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter.

    A repeat is a sequence of at least ``shortest_repeat`` words that occurs more than once in a
    text. The base rules require at least ``least_words`` words, with at most
    ``most_repeat_percent`` percent of them inside repeats. In addition, repeats may cover at most
    ``most_covered_fraction`` of the word characters, and none may exceed ``longest_repeat`` words.
    """

    shortest_repeat: int = 5
    least_words: int = 10
    most_repeat_percent: int = 20
    most_covered_fraction: float = 0.2
    longest_repeat: int = 200


def _compute_repetition_metrics(texts: pa.Array, min_repeat_length: int) -> list:
    """Compute the `_METRICS_SCHEMA` columns for a batch of texts.

    Each text has its own symbol range and end sentinel, so the batch can share one suffix array.
    """
    words = Words.of(texts)
    text_indices = np.arange(len(texts))
    alphabet_size = len(words.vocabulary) + 1
    symbols = words.owners() * alphabet_size + words.ids + 1
    symbols = np.insert(symbols, words.bounds[1:], text_indices * alphabet_size)
    repeats = maximal_repeats(symbols, min_repeat_length)

    repeat_text_indices = symbols[repeats.starts] // alphabet_size
    starts = repeats.starts - repeat_text_indices
    repeat_mask = words.covered(starts, starts + repeats.lengths)
    max_repeat_lengths = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeat_lengths, repeat_text_indices, repeats.lengths)
    word_lengths = words.lengths()
    raw_texts = as_bytes(texts)
    return [
        words.counts,
        words.sum_per_text(word_lengths),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts],
        [count_repeated_lines(text) for text in raw_texts],
        words.sum_per_text(repeat_mask),
        words.sum_per_text(word_lengths * repeat_mask),
        np.bincount(symbols[repeats.examples] // alphabet_size, minlength=len(texts)),
        max_repeat_lengths,
        words.spans(repeat_mask),
    ]


def evaluate_repetition(
    docs: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Find each text's maximal repeats with a suffix array and apply the repetition rules.

    Returns one row per input row, without a shuffle: the passthrough columns in ``carry``, then

    - ``n_words``, ``word_chars`` (in code points), ``n_symbols`` and ``n_dup_lines``;
    - ``repeat_spans``, the union of all repeat occurrences including overlapping ones, and its
      size as ``n_repeat_words``, ``repeat_chars`` and ``covered_fraction``;
    - ``n_maximal_repeats`` and ``longest_repeat`` (in words);
    - ``base_failed``, and ``kept``, which is true if all rules pass.

    Null or empty texts have zero for every metric and fail. Long texts are not truncated, and
    thresholds are inclusive. Duplicate rows and null ids are evaluated like any other row. Columns
    not in ``carry`` are ignored, and output columns replace passthrough columns of the same name.
    """
    metrics = map_texts(
        docs,
        lambda texts: _compute_repetition_metrics(texts, rules.shortest_repeat),
        _METRICS_SCHEMA,
        carry,
        2**19,
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.most_repeat_percent * n_words
    base_failed = (n_words < rules.least_words) | is_repetitive
    covered_fraction = F.col("repeat_chars") / F.greatest("word_chars", F.lit(1))
    repeat_length_ok = F.col("longest_repeat") <= rules.longest_repeat
    passes_rules = (
        ~base_failed
        & (covered_fraction <= rules.most_covered_fraction)
        & repeat_length_ok
    )
    return metrics.withColumns(
        {
            "covered_fraction": covered_fraction,
            "base_failed": base_failed,
            "kept": passes_rules,
        }
    )
