"""Test the backoff n-gram model against the smoothing formula applied to raw counts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forecastlake.llm.language_model import Smoothing, _TokenStream, score_with_ngrams
from forecastlake.llm.queries import language_model_scores
from forecastlake.llm.words import distinct_with_ranks
from tests.helpers import settings
from tests.llm.corpus import (
    MULTI_LEVEL_CONF,
    documents,
    sorted_rows,
    random_text,
    windows,
    with_edge_case_rows,
    split_words,
)

START, END, PRIOR = " start", " end", 2.0


def reference_scores(rows, order) -> list[tuple]:
    texts = [
        (i, i is None or i % 3 == 1, [START, *split_words(text, True), END])
        for i, text in rows
    ]
    train_docs = [tokens for _, held_out, tokens in texts if not held_out]
    counts = Counter(
        gram for doc in train_docs for n in range(order) for gram in windows(doc, n + 1)
    )
    unigrams = Counter(token for doc in train_docs for token in doc[1:])
    total_tokens = unigrams.total()

    def probability(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.1) / (total_tokens + 0.1 * (len(unigrams) + 1))
        return (counts[gram] + PRIOR * probability(gram[1:])) / (
            counts[gram[:-1]] + PRIOR
        )

    def score(tokens, length):
        grams = (
            tuple(tokens[max(0, end - length) : end])
            for end in range(2, len(tokens) + 1)
        )
        return pytest.approx(sum(math.log10(probability(gram)) for gram in grams))

    return [
        (
            i,
            held_out,
            len(tokens) - 1,
            n_in_vocab,
            total_tokens,
            score(tokens, 1),
            score(tokens, order),
        )
        for i, held_out, tokens in texts
        for n_in_vocab in [sum(token in unigrams for token in tokens)]
    ]


@pytest.mark.parametrize(
    ("order", "layout"), [(1, {}), (2, {}), (3, MULTI_LEVEL_CONF), (5, {})]
)
def test_scores_match_reference_for_edge_cases_and_long_texts(spark, order, layout):
    rng = random.Random(order)
    texts = [
        random_text(rng, rng.randrange(300), rng.choice([3, 30, 3_000]))
        for _ in range(40)
    ]
    rows = with_edge_case_rows([*texts, random_text(rng, 10_000, 40)])
    with settings(spark, layout):
        held_out = F.col("doc_id") % 3 == 1
        scores = score_with_ngrams(
            documents(spark, rows), held_out, order, Smoothing(prior=PRIOR)
        )
    assert sorted_rows(scores.drop("perplexity").collect()) == sorted_rows(
        reference_scores(rows, order)
    )


def test_ngram_counts_from_one_block_apply_to_all_blocks(spark):
    rows = [(0, "x y z"), (3, "a b"), (6, "b c"), (9, "p q r p q r")]
    rows += [(doc_id, "x y z a b c") for doc_id in range(1, 100, 3)]
    held_out = F.col("doc_id") % 3 == 1
    scores = score_with_ngrams(
        documents(spark, rows), held_out, 4, Smoothing(prior=PRIOR)
    )
    assert sorted_rows(scores.drop("perplexity").collect()) == sorted_rows(
        reference_scores(rows, 4)
    )


def test_handles_empty_training_set_and_empty_input(spark):
    untrained = score_with_ngrams(documents(spark, [(1, "a b")]), F.lit(True))
    assert untrained.collect() == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)]
    assert score_with_ngrams(documents(spark, []), F.lit(False)).collect() == []


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = language_model_scores(spark, sample_dir).filter("held_out")
    ngram_score, unigram_score = held_out.select(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert unigram_score < ngram_score < 0


def test_ngram_indexing_avoids_slow_argsort_and_unique(monkeypatch):
    tokens = _TokenStream(pa.array(["a b a b", "A b", None]))
    with monkeypatch.context() as patch:
        for name in ("argsort", "unique"):
            patch.setattr(np, name, None)
        grams = list(tokens.grams(3))
    assert [len(gram.keys) for gram in grams] == [4, 5, 4]


@pytest.mark.parametrize(
    "keys", [[], [0], [7, 3, 7, 0], [2**64 - 1, 2**64 - 2, 1, 0, 2**64 - 1]]
)
def test_keys_differing_only_in_lowest_bit_remain_distinct(keys):
    distinct, ranks = distinct_with_ranks(np.array(keys, np.uint64))
    assert distinct.tolist() == sorted(set(keys))
    assert distinct[ranks].tolist() == keys
