"""Test how classifier chains pass predictions between models, and their held-out accuracy."""

import random

import numpy as np

from forecastlake.llm import toxicity
from forecastlake.llm.logistic import Bags, fit_logistic
from forecastlake.llm.toxicity import (
    ClassifierChain,
    TrainingConfig,
    fit_toxicity_chain,
)
from forecastlake.session import create_local_df
from tests.llm.corpus import (
    documents,
    random_text,
    with_clashing_columns,
    with_edge_case_rows,
)

CATEGORIES = ["insult", "threat", "toxic"]
# Synthetic placeholders for abusive terms.
INSULTS = ["Blorf!", "snarkles", "snarkling"]
THREATS = ["ZAPP", "krunk,"]


def labels(spark, rows):
    schema = "doc_id BIGINT, insult INT, threat INT, toxic INT"
    return with_clashing_columns(create_local_df(spark, rows, schema))


def make_labelled_texts(count: int) -> tuple[list[str], list[tuple]]:
    rng, texts, label_rows = random.Random(6), [], []
    for doc_id in range(count):
        insult = int(rng.random() < 0.15)
        threat = int(rng.random() < 0.15)
        toxic_terms = rng.choices(INSULTS, k=2 * insult) + rng.choices(
            THREATS, k=2 * threat
        )
        texts.append(
            " ".join([random_text(rng, rng.randrange(20, 120), 800), *toxic_terms])
        )
        label_rows.append((doc_id, insult, threat, insult | threat))
    return texts, label_rows


def test_downstream_models_train_on_out_of_fold_predictions(monkeypatch):
    def fit_spy(bags, inputs, *args):
        captured_inputs.append(inputs)
        return fit_logistic(bags, inputs, *args)

    # Each fold's positives use a unique term, so only a model trained on that fold can learn it.
    row_ids, captured_inputs = np.arange(200), []
    folds = row_ids % 2
    label = (row_ids < 40).astype(int)
    bags = Bags(200, row_ids, label * (1 + folds), np.ones(200))
    monkeypatch.setattr(toxicity, "fit_logistic", fit_spy)
    chain = ClassifierChain.fit(bags, {"first": label, "second": label}, folds, 0.1)
    assert (
        chain.probabilities(bags)[:40, 0].min() > 0.9
        and captured_inputs[-1][:40].max() < 0.3
    )


def test_sparsely_labelled_category_uses_upstream_predictions():
    row_ids = np.arange(400)
    first = (row_ids < 80).astype(int)
    bags = Bags(400, row_ids, first * (1 + row_ids // 10), np.ones(400))
    second = np.where(row_ids % 10 == 0, first, -1)
    chain = ClassifierChain.fit(
        bags, {"first": first, "second": second}, row_ids % 5, 0.1
    )
    assert len(chain.models["second"].terms) == 0
    assert ((chain.probabilities(bags)[:, 1] > 0.5) == first).all()


def test_classifies_held_out_texts_without_flagging_edge_cases(spark):
    texts, label_rows = make_labelled_texts(400)
    rows = with_edge_case_rows([*texts, random_text(random.Random(1), 100_000)])
    train_labels = [
        *label_rows[:300],
        label_rows[0],
        (1, None, None, None),
        (None, 1, 1, 1),
        (9_999, 1, 1, 1),
    ]
    docs = documents(spark, rows)
    chain = fit_toxicity_chain(docs, labels(spark, train_labels), CATEGORIES)
    scored = chain.score(docs, carry=["doc_id", "flagged"]).collect()

    assert len(scored) == len(rows)
    held_out = sorted(row for row in scored if row.doc_id in range(300, 400))
    assert [
        (row[0], *(score > 0.5 for score in row[1:4])) for row in held_out
    ] == label_rows[300:]
    assert {row.doc_id for row in scored if row.flagged} == {
        label[0] for label in label_rows if label[3]
    }


def test_training_sample_respects_example_and_term_limits(spark, monkeypatch):
    texts, label_rows = make_labelled_texts(100)
    tables = documents(spark, list(enumerate(texts))), labels(spark, label_rows)
    monkeypatch.setattr(ClassifierChain, "fit", lambda bags, *args: bags)
    assert (
        fit_toxicity_chain(*tables, CATEGORIES, TrainingConfig(most_examples=30)).count
        == 30
    )
    assert (
        800
        < len(
            fit_toxicity_chain(
                *tables, CATEGORIES, TrainingConfig(most_terms=1_000)
            ).terms
        )
        <= 1_000
    )


def test_chain_trained_on_empty_tables_flags_nothing(spark):
    chain = fit_toxicity_chain(documents(spark, []), labels(spark, []), CATEGORIES)
    assert chain.score(documents(spark, [(1, "Blorf!")])).collect() == [
        (1, 0.0, 0.0, 0.0, False)
    ]
    assert chain.score(documents(spark, [])).collect() == []
