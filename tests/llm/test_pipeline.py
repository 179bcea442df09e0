"""Test that each pipeline stage handles its target documents and leaves the rest unchanged."""

import random

import pytest

import corpus_pipeline
from forecastlake.llm.tables import TABLES, read_corpus_table
from forecastlake.session import create_local_df, materialize
from tests.llm.corpus import sorted_rows, random_text, with_clashing_columns


def write_corpus(spark, corpus_dir, **rows_by_table) -> str:
    for name, schema in TABLES.items():
        df = create_local_df(spark, rows_by_table.get(name, []), schema)
        df.coalesce(1).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return the rows of a synthetic corpus, followed by the output rows of each stage."""
    rng = random.Random(8)
    passage = random_text(rng, 60)
    benchmark_text = random_text(rng, 20)
    texts = {doc_id: random_text(rng, rng.randrange(60, 400)) for doc_id in range(40)}
    texts |= {
        doc_id: rng.randrange(50, 90) * f"BUY{doc_id}!! " for doc_id in range(100, 115)
    }
    texts |= {doc_id: None if doc_id % 2 else "" for doc_id in range(200, 208)}
    texts |= {
        300: random_text(rng, 20_000),
        301: random_text(rng, 15_000),
        302: random_text(rng, 25_000),
    }
    labels = [(doc_id, int(doc_id not in range(100, 115)), None) for doc_id in texts]
    texts |= {
        400: texts[1],
        401: f"{texts[2]} w1",
        500: f"{random_text(rng, 70)} {passage} end",
        501: f"{passage} {random_text(rng, 90)}",
        502: passage,
        600: f"{random_text(rng, 80)} {benchmark_text} {random_text(rng, 30)}",
        None: random_text(rng, 100),
    }
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    write_corpus(
        spark,
        corpus_dir,
        documents=[*rows, rows[0]],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    docs = with_clashing_columns(read_corpus_table(spark, str(corpus_dir), "documents"))
    results = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(corpus_dir)))
        results.append(docs.collect())
    return results


def exclude_doc_ids(rows, ids) -> list[tuple]:
    return sorted_rows(row for row in rows if row.doc_id not in ids)


def test_removes_low_quality_documents(planted):
    assert sorted_rows(planted[1]) == exclude_doc_ids(planted[0], range(100, 115))


def test_deduplicates_documents_and_identical_rows(planted):
    assert sorted_rows(planted[2]) == exclude_doc_ids(set(planted[1]), [400, 401])


def test_removes_shared_passage_from_all_documents(planted):
    assert exclude_doc_ids(planted[3], [500, 501]) == exclude_doc_ids(
        planted[2], [500, 501, 502]
    )
    shortened = sorted(row for row in planted[3] if row.doc_id in (500, 501))
    assert [len(row.text.split()) for row in shortened] == [71, 90]
    assert all(row.n_chars == len(row.text) for row in shortened)


def test_removes_benchmark_contaminated_document(planted):
    assert sorted_rows(planted[4]) == exclude_doc_ids(planted[3], [600])
    assert planted[4][0].__fields__ == planted[0][0].__fields__


def test_encodes_all_remaining_documents(planted):
    decoded = {
        row.doc_id: row.decoded.replace("</w>", "").replace(" ", "")
        for row in planted[5]
    }
    assert decoded == {
        row.doc_id: (row.text or "").replace(" ", "") for row in planted[4]
    }


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
