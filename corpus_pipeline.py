"""Filter, deduplicate, decontaminate and tokenize a corpus of raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes the session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns,
including extra columns with any name. Nulls outside the id and text columns do not affect the
result, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastlake.llm.bpe import encode_documents
from forecastlake.llm.decontamination import drop_contaminated
from forecastlake.llm.near_duplicates import drop_near_duplicates
from forecastlake.llm.quality import (
    ACCEPTANCE_THRESHOLD,
    document_statistics,
    fit_quality_model,
)
from forecastlake.llm.queries import load_default_vocabulary
from forecastlake.llm.substrings import remove_repeated_passages
from forecastlake.llm.tables import read_corpus_table, training_labels
from forecastlake.session import build_session, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score is at or above the acceptance threshold.

    Scores use only the full text, treating null as empty. Without labels, all rows are kept.
    """
    model = fit_quality_model(document_statistics(docs), training_labels(spark, sf_dir))
    return docs.filter(
        model.score_text(F.col("text").cast("string")) >= ACCEPTANCE_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingles, similarity >= 0.8), keeping the lowest id.

    Identical rows are kept once. Rows with no words or no id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages and drop documents that become empty as a result.

    ``n_chars`` is updated for shortened texts. Null, empty and short texts are unchanged. Repeated
    rows count as duplicates regardless of their ids.
    """
    passthrough = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = remove_repeated_passages(docs.select("doc_id", "text", passthrough))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.expr("if(n_removed > 0, length(text), row.n_chars)")
        )
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, regardless of id.

    Null and empty texts are kept. If the benchmark is empty, all rows are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids``, ``n_tokens`` and ``decoded`` text.

    Null and empty texts produce no tokens. Texts are never truncated. Other columns are dropped.
    """
    return encode_documents(docs, load_default_vocabulary(), decode=True)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
