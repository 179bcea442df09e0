"""Predefined queries built on the corpus operators. Each takes ``(spark, data_dir)``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastlake.llm.bpe import Vocabulary, encode_documents
from forecastlake.llm.decontamination import find_benchmark_items
from forecastlake.llm.language_model import score_with_ngrams
from forecastlake.llm.near_duplicates import find_near_duplicates
from forecastlake.llm.quality import ACCEPTANCE_THRESHOLD, score_quality
from forecastlake.llm.repetition import evaluate_repetition
from forecastlake.llm.sharding import shuffle_into_shards
from forecastlake.llm.shingles import SimilarityConfig
from forecastlake.llm.substrings import remove_repeated_passages
from forecastlake.llm.tables import is_held_out, read_corpus_table, training_labels
from forecastlake.llm.urls import ALLOW, BLOCK, Rule, classify_urls

SHARDS = 40
VOCABULARY_FILE = "word_bpe_49k.json"
URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
# Hostname keywords that indicate adult content, gambling, drug sales or advertising.
BLOCKED_HOST_WORDS = (
    "adult porn xxx casino poker bets betting pills viagra ads spam".split()
)


def load_default_vocabulary(directory: str | None = None) -> Vocabulary:
    """Load `VOCABULARY_FILE` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the rules."""
    return evaluate_repetition(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            "covered_fraction",
            "longest_repeat",
            "n_maximal_repeats",
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training without the held-out labels."""
    scores = score_quality(
        _read_documents(spark, data_dir), training_labels(spark, data_dir)
    )
    predicted = (F.col("score") >= ACCEPTANCE_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out(5).alias("held_out"), "score", predicted)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a trigram model trained on 90% of the corpus."""
    return score_with_ngrams(_read_documents(spark, data_dir), is_held_out(10))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of the shuffled corpus: each document's position, stored size and checksum.

    A record consists of its text and a 16-byte header. Shards are balanced by row count, so
    changing the number of shards reassigns all rows and ``grown_shard`` is always null.
    """
    return shuffle_into_shards(_read_documents(spark, data_dir), SHARDS).selectExpr(
        "doc_id",
        "octet_length(nvl(text, '')) + 16L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(3, 0.85)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    encoded = encode_documents(
        _read_documents(spark, data_dir), load_default_vocabulary(), decode=True
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, with the matches and their positions."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_items(_read_documents(spark, data_dir), benchmark)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to the host link graph."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES, BLOCKED_HOST_WORDS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeated passages, and checksum the remaining text."""
    text = F.coalesce("text", F.lit(""))
    normalized_text = F.trim(F.regexp_replace(text, r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
