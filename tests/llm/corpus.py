"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import functions as F

from forecastlake.llm.blocks import BLOCK_BYTES_SETTING, FAN_OUT_SETTING
from forecastlake.operators.skew import (
    BROADCAST_BYTES_SETTING,
    HOT_KEY_FILL_SETTING,
    HOT_KEY_ROWS_SETTING,
)
from forecastlake.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    " Two\twords\n",
    "no\u00a0break\u2003here \x1c\x85 nul\x00",
    "ÉCOLE école İ ß 😀 #tag | <b> & 100%",
    "line\nline\n \n \nline\r\nline",
]

# Names that operators use for output or intermediate columns.
CLASHING_NAMES = """id a b row block kept score words pos size count rank shard slot lot text_a
    carried packed n_words n_removed ids document found host verdict flagged label _text""".split()

LARGE_DATA_CONF = {
    HOT_KEY_ROWS_SETTING: 30,
    HOT_KEY_FILL_SETTING: 0.2,
    BROADCAST_BYTES_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
MULTI_LEVEL_CONF = {BLOCK_BYTES_SETTING: 20_000, FAN_OUT_SETTING: 4}

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def windows(words: list, width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def numbered(prefix: str, num_words: int) -> str:
    """Return a text of distinct, sequentially numbered words."""
    return " ".join(f"{prefix}{index}" for index in range(num_words))


def with_edge_case_rows(texts: list) -> list[tuple]:
    """Assign ids to the texts and `EDGE_CASE_TEXTS`, then add a duplicate first row and a null-id row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, "a text without an id")]


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) rows, adding a column for each of `CLASHING_NAMES`."""
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id BIGINT, text STRING").coalesce(2)
    )


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def assert_no_python_udfs_or_cross_joins(df) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
