"""Tests for BPE encoding and decoding against the tokenizers library and a naive merge loop."""

import hashlib
import json
import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecastlake.llm import bpe
from forecastlake.llm.bpe import Vocabulary, WordCache, decoded_text, encode_documents
from forecastlake.llm.merges import MergeRules, merge_pieces
from forecastlake.llm.queries import VOCABULARY_FILE, token_digests
from forecastlake.llm.words import lengths_to_offsets
from tests.helpers import read_rows
from tests.llm.corpus import documents, sorted_rows, random_text, with_edge_case_rows

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "'s",
    "'LL",
    " ",
    "\n",
    "\u0301",
    "\x85",
]
EDGE_CASE_FRAGMENTS += [
    "ΟΔΟΣ",
    "İ",
    "e\u0301",
    "\u2000",
    "\x1c",
    "½",
    "42",
    "漢字",
    "👩‍👩‍👧",
    "aaaa",
    "!!!",
    "the",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[VOCABULARY_FILE, "byte_bpe_50k.json"])
def both(request) -> tuple[Vocabulary, Tokenizer]:
    return Vocabulary(get_tokenizer_path(request.param)), Tokenizer.from_file(
        get_tokenizer_path(request.param)
    )


def reference_round_trip(
    tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=20), max_size=6), st.integers(0, 99)
)
def test_merges_leftmost_lowest_rank_pair_first(pieces, seed):
    rng = random.Random(seed)
    pairs = rng.sample([(left, right) for left in range(5) for right in range(5)], 12)
    rules = {pair: (rank, rng.randrange(5)) for rank, pair in enumerate(pairs)}
    symbols = np.array(sum(pieces, []), int)
    offsets = lengths_to_offsets([len(piece) for piece in pieces])
    merged, offsets = merge_pieces(symbols, offsets, MergeRules(rules))

    for piece, (start, end) in zip(map(list, pieces), pairwise(offsets)):
        while candidates := [
            (rules[pair], pos)
            for pos, pair in enumerate(pairwise(piece))
            if pair in rules
        ]:
            (_, symbol), pos = min(candidates)
            piece[pos : pos + 2] = [symbol]
        assert merged[start:end].tolist() == piece


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        max_size=5,
    )
)
def test_round_trip_matches_reference_tokenizer(both, texts):
    vocabulary, tokenizer = both
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    actual = zip(ids.to_pylist(), vocabulary.decode(ids).to_pylist())
    assert list(actual) == [reference_round_trip(tokenizer, text) for text in texts]


def test_cached_encoding_matches_reference_even_when_cache_is_full(both, monkeypatch):
    (vocabulary, tokenizer), cache, rng = both, WordCache(), random.Random(3)
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 2_000)
    for text in [random_text(rng, rng.randrange(30), 200) for _ in range(30)]:
        ids = vocabulary.encode(pa.array([text, text]), cache).to_pylist()
        assert ids == 2 * [reference_round_trip(tokenizer, text)[0]]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(both):
    vocabulary, tokenizer = both
    id_lists = [[], [127, 300, 10**6, 158], list(range(49_400, 49_410))]
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert vocabulary.decode(pa.array([*id_lists, None])).to_pylist() == [*expected, ""]


def test_encodes_edge_case_rows_long_text_and_long_word(spark, both):
    vocabulary, tokenizer = both
    rows = with_edge_case_rows(
        ["".join(EDGE_CASE_FRAGMENTS), 10_000 * "It's long. ", 2_000 * "abc"]
    )
    encoded_df = encode_documents(
        documents(spark, rows), vocabulary, carry=["doc_id", "ids"]
    )
    actual = encoded_df.select(
        "doc_id", "ids", decoded_text("ids", vocabulary)
    ).collect()
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, *reference_round_trip(tokenizer, text)) for doc_id, text in rows
    )
    assert encode_documents(documents(spark, []), vocabulary).collect() == []


def test_rejects_vocabulary_with_bpe_dropout(tmp_path):
    spec = json.loads(
        Path(get_tokenizer_path(VOCABULARY_FILE)).read_text(encoding="utf-8")
    )
    spec["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary(str(tmp_path / "random.json"))


def test_token_digests_match_reference_on_sample_corpus(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(VOCABULARY_FILE))
    expected = []
    for row in read_rows(sample_dir, "documents"):
        ids, decoded = reference_round_trip(tokenizer, row["text"])
        texts = " ".join(map(str, ids)), decoded
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(token_digests(spark, sample_dir).collect()) == sorted(expected)
