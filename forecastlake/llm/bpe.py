"""Encode texts to token ids and decode them using a BPE vocabulary in ``tokenizer.json`` format.

Results match the tokenizers library. Its normaliser and pre-tokenizer prepare the text so that both
implementations use the same Unicode tables; merging and decoding are implemented here.
"""

import json
import re
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecastlake.llm.batches import byte_sizes, map_texts, slices
from forecastlake.llm.merges import MergeRules, merge_pieces
from forecastlake.llm.words import Words, as_bytes, lengths_to_offsets

_IDS = pa.list_(pa.int32())
_MEMO_BYTES = 12 * 2**20
_CHUNK_BYTES_PER_BATCH = 2**18

# Model and added-token options that would change the encoding.
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = "single_word lstrip rstrip normalized".split()


def _char_to_byte_map() -> dict[int, int]:
    """Map byte-level code points (U+0100 onward) to bytes. Printable bytes represent themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return dict(enumerate(sorted(set(range(256)) - set(printable)), 256))


def _validate_tokenizer_spec(spec: dict) -> None:
    model, decoder = spec["model"], spec["decoder"]
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    for token in spec["added_tokens"]:
        unsupported += [
            name for name in _UNSUPPORTED_ADDED_TOKEN_OPTIONS if token[name]
        ]
    unsupported += [model["type"]] if model["type"] != "BPE" else []
    unsupported += (
        [decoder["type"]] if decoder and decoder["type"] != "ByteLevel" else []
    )
    if unsupported:
        raise ValueError(
            f"unsupported in a BPE vocabulary: {', '.join(sorted(set(unsupported)))}"
        )


def _parse_merge_rules(model: dict) -> MergeRules:
    """Parse the merge rules, stored as strings in older files and as pairs in newer ones."""
    ids, rules = model["vocab"], {}
    for rank, pair in enumerate(model["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        rules[ids[left], ids[right]] = rank, ids[left + right]
    return MergeRules(rules)


def _build_symbol_table(ids: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the id of its character plus ``suffix``, or -1. The last entry is -1."""
    char_ids = {
        ord(token[0]): ids[token] for token in ids if token and token[1:] == suffix
    }
    table = np.full(max(char_ids, default=0) + 2, -1)
    table[list(char_ids)] = list(char_ids.values())
    return table


def _spellings(
    ids: dict[str, int], added_tokens: dict[str, int], is_byte_level: bool
) -> pa.Array:
    """Return the decoded bytes of each token, indexed by token id."""
    char_to_byte = _char_to_byte_map()
    token_bytes = {
        token_id: (
            token.translate(char_to_byte).encode("latin-1")
            if is_byte_level
            else token.encode()
        )
        for token, token_id in ids.items()
    }
    token_bytes |= {
        token_id: token.encode() for token, token_id in added_tokens.items()
    }
    return pa.array(
        [token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 1)]
    )


class WordCache:
    """A per-task cache of token ids by word. Once it is full, new words are not cached."""

    def __init__(self):
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _IDS)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of the distinct ``words``, calling ``encode`` for cache misses."""
        # Build the hash table over the requested words rather than the much larger cache.
        query_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, encode(misses)])
        if ids.nbytes + self._words.nbytes + misses.nbytes <= _MEMO_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_indices)


class Vocabulary:
    """A tokenizer file, read once and sent to the tasks. Its size does not depend on the corpus."""

    def __init__(self, path: str):
        content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(content)
        _validate_tokenizer_spec(spec)
        tokenizer = Tokenizer.from_str(content)
        model = spec["model"]
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        per_word_pieces = self._split("a") + 2 * self._split(".")
        self._drops_spaces = self._split("a \t\n\v\f\r. .") == per_word_pieces

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._rules = _parse_merge_rules(model)
        self._inner_symbols = _build_symbol_table(model["vocab"], "")
        self._last_symbols = _build_symbol_table(
            model["vocab"], model.get("end_of_word_suffix") or ""
        )
        self._is_byte_level = spec["decoder"] is not None
        self._spellings = _spellings(model["vocab"], self._added, self._is_byte_level)

    def _split(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None:
            return [text] if text else []
        return [piece for piece, _ in self._splitter.pre_tokenize_str(text)]

    def _encode_pieces(self, pieces: Sequence[str]) -> pa.Array:
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets([len(piece) for piece in pieces])
        symbols = self._inner_symbols.take(code_points, mode="clip")
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._last_symbols.take(
            code_points[last_indices], mode="clip"
        )
        in_vocab = symbols >= 0
        ids, offsets = merge_pieces(
            symbols[in_vocab], lengths_to_offsets(in_vocab)[offsets], self._rules
        )
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))

    def _encode_chunks(self, chunks: Iterable[bytes]) -> pa.Array:
        """Encode each chunk. Added tokens are split out first and get the lowest piece indices."""
        added_indices = {token: index for index, token in enumerate(self._added)}
        pieces, indices, offsets = {}, [], [0]
        for chunk in chunks:
            for part in self._added_pattern.split(chunk.decode(errors="replace")):
                if part in added_indices:
                    indices.append(added_indices[part])
                elif part:
                    for piece in self._split(part):
                        indices.append(
                            pieces.setdefault(piece, len(added_indices) + len(pieces))
                        )
            offsets.append(len(indices))
        added_ids = pa.array([[token_id] for token_id in self._added.values()], _IDS)
        encoded = pa.concat_arrays([added_ids, self._encode_pieces(list(pieces))])
        return _concatenate(encoded, np.array(indices, np.int64), offsets)

    def _encode_each(self, chunks: pa.Array) -> pa.Array:
        row_slices = slices(byte_sizes(chunks), _CHUNK_BYTES_PER_BATCH)
        encoded = [
            self._encode_chunks(as_bytes(chunks[row_slice])) for row_slice in row_slices
        ]
        return pa.chunked_array(encoded, _IDS).combine_chunks()

    def encode(self, texts: pa.Array, cache: WordCache | None = None) -> pa.Array:
        """Return each text's token ids, encoding each word once if whitespace is only a delimiter."""
        if not self._drops_spaces:
            return self._encode_each(texts)
        words = Words.of(texts)
        encoded = (cache or WordCache()).ids_of(words.vocabulary, self._encode_each)
        return _concatenate(encoded, words.ids, words.bounds)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown = np.flatnonzero((flat_ids < 0) | (flat_ids >= len(self._spellings)))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        token_bytes = self._spellings.take(np.delete(flat_ids, unknown))
        tokens = pa.ListArray.from_arrays(
            offsets - np.searchsorted(unknown, offsets), token_bytes
        )
        if not self._is_byte_level:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = as_bytes(pc.binary_join(tokens, b""))
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _concatenate(
    lists: pa.Array, indices: np.ndarray, offsets: Sequence[int]
) -> pa.Array:
    """Build row ``i`` by concatenating the lists at ``indices[offsets[i]:offsets[i + 1]]``."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    decode: bool = False,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``carry`` columns, token ``ids`` and ``n_tokens``, without a shuffle.

    If ``decode`` is set, ``decoded`` holds the round-tripped text. No special tokens are added, but
    those already in a text are recognised. Null or empty texts have no ids and decode as empty.
    Long texts are never truncated. Duplicate rows and rows with null ids are encoded normally.
    Columns outside ``carry`` are dropped; a result column replaces a passthrough of the same name.
    """
    cache = WordCache()

    def encode_batch(texts: pa.Array) -> list:
        ids = vocabulary.encode(texts, cache)
        return [ids, ids.value_lengths(), *([vocabulary.decode(ids)] if decode else [])]

    schema = "ids ARRAY<INT>, n_tokens BIGINT" + (", decoded STRING" if decode else "")
    return map_texts(docs, encode_batch, schema, carry)


def decoded_text(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Apply `Vocabulary.decode` to a column of token ids. Null lists decode to empty strings."""

    def decode(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return F.arrow_udf(decode, "string")(ids)
