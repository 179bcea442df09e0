"""Detect benchmark items inside documents with SimHash, using only DataFrame operations.

Texts are compared as sequences of word shingles, ignoring case and punctuation. Shingles are
IDF-weighted across benchmark items, so wording shared by many questions contributes little.

1. Compute a 64-bit SimHash for every item and every item-sized document window. Only benchmark
   shingles are used as features, so a fingerprint needs just the few positions where a document
   contains one, and edits add no noise to it. Windows start only at a shingle found in an item of
   the same size, because any other window could shift right without losing overlap.
2. Split the fingerprints into blocks for multi-index hashing (Norouzi, Punjani and Fleet). Two
   fingerprints within the radius differ by at most ``radius // blocks`` bits in some block, so
   indexing the items' blocks with those bit flips finds every such pair.
3. Verify each candidate using the weighted Jaccard similarity over all shingles on both sides.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecastlake.operators.skew import lookup_join
from forecastlake.session import materialize

_BITS = 64
_WINDOW = ["document", "start", "size"]
_WORD = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class MatchConfig:
    """A match needs a Hamming distance within ``radius`` and a similarity of at least ``threshold``.

    About 90% of windows at the default threshold fall within the radius, as do nearly all at 0.7 or
    above. An exact copy has distance 0. Items longer than ``longest_window`` shingles are split
    into equal parts, and each part is matched as a separate item.
    """

    shingle_words: int = 3
    threshold: float = 0.6
    radius: int = 14
    blocks: int = 5
    longest_window: int = 128

    def __post_init__(self):
        if self.shingle_words < 1 or self.radius < 0 or not 2 <= self.blocks <= _BITS:
            raise ValueError(
                "need shingles from 1 word, a radius from 0, and 2 to 64 blocks"
            )


def _shingles(texts: DataFrame, keys: list[Column], width: int) -> DataFrame:
    """Explode each text into one row per shingle: ``keys``, ``pos`` and a 64-bit ``shingle`` hash."""
    words = F.regexp_extract_all(F.lower(F.col("text").cast("string")), F.lit(_WORD), 0)
    tokenized = texts.select(*keys, words.alias("words"))
    shingle_expr = (
        f"xxhash64({', '.join(f'words[i + {offset}]' for offset in range(width))})"
    )
    hashes_expr = f"transform(sequence(0, size(words) - {width}), i -> {shingle_expr})"
    explode_expr = (
        f"posexplode(if(size(words) >= {width}, {hashes_expr}, NULL)) AS (pos, shingle)"
    )
    return tokenized.selectExpr(*tokenized.columns[:-1], explode_expr)


def _simhash() -> Column:
    """Aggregate ``shingle`` and ``weight`` into a SimHash by weighted majority vote on each bit."""
    vote = (
        "if(sum(weight * (2 * getbit(shingle, {0}) - 1)) > 0, shiftleft(1L, {0}), 0L)"
    )
    return F.expr(" | ".join(vote.format(bit) for bit in range(_BITS))).alias(
        "fingerprint"
    )


def _block_keys(fingerprints: DataFrame, num_blocks: int, max_flips: int) -> DataFrame:
    """Explode fingerprints into (``block``, ``bits``) join keys with up to ``max_flips`` bit flips."""
    boundaries = [_BITS * index // num_blocks for index in range(num_blocks + 1)]
    block_exprs = []
    for index, (low, high) in enumerate(pairwise(boundaries)):
        positions = range(high - low)
        flips = (
            bits
            for count in range(max_flips + 1)
            for bits in combinations(positions, count)
        )
        masks = ", ".join(f"{sum(1 << bit for bit in bits)}L" for bits in flips)
        bits_expr = f"shiftrightunsigned(fingerprint, {low}) & {2 ** (high - low) - 1}L"
        block_exprs.append(
            f"struct({index} AS block, {bits_expr} AS own, array({masks}) AS masks)"
        )
    columns = fingerprints.columns
    blocks = fingerprints.selectExpr("*", f"inline(array({', '.join(block_exprs)}))")
    variants = blocks.selectExpr(*columns, "block", "own", "explode(masks) AS mask")
    return variants.selectExpr(*columns, "block", "own ^ mask AS bits")


def hamming_join(
    probes: DataFrame,
    indexed: DataFrame,
    radius: int,
    num_blocks: int,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join rows with equal ``on`` keys whose ``fingerprint`` differs by at most ``radius`` bits.

    Returns one row per distinct pair, with the other columns of both sides and the ``distance``.
    """
    index = _block_keys(indexed, num_blocks, radius // num_blocks).withColumnRenamed(
        "fingerprint", "known"
    )
    candidates = lookup_join(
        _block_keys(probes, num_blocks, 0), index, [*on, "block", "bits"]
    )
    matches = candidates.withColumn(
        "distance", F.expr("bit_count(fingerprint ^ known)")
    )
    matches = matches.filter(F.col("distance") <= radius)
    return matches.drop("block", "bits", "fingerprint", "known").distinct()


@dataclass(frozen=True)
class _Benchmark:
    """Benchmark ``shingles``: one row per ``item`` (or part) and shingle, with weight and count."""

    shingles: DataFrame
    longest: int
    foreign_weight: int

    @classmethod
    def prepare(cls, benchmark: DataFrame, config: MatchConfig) -> "_Benchmark":
        """Shingle and weight the items. Integer weights keep sums independent of row order."""
        items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
        keys = [F.xxhash64("item_id", "text").alias("item"), F.col("item_id")]
        item_window = Window.partitionBy("item")
        length = F.count("*").over(item_window)
        part = F.floor(F.col("pos") * F.ceil(length / config.longest_window) / length)
        shingles = _shingles(items, keys, config.shingle_words).withColumn("part", part)
        counts = shingles.groupBy(
            F.xxhash64("item", "part").alias("item"), "item_id", "shingle"
        )
        counts = counts.agg(F.count("*").alias("uses"))
        counts = materialize(counts.withColumn("size", F.sum("uses").over(item_window)))
        num_items, max_size = counts.select(
            F.count_distinct("item"), F.max("size")
        ).first()
        idf_weight = F.length(F.bin(F.expr(f"{num_items} div count(*)"))).alias(
            "weight"
        )
        weighted = counts.join(counts.groupBy("shingle").agg(idf_weight), "shingle")
        return cls(materialize(weighted), max_size or 1, num_items.bit_length())

    def vocabulary(self) -> DataFrame:
        """Return each shingle's weight and the distinct ``sizes`` of the items containing it."""
        return self.shingles.groupBy("shingle", "weight").agg(
            F.collect_set("size").alias("sizes")
        )

    def items(self) -> DataFrame:
        """Return each item's size, total weight and fingerprint."""
        weighted = self.shingles.withColumn("weight", F.expr("weight * uses"))
        by_item = weighted.groupBy("item", "item_id", "size")
        return by_item.agg(F.sum("weight").alias("item_weight"), _simhash())


def _document() -> Column:
    """Build a null-safe struct join key that distinguishes documents with duplicate ids."""
    text_hash = F.xxhash64(F.col("text").cast("string")).alias("text_hash")
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash).alias(
        "document"
    )


def _build_windows(
    docs: DataFrame, benchmark: _Benchmark, config: MatchConfig
) -> DataFrame:
    """Build windows with their ``hits``, dropping those with too little benchmark overlap."""
    shingles = _shingles(docs, [_document()], config.shingle_words)
    hits = lookup_join(shingles, benchmark.vocabulary(), ["shingle"])
    doc_window = Window.partitionBy("document").orderBy("pos")
    hits = hits.withColumn("previous", F.lag("pos").over(doc_window)).filter(
        "NOT previous <=> pos"
    )
    lookahead = F.collect_list(F.struct("pos", "shingle", "weight"))
    hits = hits.withColumn(
        "ahead", lookahead.over(doc_window.rangeBetween(0, benchmark.longest - 1))
    )

    # Non-benchmark shingles have the maximum weight, so a window's hit ratio caps its similarity.
    min_hits = F.floor(F.col("size") * config.threshold)
    windows = hits.selectExpr(
        "document", "pos AS start", "ahead", "explode(sizes) AS size"
    )
    windows = windows.filter(F.size("ahead") >= min_hits).selectExpr(
        "document",
        "start",
        "size",
        "filter(ahead, hit -> hit.pos < start + size) AS hits",
    )
    return windows.filter(F.size("hits") >= min_hits)


def _find_candidates(
    windows: DataFrame, benchmark: _Benchmark, config: MatchConfig
) -> DataFrame:
    """Pair windows with same-size items whose fingerprints are within the Hamming radius."""
    weight = F.sum("weight") + (F.col("size") - F.count("*")) * benchmark.foreign_weight
    probes = windows.select(*_WINDOW, F.inline("hits")).groupBy(*_WINDOW)
    probes = probes.agg(weight.alias("window_weight"), _simhash())
    return hamming_join(
        probes, benchmark.items(), config.radius, config.blocks, on=["size"]
    )


def _with_similarity(
    candidates: DataFrame, windows: DataFrame, benchmark: _Benchmark
) -> DataFrame:
    """Add the weighted Jaccard similarity of each window-item pair, counting repeated shingles."""
    hits = candidates.join(windows.select(*_WINDOW, "hits.shingle"), _WINDOW)
    hits = hits.withColumn("shingle", F.explode("shingle"))
    hits = hits.groupBy(*hits.columns).agg(F.count("*").alias("found"))
    item_shingles = benchmark.shingles.select("item", "shingle", "uses", "weight")
    common_shingles = lookup_join(hits, item_shingles, ["item", "shingle"])
    shared_weight = F.sum(F.col("weight") * F.least("found", "uses"))
    similarity = shared_weight / (
        F.col("window_weight") + F.col("item_weight") - shared_weight
    )
    return common_shingles.groupBy(*candidates.columns).agg(
        similarity.alias("similarity")
    )


def _find_matches(docs: DataFrame, items: DataFrame, config: MatchConfig) -> DataFrame:
    benchmark = _Benchmark.prepare(items, config)
    windows = materialize(_build_windows(docs, benchmark, config))
    scored = _with_similarity(
        _find_candidates(windows, benchmark, config), windows, benchmark
    )
    confirmed = scored.filter(F.col("similarity") >= config.threshold)

    end = F.col("start") + F.col("size") + config.shingle_words - 1
    match = F.struct(
        "item_id", F.col("start").cast("long"), end, "similarity", "distance"
    )
    match = match.cast(
        "STRUCT<item_id: BIGINT, start: BIGINT, end: BIGINT, similarity: DOUBLE, distance: INT>"
    )
    best_match = F.min_by(match, F.struct(-F.col("similarity"), "start")).alias("match")
    by_document = (
        confirmed.groupBy("document", "item_id").agg(best_match).groupBy("document")
    )
    return by_document.agg(F.sort_array(F.collect_list("match")).alias("matches"))


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Search each document in full for the ``text`` of every ``item_id`` in ``benchmark``.

    Returns one row per input row: ``doc_id``, ``contaminated``, the highest ``similarity`` (0 if
    unmatched) and ``matches``. ``matches`` holds the most similar window for each matched item as
    ``start`` and ``end`` word offsets, with ties going to the earliest window. Window positions
    past the end of a text count as non-benchmark shingles.

    Null texts, texts or items shorter than one shingle, and an empty benchmark produce no matches.
    Items are deduplicated, while duplicate documents each get a result. Ids on either side may be
    null. Other columns are ignored. Tables derived from the benchmark are broadcast only if their
    measured size is small; otherwise a salted join is used.
    """
    keyed_docs = docs.select("doc_id", _document())
    return lookup_join(
        keyed_docs, _find_matches(docs, benchmark, config), ["document"], "left"
    ).selectExpr(
        "doc_id",
        "matches IS NOT NULL AS contaminated",
        "nvl(array_max(matches.similarity), 0D) AS similarity",
        "nvl(matches, array()) AS matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that `find_benchmark_items` does not flag, with all columns unchanged."""
    contaminated = _find_matches(docs, benchmark, config).selectExpr(
        "document", "true AS found"
    )
    keyed_docs = docs.select(_document(), F.struct("*").alias("row"))
    return (
        lookup_join(keyed_docs, contaminated, ["document"], "left")
        .filter("found IS NULL")
        .select("row.*")
    )
