"""Detects benchmark passages in training documents using a prefix-filtered set join.

Benchmark items are split into sliding windows, each represented as a set of positional shingles.
A document contains a window only if it has all of its shingles, so the prefix filter needs just one
shingle, and the rarest in the corpus is the cheapest join key. Candidates then pass a positional
filter (the rest of the window must fit on both sides) and are verified by exact match.

The corpus is scanned once. A bounded-size Bloom filter drops nearly all non-benchmark shingles
during the scan; the exact join removes the false positives.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.llm import frames, text
from rainledger.operators.lookups import lookup_join
from rainledger.sources.storage import materialise

# A run of ASCII digits, lower-case ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
SHINGLE_WORDS = 5
MIN_SHARE = 0.05
# Number of 64-bit Bloom filter rows. Gives about 1% false positives at 10M benchmark shingles.
FILTER_ROWS = 1 << 21


class _SearchResult(NamedTuple):
    """Word counts per input row, window occurrences, and the item-to-window mapping."""

    sizes: DataFrame
    occurrences: DataFrame
    item_windows: DataFrame


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Measure benchmark contamination in each document.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated``.
    A window is ``window_words`` consecutive words of an item (``item_id``, ``text``), or the whole
    item if it is shorter. ``spans`` are the zero-based, end-exclusive word ranges covered by any
    matching window, and ``n_hit`` is their total length. A document is contaminated if it has hits
    and they make up at least ``min_share`` of its words.

    Null and empty texts have no words and match nothing. An item with a null id produces hits but
    is omitted from ``item_ids``. Duplicate items count once. Duplicate document rows each produce
    an identical output row.
    """
    search = _search(documents, benchmark, window_words)
    scored = _score_contamination(search, min_share).join(
        _collect_matched_items(search), "doc", "left"
    )
    item_ids = F.coalesce("item_ids", F.array()).alias("item_ids")
    return scored.select(
        "doc.doc_id", "n_words", "n_hit", "spans", item_ids, "contaminated"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, leaving the rest unchanged."""
    scored = _score_contamination(
        _search(documents, benchmark, window_words), min_share
    )
    return frames.anti_join_keys(documents, scored.filter("contaminated"))


def _search(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> _SearchResult:
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    item_windows = materialise(_item_windows(benchmark, window_words))
    window_shingles = materialise(_window_shingles(item_windows))
    scanned = materialise(_scan_candidate_shingles(documents, window_shingles))
    candidates = scanned.filter(F.col("shingle").isNotNull()).select(
        "doc", "width", "place", "shingle"
    )

    radius = window_words - min(SHINGLE_WORDS, window_words)
    prefixes = materialise(_select_rarest_shingles(window_shingles, candidates))
    occurrences = materialise(
        _find_occurrences(_with_adjacent_shingles(candidates, radius), prefixes)
    )
    word_counts = scanned.filter(F.col("n_words").isNotNull()).select("doc", "n_words")
    return _SearchResult(word_counts, occurrences, item_windows)


def _score_contamination(search: _SearchResult, min_share: float) -> DataFrame:
    threshold = Fraction(str(min_share))
    n_hit = F.coalesce("n_hit", F.lit(0))
    meets_threshold = (
        n_hit * threshold.denominator >= F.col("n_words") * threshold.numerator
    )
    return search.sizes.join(
        _merge_hit_spans(search.occurrences), "doc", "left"
    ).select(
        "doc",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        ((n_hit > 0) & meets_threshold).alias("contaminated"),
    )


def _collect_matched_items(search: _SearchResult) -> DataFrame:
    """Collect the sorted ``item_ids`` of the windows matched in each ``doc``.

    An instruction prefix shared by thousands of items yields many windows with the same item set.
    Keeping one window per document and item set avoids join fan-out: a document joins to those
    items once, however often it contains the instruction.
    """
    windows_with_id = search.item_windows.filter(F.col("item_id").isNotNull())
    item_set_hashes = windows_with_id.groupBy("window").agg(
        F.bit_xor(F.xxhash64("item_id")).alias("owners")
    )
    hits = lookup_join(
        search.occurrences.select("doc", "window"),
        materialise(item_set_hashes),
        "window",
    )
    deduplicated = hits.groupBy("doc", "owners").agg(F.min("window").alias("window"))
    matched_items = lookup_join(
        materialise(deduplicated.drop("owners")), windows_with_id, "window"
    )
    return matched_items.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )


def _tokenize() -> Column:
    return text.extract_matches(
        text.ascii_lower(text.null_to_empty("text")), WORD_PATTERN
    ).alias("words")


def _shingles(words: Column, width: int) -> Column:
    """Build space-joined shingles of ``width`` words, or a single shingle for shorter input."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, width))
    )


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _tokenize()).filter(F.size("words") > 0)
    windows = F.explode(_shingles(F.col("words"), window_words))
    return items.select("item_id", windows.alias("window")).distinct()


def _window_shingles(item_windows: DataFrame) -> DataFrame:
    """Explode distinct windows into one row per ``shingle``, with its ``offset`` and ``width``."""
    windows = (
        item_windows.select("window")
        .distinct()
        .withColumn("words", F.split("window", " "))
    )
    return windows.select(
        "window",
        F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("width"),
        F.posexplode(_shingles(F.col("words"), SHINGLE_WORDS)).alias(
            "offset", "shingle"
        ),
    )


def _scan_candidate_shingles(
    documents: DataFrame, window_shingles: DataFrame
) -> DataFrame:
    """Return document shingles that pass the Bloom filter, plus ``n_words`` once per input row.

    Shingles have ``SHINGLE_WORDS`` words. Smaller widths are probed only if an item is that short.
    """
    widths = sorted(
        row.width for row in window_shingles.select("width").distinct().collect()
    )
    widths = widths or [SHINGLE_WORDS]
    benchmark_hashes = window_shingles.select(
        F.xxhash64(F.split("shingle", " ")).alias("hash")
    )
    bloom = benchmark_hashes.groupBy(_bloom_filter_row().alias("row")).agg(
        F.bit_or(_bloom_filter_bits()).alias("bits")
    )

    tokenized = documents.select(
        frames.document_key(documents).alias("doc"), _tokenize()
    )
    positions = F.sequence(
        F.lit(0), F.greatest(F.size("words") - F.col("width"), F.lit(0))
    )
    shingle_words = F.slice("words", F.col("place") + 1, F.col("width"))
    is_first = (F.col("place") == 0) & (F.col("width") == widths[0])
    probes = (
        tokenized.withColumn("width", F.explode(F.lit(widths)))
        .withColumn("place", F.explode(positions))
        .select(
            "doc",
            "width",
            "place",
            F.when(is_first, F.size("words").cast("long")).alias("n_words"),
            (F.size("words") >= F.col("width")).alias("is_whole"),
            F.xxhash64(shingle_words).alias("hash"),
            F.concat_ws(" ", shingle_words).alias("shingle"),
        )
    )
    is_candidate = (
        F.col("bits").bitwiseOR(_bloom_filter_bits()) == F.col("bits")
    ) & F.col("is_whole")
    probed = probes.join(
        F.broadcast(bloom), _bloom_filter_row() == F.col("row"), "left"
    )
    return probed.filter(is_candidate | F.col("n_words").isNotNull()).select(
        "doc",
        "width",
        "place",
        "n_words",
        F.when(is_candidate, F.col("shingle")).alias("shingle"),
    )


def _bloom_filter_row() -> Column:
    return F.col("hash").bitwiseAND(FILTER_ROWS - 1)


def _bloom_filter_bits() -> Column:
    """Build a shingle's Bloom filter mask: three bits selected by the high bits of its ``hash``."""
    positions = (
        F.shiftright("hash", shift).bitwiseAND(63).cast("int") for shift in (46, 52, 58)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _select_rarest_shingles(
    window_shingles: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Select each window's rarest shingle, dropping windows with a shingle no document contains."""
    counts = materialise(candidates.groupBy("shingle").count())
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset"
    )
    with_counts = lookup_join(window_shingles, counts, "shingle", "left")
    rarest = with_counts.groupBy("window").agg(F.min(sort_key).alias("it"))
    return rarest.filter(F.col("it.count") > 0).select(
        "window", "it.shingle", "it.offset"
    )


def _with_adjacent_shingles(candidates: DataFrame, radius: int) -> DataFrame:
    """Add ``around``, the contiguous candidate shingles within ``radius`` positions of each row.

    ``before`` is the number of those shingles that precede the current one.
    """
    doc_window = Window.partitionBy("doc", "width").orderBy("place")
    deduplicated = candidates.repartition("doc").distinct()
    runs = deduplicated.withColumn(
        "run", F.col("place") - F.row_number().over(doc_window)
    )
    run_window = Window.partitionBy("doc", "width", "run").orderBy("place")
    return runs.select(
        "doc",
        "place",
        "shingle",
        F.collect_list("shingle")
        .over(run_window.rowsBetween(-radius, radius))
        .alias("around"),
        F.least(F.row_number().over(run_window) - 1, F.lit(radius)).alias("before"),
    )


def _find_occurrences(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Find every occurrence of a ``window`` in a ``doc``, as the word range ``[start, end)``."""
    words = F.split("window", " ")
    expected_shingles = _shingles(words, SHINGLE_WORDS)
    shingle_sets = prefixes.withColumns(
        {"length": F.size(words), "wanted": expected_shingles}
    )
    slice_start = F.col("before") - F.col("offset")
    is_long_enough = F.size("around") >= F.size("wanted")
    is_in_bounds = (slice_start >= 0) & (
        slice_start + F.size("wanted") <= F.size("around")
    )
    is_exact_match = F.slice("around", slice_start + 1, F.size("wanted")) == F.col(
        "wanted"
    )
    start = F.col("place") - F.col("offset")
    return (
        lookup_join(candidates, shingle_sets, "shingle")
        .filter(F.when(is_long_enough & is_in_bounds, is_exact_match))
        .select(
            "doc",
            "window",
            start.alias("start"),
            (start + F.col("length")).alias("end"),
        )
    )


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent occurrences into spans."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = occurrences.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    with_span_ids = flagged.withColumn("span", F.count_if("opens").over(doc_window))
    spans = with_span_ids.groupBy("doc", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("doc").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
