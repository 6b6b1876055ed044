"""Mixes sources to target weights, interleaving them so the weights hold throughout the output.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into blocks with a fixed word count. The mix is a sequence of slots. Each slot is assigned to
the source whose cumulative weight interval contains the slot's van der Corput point, and a source's
k-th slot gets its k-th block. The points cover every interval evenly, so a run that stops early has
still seen the sources in the right proportions, to within a few blocks.

No task processes all documents of a source or all sources, so each web host can be its own source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.llm import frames, text
from rainledger.operators.lookups import lookup_join
from rainledger.sources.storage import materialise

# Each source's documents and slots are ranked in up to 2**BUCKET_BITS separate buckets.
BUCKET_BITS = 12
ROW_KEY_COLUMNS = ["doc", "copy"]


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix. Contains no document text.

    ``sizes`` has one row per input row, and ``sources`` has each source's ``source_size`` and
    ``target``. ``pieces`` maps each ``slot`` to document spans: ``n_words`` words starting at
    ``first_word``, placed at ``position`` in the block, for the given ``epoch`` of the source.
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return the number of words ``taken`` from each input row.

        The result also includes ``doc_id``, ``size``, ``source_size``, ``target`` and ``source``.
        """
        taken_df = self.pieces.groupBy(*ROW_KEY_COLUMNS).agg(
            F.sum("n_words").alias("taken")
        )
        usage_df = _join_sources(
            self.sizes.join(taken_df, ROW_KEY_COLUMNS, "left"), self.sources
        )
        taken_or_zero = F.coalesce("taken", F.lit(0)).alias("taken")
        return usage_df.select(
            "doc.doc_id", "size", "source_size", "target", taken_or_zero, "source"
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the sampled documents, with one row for each epoch that uses them.

        A text that overruns the target is truncated after its last sampled word. Adds or replaces
        four columns: ``epoch``, the number of words ``taken``, and the document's starting ``slot``
        and ``position``, which define the training order. Rows with the same id, source and text
        are treated as interchangeable.
        """
        samples_df = self.pieces.groupBy(*ROW_KEY_COLUMNS, "epoch", "size").agg(
            F.sum("n_words").alias("taken"),
            F.min("slot").alias("slot"),
            F.min_by("position", "slot").alias("position"),
        )
        # Cast to the stored key's exact type so the join reuses the deduplication shuffle.
        join_key = _row_key(documents).cast(self.sizes.schema["doc"].dataType)
        keyed_df = documents.select(join_key.alias("doc"), F.struct("*").alias("row"))
        joined_df = keyed_df.dropDuplicates(["doc"]).join(samples_df, "doc")
        full_text = F.col("row.text")
        truncated = F.when(
            F.col("taken") < F.col("size"),
            _truncate_to_words(full_text, F.col("taken")),
        )
        row = F.col("row").withField("text", F.coalesce(truncated, full_text))
        for name in ("epoch", "taken", "slot", "position"):
            row = row.withField(name, F.col(name))
        return joined_df.select(row.alias("row")).select("row.*")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``documents`` (``doc_id``, ``source``, ``text``) by ``source`` and ``weight``.

    Allocates ``budget`` times the total word count across sources by weight. Each target is capped
    at ``max_repeats`` times the source's size, and the excess is redistributed by weight. Each
    source contributes its target in whole words; only its last block may be partial. The plan is
    deterministic for a given ``seed``.

    Null is a valid source. Sources without a positive weight contribute nothing, and multiple
    weights for a source are summed. Rows without words are never sampled. Duplicate rows count as
    separate documents, and ties in the random order are broken by id.
    """
    if budget < 0 or max_repeats < 0 or block_words < 1:
        raise ValueError(
            "budget and max_repeats must not be negative, nor block_words below 1"
        )
    sizes_df = materialise(_document_sizes(documents))
    targets_df = _allocate_targets(
        materialise(_join_source_weights(sizes_df, weights)), budget, max_repeats
    )
    sources_df = materialise(_assign_lanes(targets_df, block_words))
    blocks_df = _split_into_blocks(
        _join_sources(sizes_df, sources_df), block_words, seed
    )
    pieces_df = blocks_df.join(schedule_blocks(sources_df), ["lane", "block"])
    return MixPlan(sizes_df, sources_df, pieces_df.drop("lane", "block"))


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to sources in code point order, nulls last."""
    ranked_df = _with_source_offsets(documents.select("source").distinct(), F.lit(1))
    pattern_idx = (F.col("offset") % len(pattern)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in pattern]), pattern_idx)
    return ranked_df.select("source", weight.alias("weight"))


def schedule_blocks(sources_df: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each ``lane``, given its ``start`` and ``blocks``.

    With ``2**m`` slots, the van der Corput points are exactly the multiples of ``2**-m``. Weights
    are measured in that unit, one per block, so each source gets exactly one slot per block. Slots
    whose point falls beyond the last source's interval are unused.
    """
    n_blocks, n_sources = sources_df.agg(F.sum("blocks"), F.count("*")).first()
    slot_bits = max(1, ((n_blocks or 0) - 1).bit_length())
    bucket_bits = max(0, slot_bits - BUCKET_BITS)
    # With more cells than sources, each point is compared with fewer than two sources on average.
    cell_bits = max(0, min(bucket_bits, slot_bits - n_sources.bit_length()))
    digits = (F.shiftright("slot", bit).bitwiseAND(1) for bit in range(slot_bits))
    point = reduce(lambda acc, digit: F.shiftleft(acc, 1) + digit, digits)
    slots_df = (
        sources_df.sparkSession.range(1 << slot_bits)
        .toDF("slot")
        .withColumn("point", point)
    )

    # Bin the unit interval into cells to turn the point-to-source range join into an equi-join.
    last_point = F.col("start") + F.col("blocks") - 1
    cells = F.sequence(
        F.shiftright("start", cell_bits), F.shiftright(last_point, cell_bits)
    )
    intervals_df = sources_df.filter(F.col("blocks") > 0).withColumn(
        "cell", F.explode(cells)
    )
    assigned_df = (
        slots_df.withColumn("cell", F.shiftright("point", cell_bits))
        .join(intervals_df, "cell")
        .filter(F.col("point").between(F.col("start"), last_point))
        .select("lane", "slot", F.shiftright("slot", bucket_bits).alias("bucket"))
    )
    ranked_df = frames.with_offsets(assigned_df, "lane", "bucket", ["slot"], F.lit(1))
    return ranked_df.select("lane", F.col("offset").alias("block"), "slot")


def _row_key(documents: DataFrame) -> Column:
    return frames.document_key(documents).withField("source", documents["source"])


def _join_sources(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    # Wrap the join key in a struct to make the join null-safe.
    keyed_df = df.withColumn("key", F.struct(F.col("doc.source").alias("source")))
    return lookup_join(
        keyed_df, sources_df.withColumn("key", F.struct("source")), "key"
    ).drop("key")


def _with_source_offsets(sources_df: DataFrame, amount: Column) -> DataFrame:
    return frames.with_running_total(
        sources_df, F.col("source").asc_nulls_last(), amount
    )


def _document_sizes(documents: DataFrame) -> DataFrame:
    size = F.regexp_count(text.null_to_empty("text"), F.lit(text.TOKEN_PATTERN)).cast(
        "long"
    )
    counts_df = documents.groupBy(
        _row_key(documents).alias("doc"), size.alias("size")
    ).count()
    return counts_df.select(
        "doc", F.explode(F.sequence(F.lit(1), "count")).alias("copy"), "size"
    )


def _join_source_weights(sizes_df: DataFrame, weights: DataFrame) -> DataFrame:
    totals_df = sizes_df.groupBy("doc.source").agg(F.sum("size").alias("source_size"))
    weight_sums_df = weights.groupBy(F.col("source").alias("named")).agg(
        F.sum("weight").alias("given")
    )
    weight = F.greatest(F.col("given").cast("double"), F.lit(0.0)).alias("weight")
    joined_df = totals_df.join(
        weight_sums_df, F.col("source").eqNullSafe(F.col("named")), "left"
    )
    return joined_df.select("source", "source_size", weight)


def _allocate_targets(
    sources_df: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Allocate the word budget by weighted water-filling, capping each source at its ``limit``.

    The level is the number of words per unit of weight. Each iteration caps the sources that reach
    their limit and redistributes the remaining budget among the others. The level never decreases,
    and converges once no further source is capped.
    """
    usable_size = F.when(F.col("weight") > 0, F.col("source_size")).otherwise(0)
    limit = usable_size * float(max_repeats)

    def compute_next_level(level: float) -> float:
        is_capped = limit <= F.col("weight") * level
        capped_words = F.sum(F.when(is_capped, usable_size).otherwise(0)) * float(
            max_repeats
        )
        # Sum as decimals because, unlike doubles, the result does not depend on row order.
        remaining_weight = F.sum(
            F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))
        )
        remaining_words = F.sum("source_size") * float(budget) - capped_words
        return (
            sources_df.agg(
                F.try_divide(remaining_words, remaining_weight.cast("double"))
            ).first()[0]
            or 0.0
        )

    level = 0.0
    while (next_level := compute_next_level(level)) > level:
        level = next_level
    return sources_df.withColumns(
        {"limit": limit, "target": F.least(limit, F.col("weight") * level)}
    )


def _assign_lanes(targets_df: DataFrame, block_words: int) -> DataFrame:
    """Assign each source a word ``quota`` and a block range, whose start is its ``lane`` id."""
    quota = F.least(F.round("target").cast("long"), F.floor("limit"))
    n_blocks = _count_full_blocks(quota + (block_words - 1), block_words)
    quotas_df = targets_df.withColumns({"quota": quota, "blocks": n_blocks})
    offsets_df = _with_source_offsets(quotas_df, F.col("blocks")).withColumnRenamed(
        "offset", "start"
    )
    return offsets_df.withColumn("lane", F.when(F.col("blocks") > 0, F.col("start")))


def _split_into_blocks(df: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Reshuffle each source's documents every epoch and split their words into numbered blocks."""
    n_epochs = F.ceil(F.col("quota") / F.col("source_size"))
    sort_key = F.xxhash64(F.lit(seed), "epoch", *ROW_KEY_COLUMNS)
    # Bucket by epoch, then by the high bits of the random sort key.
    bucket = F.shiftleft("epoch", BUCKET_BITS) + F.shiftright(
        sort_key, 64 - BUCKET_BITS
    )
    bucketed_df = (
        df.filter((F.col("size") > 0) & (F.col("quota") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1)))
        .select(
            *ROW_KEY_COLUMNS,
            "size",
            "lane",
            "quota",
            "epoch",
            sort_key.alias("draw"),
            bucket.alias("bucket"),
        )
    )
    offsets_df = frames.with_offsets(
        bucketed_df, "lane", "bucket", ["draw", *ROW_KEY_COLUMNS], F.col("size")
    )

    start = F.col("offset")
    end = F.least(start + F.col("size"), F.col("quota"))
    block_ids = F.sequence(
        _count_full_blocks(start, block_words), _count_full_blocks(end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest(start, block_start)
    return (
        offsets_df.filter(start < F.col("quota"))
        .withColumn("block", F.explode(block_ids))
        .select(
            *ROW_KEY_COLUMNS,
            "size",
            "lane",
            "epoch",
            "block",
            (span_start - block_start).alias("position"),
            (span_start - start).alias("first_word"),
            (F.least(end, block_start + block_words) - span_start).alias("n_words"),
        )
    )


def _count_full_blocks(n_words: Column, block_words: int) -> Column:
    return F.call_function("div", n_words, F.lit(block_words))


def _truncate_to_words(full_text: Column, n_words: Column) -> Column:
    """Truncate the text to its first ``n_words`` words, preserving the original whitespace."""
    spaced_words = text.extract_matches(
        full_text, rf"\G[\x20\x09-\x0D]*{text.TOKEN_PATTERN}"
    )
    return F.concat_ws("", F.slice(spaced_words, 1, n_words.cast("int")))
