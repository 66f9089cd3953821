"""Mix the sources of a corpus to target weights, using only DataFrame operations.

Each source's documents are concatenated and split into blocks with a fixed number of words. The
output is a sequence of shards with one slot per block. Each slot samples a source, so per-shard
source counts are multinomial. A source's n-th slot gets the n-th block of a pseudorandom permutation,
so blocks are sampled without replacement within an epoch. Blocks and slots are joined on that index.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridweather.llm.frames import (
    broadcast_if_small,
    ceil_div,
    div,
    let,
    prepare_lookup_table,
    require,
    materialise,
    exclusive_prefix_sum,
    merge_result_columns,
)
from gridweather.llm.words import split_words_with_whitespace, split_words

_PERMUTATION_ROUNDS = 32


@dataclass(frozen=True)
class MixConfig:
    """Source weights and output layout for a mix.

    ``weights`` is either a mapping from source to weight, where missing sources get 0, or a list that
    is cycled over the sources in code point order, nulls last. The word budget is ``total`` times the
    corpus word count and is split between sources by weight. Each source is capped at ``max_repeats``
    times its own word count; any excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_repeats: int = 1
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        require(
            min(weights, default=-1) >= 0,
            "a recipe needs weights, none of them negative",
        )
        require(self.total >= 0, "the total cannot be negative")
        sizes = (self.max_repeats, self.block_words, self.shard_blocks)
        require(
            min(sizes) >= 1, "repeats, block size and shard size must be at least 1"
        )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. Holds metadata only, no text.

    ``pieces`` has one row per contiguous span of a document's words in an output block. ``shard``,
    ``slot`` and ``offset`` give its output location; ``doc_id``, ``start`` and ``length`` identify the
    words; and ``epoch`` is the number of times they were previously sampled.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's size, its source's size and target, and its sampled word count."""
        join_keys = ["source_number", "position", "size"]
        sampled_counts = self.pieces.groupBy(join_keys).agg(
            F.sum("length").alias("taken")
        )
        return (
            self.documents.join(sampled_counts, join_keys, "left")
            .join(prepare_lookup_table(self.sources), "source_number")
            .fillna({"taken": 0})
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the mix as (shard, slot, texts), where ``texts`` lists the block's pieces in order."""
        spans = F.collect_list(F.struct("shard", "slot", "offset", "start", "length"))
        spans_by_doc = self.pieces.groupBy("key").agg(spans.alias("spans"))

        def extract_pieces(words: Column) -> Column:
            return F.transform(
                "spans",
                lambda span: span.withField("text", _extract_span_text(words, span)),
            )

        texts = self._keyed(docs).join(spans_by_doc, "key")
        pieces = texts.select(
            F.inline(
                let(split_words_with_whitespace(F.col("document.text")), extract_pieces)
            )
        )
        sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "text")))
        return pieces.groupBy("shard", "slot").agg(sorted_pieces["text"].alias("texts"))

    def taken_documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs``, each once per epoch that samples any of its words.

        The text of a partially sampled document contains only the sampled words.
        """
        spans = F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans")
        is_complete = (F.sum("length") == F.col("size")).alias("whole")
        samples = self.pieces.groupBy("key", "position", "size", "epoch").agg(
            spans, is_complete
        )

        def extract_text(words: Column) -> Column:
            return F.array_join(
                F.transform("spans", lambda span: _extract_span_text(words, span)), ""
            )

        text = F.col("document.text")
        sampled_text = F.when(F.col("whole"), text).otherwise(
            let(split_words_with_whitespace(text), extract_text)
        )
        joined = self._keyed(docs).join(samples, "key")
        return joined.select(
            merge_result_columns(docs, "document", {"text": sampled_text})
        )

    def _keyed(self, docs: DataFrame) -> DataFrame:
        """Deduplicate documents by join key, cast to its stored type so joins avoid a second shuffle."""
        key = _document_join_key().cast(self.pieces.schema["key"].dataType).alias("key")
        return (
            docs.select(key, F.struct("*").alias("document"))
            .dropDuplicates(["key"])
            .hint("merge")
        )


def mix_sources(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix of (doc_id, text, source) rows that meets each source's target to the nearest word.

    Every row counts as a document, including duplicates and rows with a null id. Null is treated as a
    regular source. Null or blank texts have size 0 and are never sampled. Other columns are ignored.
    The plan depends only on the rows and the config, not on row order or partitioning.
    """
    word_count = F.size(split_words(F.col("text"))).cast("long")
    doc_sizes = materialise(
        docs.select(
            "doc_id",
            "source",
            _document_join_key().alias("key"),
            word_count.alias("size"),
        )
    )
    sources = materialise(
        _with_quota_and_draws(
            _compute_source_targets(doc_sizes, config), config.block_words
        )
    )
    documents = materialise(_assign_document_positions(doc_sizes, sources, config.seed))
    slots = _assign_blocks_to_slots(_sample_slots(sources, config), sources, config)
    return MixPlan(
        sources, documents, _split_into_pieces(documents, slots, config.block_words)
    )


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of 0 .. count - 1 determined by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012). Each round pairs up the indices
    and swaps some pairs, so the mapping is a bijection for any count and needs no lookup table or sort.
    """

    def swap_or_not(value: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), count) - value, count)
        should_swap = F.xxhash64(key, round_number, F.greatest(value, partner)) < 0
        return F.when(should_swap, partner).otherwise(value)

    rounds = F.sequence(F.lit(1), F.lit(_PERMUTATION_ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)


def _document_join_key() -> Column:
    """Build the key that joins a planned document to its input row. The struct makes it null-safe."""
    return F.struct("doc_id", "source", F.xxhash64("text").alias("version"))


def _extract_span_text(words: Column, span: Column) -> Column:
    start = span["start"].cast("int") + 1
    length = span["length"].cast("int")
    return F.array_join(F.slice(words, start, length), "")


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("source_number") % len(weights)
        ]
    source = F.col("source")
    cases = [
        F.when(source.eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its ``target``: its weight times a common scale, up to its cap.

    Uses water-filling. Each estimate of the scale assumes that the first sources to saturate are capped
    and the others share the remaining budget. Every estimate except the correct one is too low, so the
    scale is their maximum.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * config.max_repeats
    cap_order = [F.try_divide(cap, weight).asc_nulls_last(), "source_number"]
    all_rows = Window.partitionBy()
    remaining_rows = Window.orderBy(*cap_order).rowsBetween(
        0, Window.unboundedFollowing
    )
    budget_left = F.sum("source_size").over(all_rows) * float(
        config.total
    ) - exclusive_prefix_sum(cap, [], cap_order)
    scale = F.coalesce(F.max("guess").over(all_rows), F.lit(0.0))
    return (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "source_number",
            F.row_number().over(all_rows.orderBy(F.asc_nulls_last("source"))) - 1,
        )
        .withColumn("weight", _source_weight(config.weights))
        .withColumn(
            "guess", F.try_divide(budget_left, F.sum(weight).over(remaining_rows))
        )
        .withColumn("target", F.least(scale * weight, cap.cast("double")))
        .drop("guess")
    )


def _with_quota_and_draws(targets: DataFrame, block_words: int) -> DataFrame:
    """Add ``quota``, the target rounded to whole words, and ``draws``, the number of blocks it needs."""
    quota = F.round("target").cast("long")
    size = F.greatest("source_size", F.lit(1))
    draws = div(quota, size) * ceil_div(size, block_words) + ceil_div(
        quota % size, block_words
    )
    return targets.withColumns({"quota": quota, "draws": draws})


def _with_source_prefix_sum(
    df: DataFrame, bucket_col: str, order_by: list, value: Column, output_col: str
) -> DataFrame:
    """Add a per-source exclusive prefix sum of ``value``, bucketed to avoid one task per source."""
    keys = ["source_number", bucket_col]
    sums = df.groupBy(keys).agg(F.sum(value).alias("sum"))
    bucket_offsets = sums.select(
        *keys,
        exclusive_prefix_sum(F.col("sum"), keys[:1], [bucket_col]).alias("carried")
    )
    return (
        df.withColumn("inside", exclusive_prefix_sum(value, keys, order_by))
        .join(bucket_offsets, keys)
        .select(*df.columns, (F.col("carried") + F.col("inside")).alias(output_col))
    )


def _assign_document_positions(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Order each source's documents pseudorandomly and add their starting word offset as ``position``."""
    source_lookup = prepare_lookup_table(
        sources.select(F.col("source").alias("name"), "source_number")
    )
    sort_hash = F.xxhash64(F.lit(seed), "key")
    bucketed = doc_sizes.join(
        source_lookup, F.col("source").eqNullSafe(F.col("name"))
    ).select(
        "doc_id",
        "key",
        "size",
        "source_number",
        F.pmod(sort_hash, math.isqrt(doc_sizes.count()) + 1).alias("part"),
    )
    return _with_source_prefix_sum(
        bucketed, "part", [sort_hash, "key"], F.col("size"), "position"
    ).drop("part")


def _assign_tickets_to_sources(
    tickets: DataFrame, shares: DataFrame, num_tickets: int, num_sources: int
) -> DataFrame:
    """Add the source whose range contains each ``ticket``, and the ticket's ``rank`` within that range.

    Sources cover consecutive ranges of 0 .. num_tickets - 1. Binning turns the range join into an equi-join.
    """
    bin_width = num_tickets // max(num_sources, 1) + 1
    first = F.col("first")
    last = F.col("first") + F.col("share") - 1
    bins = (
        shares.filter("share > 0")
        .withColumn(
            "first", exclusive_prefix_sum(F.col("share"), [], ["source_number"])
        )
        .withColumn(
            "cell", F.explode(F.sequence(div(first, bin_width), div(last, bin_width)))
        )
    )
    return (
        tickets.withColumn("cell", div(F.col("ticket"), bin_width))
        .join(broadcast_if_small(bins, 2 * num_sources * len(bins.columns)), "cell")
        .filter(F.col("ticket").between(first, last))
        .withColumn("rank", F.col("ticket") - first)
    )


def _sample_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return (shard, slot, source_number, draw), where ``draw`` numbers each source's slots from 0.

    Random sampling gives some sources a few too many slots, which would exceed their caps. Their
    trailing surplus slots are reassigned to undersampled sources.
    """
    num_sources, num_slots = sources.agg(
        F.count("*"), F.coalesce(F.sum("draws"), F.lit(0))
    ).first()
    tickets = sources.sparkSession.range(num_slots).select(
        div(F.col("id"), config.shard_blocks).alias("shard"),
        (F.col("id") % config.shard_blocks).alias("slot"),
        F.pmod(F.xxhash64(F.lit(config.seed), "id"), max(num_slots, 1)).alias("ticket"),
    )
    shares = sources.select("source_number", F.col("draws").alias("share"))
    assigned = _assign_tickets_to_sources(
        tickets, shares, num_slots, num_sources
    ).select("shard", "slot", "source_number")
    slots = materialise(
        _with_source_prefix_sum(assigned, "shard", ["slot"], F.lit(1), "draw")
    )

    slot_counts = slots.groupBy("source_number").agg(F.count("*").alias("drawn"))
    surplus = F.greatest(F.col("drawn") - F.col("draws"), F.lit(0))
    stats = materialise(
        sources.select("source_number", "draws")
        .join(slot_counts, "source_number", "left")
        .fillna({"drawn": 0})
        .withColumn(
            "surplus_before", exclusive_prefix_sum(surplus, [], ["source_number"])
        )
    )
    joined = slots.join(
        broadcast_if_small(stats, num_sources * len(stats.columns)), "source_number"
    )
    surplus_slots = joined.filter("draw >= draws").select(
        "shard", "slot", F.expr("surplus_before + draw - draws").alias("ticket")
    )
    deficits = stats.select(
        "source_number", "drawn", F.expr("draws - drawn").alias("share")
    )
    reassigned = _assign_tickets_to_sources(
        surplus_slots, deficits, stats.agg(F.sum(surplus)).first()[0] or 0, num_sources
    )
    reassigned = reassigned.withColumn("draw", F.col("drawn") + F.col("rank"))
    return (
        joined.filter("draw < draws")
        .select(slots.columns)
        .union(reassigned.select(slots.columns))
    )


def _assign_blocks_to_slots(
    slots: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Assign each slot a ``block`` and a word limit, ``words``, capped by the source's remaining quota.

    A source's final partial block comes last in every epoch, so that all other blocks are full.
    """
    size = F.col("source_size")
    block_words = config.block_words
    epoch = F.col("epoch")
    index = F.col("turn")
    blocks_per_epoch = ceil_div(size, block_words)
    key = F.xxhash64(F.lit(config.seed), "source", epoch)
    block = F.when(
        index < div(size, block_words),
        permute_index(index, div(size, block_words), key),
    ).otherwise(index)
    max_words = F.least(
        F.lit(block_words), F.col("quota") - epoch * size - index * block_words
    )
    return (
        slots.join(prepare_lookup_table(sources), "source_number")
        .withColumns(
            {
                "epoch": div(F.col("draw"), blocks_per_epoch),
                "turn": F.col("draw") % blocks_per_epoch,
            }
        )
        .select(
            "shard",
            "slot",
            "source_number",
            epoch,
            block.alias("block"),
            max_words.alias("words"),
        )
    )


def _split_into_pieces(
    documents: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    doc_start = F.col("position")
    doc_end = F.col("position") + F.col("size")
    overlapping_blocks = F.sequence(
        div(doc_start, block_words), div(doc_end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    start = F.greatest(doc_start, block_start)
    end = F.least(doc_end, block_start + F.col("words"))
    span_columns = {
        "offset": start - block_start,
        "start": start - doc_start,
        "length": end - start,
    }
    return (
        documents.filter("size > 0")
        .withColumn("block", F.explode(overlapping_blocks))
        .join(slots, ["source_number", "block"])
        .filter(start < end)
        .withColumns(span_columns)
        .drop("words")
    )
