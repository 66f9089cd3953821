"""Deduplicate repeated line sequences across a corpus, using only DataFrame operations.

Texts are split by content-defined chunking: a rolling hash over neighbouring line hashes scores every
line break, and each local minimum becomes a chunk boundary. Boundaries depend only on nearby lines, so
a passage is chunked the same way wherever it appears, and inserting a line moves no distant boundary.

Duplicates may not align with chunk boundaries, and a run of identical lines has no local minimum, so
minimum-size sliding windows are also generated at every line. All spans are matched by hash, and only
those with a duplicate hash are fetched and compared byte for byte.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweather.llm.frames import (
    let,
    prepare_lookup_table,
    require,
    collect_spans_by_document,
    materialise,
    total_span_length,
    merge_result_columns,
    remove_spans,
)
from gridweather.llm.words import WORD_PATTERN

_DOCUMENT_KEY = ["doc_id", "version"]
_SPAN_KEY = [*_DOCUMENT_KEY, "start", "end"]


def line_chunks(lines: Column, min_lines: int = 2, hash_lines: int = 2) -> Column:
    """Split an array of lines into [start, end) chunks of at least ``min_lines`` lines.

    A shorter array becomes a single chunk. Each line break is scored by hashing the preceding
    ``hash_lines`` lines. Chunks average 2 * min_lines - 1 lines.
    """

    def compute_scores(hashes: Column) -> Column:
        def rolling_hash(_: Column, index: Column) -> Column:
            window = (
                F.coalesce(F.get(hashes, index - lag), F.lit(0))
                for lag in range(hash_lines)
            )
            return reduce(
                lambda a, b: a.bitwiseXOR(b),
                map(_rotate_left, window, range(hash_lines)),
            )

        return F.transform(hashes, rolling_hash)

    def find_boundaries(scores: Column) -> Column:
        def boundary_after(score: Column, index: Column) -> Column:
            in_bounds = (index + 1).between(min_lines, F.size(scores) - min_lines)
            neighbour_offsets = [
                offset for offset in range(1 - min_lines, min_lines) if offset
            ]
            local_min_checks = [
                score < F.get(scores, index + offset) for offset in neighbour_offsets
            ]
            return F.when(
                reduce(lambda a, b: a & b, local_min_checks, in_bounds), index + 1
            )

        return F.array_compact(F.transform(scores, boundary_after))

    def to_spans(boundaries: Column) -> Column:
        starts = F.array_prepend(boundaries, 0)
        ends = F.array_append(boundaries, F.size(lines))
        return F.zip_with(starts, ends, _make_span)

    hashes = F.transform(lines, lambda line: F.xxhash64(line))
    return let(let(let(hashes, compute_scores), find_boundaries), to_spans)


def line_windows(lines: Column, min_lines: int = 2, min_bytes: int = 32) -> Column:
    """Return the shortest [start, end) spans with ``min_lines`` non-blank lines and ``min_bytes`` bytes.

    A window starts and another ends at each non-blank line, so any passage of at least that size is
    covered from its first word to its last, however short its first and last lines are.
    """
    # A non-blank line takes at least two bytes including its newline, which bounds the window length.
    offsets = F.sequence(
        F.lit(min_lines - 1), F.lit(max(min_lines - 1, min_bytes // 2))
    )

    def build_windows(non_blank: Column, sizes: Column) -> Column:
        def span_if_valid(first: Column, last: Column) -> Column:
            start = F.get(non_blank, first)
            end = F.get(non_blank, last) + 1
            size = F.aggregate(
                F.slice(sizes, start + 1, end - start),
                F.lit(-1),
                lambda acc, x: acc + x + 1,
            )
            return F.when(size >= min_bytes, _make_span(start, end))

        def find_shortest(window_fn) -> Column:
            null_span = F.lit(None).cast("struct<start: int, end: int>")
            return F.aggregate(
                offsets,
                null_span,
                lambda acc, offset: F.coalesce(acc, window_fn(offset)),
            )

        forward = F.transform(
            non_blank,
            lambda _, i: find_shortest(lambda offset: span_if_valid(i, i + offset)),
        )
        backward = F.transform(
            non_blank,
            lambda _, i: find_shortest(lambda offset: span_if_valid(i - offset, i)),
        )
        return F.array_compact(F.concat(forward, backward))

    non_blank = F.array_compact(
        F.transform(lines, lambda line, index: F.when(line.rlike(WORD_PATTERN), index))
    )
    sizes = F.transform(lines, lambda line: F.octet_length(line))
    return let(
        non_blank,
        lambda non_blank: let(sizes, lambda sizes: build_windows(non_blank, sizes)),
    )


def remove_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, hash_lines: int = 2, min_bytes: int = 32
) -> DataFrame:
    """Remove passages of lines that also occur earlier in a corpus of (doc_id, text) rows.

    An occurrence is earlier if it has a smaller id, or precedes the passage in the same document without
    overlapping it. A passage needs at least ``min_lines`` non-blank lines and ``min_bytes`` bytes, since
    shorter ones repeat by chance. Leading and trailing blank lines are counted and removed only as part
    of a whole chunk or a whole text, so an exact duplicate is removed entirely.

    Returns every row with all its columns, the deduplicated ``text``, ``n_removed_lines`` and
    ``removed_lines`` as [start, end) spans; these replace columns of the same name. Null texts stay
    null, and rows with a null id are unchanged. Rows with the same id and text are treated as one
    document and get the same result; different texts that share an id are ordered by their hash.
    """
    require(
        min_lines >= 1 and 1 <= hash_lines <= 64,
        "chunks and hashes need at least one line",
    )
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text").dropna()

    def generate_spans(lines: Column) -> Column:
        chunks = line_chunks(lines, min_lines, hash_lines)
        windows = line_windows(lines, min_lines, min_bytes)
        return _deduplicate_spans(
            F.concat(chunks, windows, F.array(_make_span(F.lit(0), F.size(lines))))
        )

    content = F.col("content")
    non_blank_count = F.size(F.filter("lines", lambda line: line.rlike(WORD_PATTERN)))
    chunks = _explode_chunks(texts, generate_spans)
    hashed = materialise(
        chunks.filter(
            (non_blank_count >= min_lines) & (F.octet_length(content) >= min_bytes)
        ).select(*_SPAN_KEY, _chunk_hash(content).alias("hash"))
    )
    duplicate_hashes = materialise(
        hashed.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = materialise(
        hashed.join(prepare_lookup_table(duplicate_hashes), "hash", "left_semi").drop(
            "hash"
        )
    )

    candidate_texts = texts.join(
        collect_spans_by_document(candidates, _DOCUMENT_KEY), _DOCUMENT_KEY
    )
    originals = _find_first_occurrences(
        _explode_chunks(candidate_texts, lambda _: F.col("spans"))
    )
    removed = collect_spans_by_document(
        materialise(candidates.join(originals, _SPAN_KEY, "left_anti")), _DOCUMENT_KEY
    )
    removed = removed.withColumn("spans", _merge_overlapping_spans(F.col("spans")))

    text = F.col("doc.text")
    spans = F.col("removed.spans")
    join_condition = [
        F.col("doc.doc_id") == F.col("removed.doc_id"),
        F.xxhash64(text) == F.col("removed.version"),
    ]
    deduplicated_text = F.array_join(remove_spans(F.split(text, "\n"), spans), "\n")
    result_columns = {
        "text": F.when(spans.isNull(), text).otherwise(deduplicated_text),
        "n_removed_lines": total_span_length(spans),
        "removed_lines": F.coalesce(spans, F.array()),
    }
    joined = docs.alias("doc").join(removed.alias("removed"), join_condition, "left")
    return joined.select(merge_result_columns(docs, "doc", result_columns))


def _explode_chunks(texts: DataFrame, spans_fn) -> DataFrame:
    """Return one row, including its ``content``, per span that ``spans_fn`` finds in a text's lines."""

    def extract_chunks(lines: Column) -> Column:
        return F.transform(
            spans_fn(lines),
            lambda span: span.withField(
                "lines", F.slice(lines, span.start + 1, span.end - span.start)
            ),
        )

    chunks = texts.select(
        *_DOCUMENT_KEY, F.inline(let(F.split("text", "\n"), extract_chunks))
    )
    return chunks.withColumn("content", F.array_join("lines", "\n"))


def _find_first_occurrences(chunks: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct content, plus any occurrences that overlap it."""

    def filter_overlapping_first(spans: Column) -> Column:
        return F.filter(spans, lambda span: span.start < spans[0].end)

    spans = let(
        F.sort_array(F.collect_list(F.struct("start", "end"))), filter_overlapping_first
    )
    return (
        chunks.groupBy(*_DOCUMENT_KEY, F.col("content").cast("binary").alias("bytes"))
        .agg(spans.alias("spans"))
        .groupBy("bytes")
        .agg(F.min(F.struct(*_DOCUMENT_KEY, "spans")).alias("first"))
        .select("first.*")
        .select(*_DOCUMENT_KEY, F.inline("spans"))
    )


def _deduplicate_spans(spans: Column) -> Column:
    """Deduplicate spans, packing them into longs first because Spark compares structs pairwise."""

    def unpack(packed_span: Column) -> Column:
        start = F.shiftright(packed_span, 32).cast("int")
        return _make_span(start, start + (packed_span % 2**32).cast("int"))

    packed = F.transform(
        spans,
        lambda span: F.shiftleft(span.start.cast("long"), 32) + span.end - span.start,
    )
    return F.transform(F.array_distinct(packed), unpack)


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans that cover the same lines."""

    def to_spans(lines: Column) -> Column:
        def find_endpoints(step: int) -> Column:
            return F.filter(
                lines,
                lambda line, index: ~F.get(lines, index + step).eqNullSafe(line + step),
            )

        return F.zip_with(
            find_endpoints(-1),
            find_endpoints(1),
            lambda first, last: _make_span(first, last + 1),
        )

    covered_lines = F.flatten(
        F.transform(spans, lambda span: F.sequence(span.start, span.end - 1))
    )
    return let(F.sort_array(F.array_distinct(covered_lines)), to_spans)


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _chunk_hash(content: Column) -> Column:
    return F.xxhash64(content)


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
