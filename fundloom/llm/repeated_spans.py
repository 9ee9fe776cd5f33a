"""Exact substring deduplication with suffix arrays over shards of the corpus.

A byte is repeated if it lies in a fixed-length window that also occurs at another position. A
corpus-wide suffix array is too large for one task, so the data is sharded to co-locate identical
windows:

1. Split texts into excerpts whose windows share an anchor (see ``anchors``). Drop excerpts whose
   anchor occurs only once in the corpus, since they cannot contain a repeat.
2. Search only two representatives of identical excerpts and mark the other copies as repeated
   directly. A passage found in a third of all documents then adds no more load to a shard than
   one found in two.
3. Route all excerpts with the same anchor to one shard, merging adjacent excerpts with the same
   destination. Skewed anchors (too many distinct excerpts) are split by retrying with longer
   anchors, and finally with the full window, where windows sharing an anchor are identical.
4. Build each shard's suffix array by induced sorting. A window is repeated if it is a common
   prefix of adjacent suffixes.

Word windows follow the same steps, with words as the symbols (see ``symbols``).
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fundloom.llm.anchors import MAX_WINDOW, extract_excerpts
from fundloom.llm.arrays import expand_ranges
from fundloom.llm.batches import Columns, chunked_udf, map_chunks, map_shards
from fundloom.llm.documents import (
    ROW_KEY,
    beside_texts,
    to_keyed_rows,
    row_key,
    sanitise_text,
)
from fundloom.llm.staging import Workspace, stage
from fundloom.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from fundloom.llm.symbols import ByteSymbols, SymbolUnit, WordSymbols
from fundloom.operators.frames import skewed_lookup, union_all

# Sorting a shard takes about 60 times its size in memory. Shard size does not affect results.
SHARD_BYTES = 1_000_000
# Anchors with more distinct excerpts than this are treated as skewed and split.
CROWDED_ANCHOR = 2_000
# Anchors with at most this many distinct excerpts are sharded by the text block they first occur in.
_SMALL_ANCHOR = 8
_STRETCH_BYTES = 1 << 16

# _SOURCE identifies a row's bytes from offset ``origin``; _PLACE adds a byte range within that row.
_SOURCE = [*ROW_KEY, "origin"]
_PLACE = [*_SOURCE, "start", "stop"]
_SPAN = [*ROW_KEY, "start", "stop"]


def find_repeated_spans(
    docs: DataFrame,
    window: int = 400,
    crowded_anchor: int = CROWDED_ANCHOR,
    passage_words: int | None = None,
) -> DataFrame:
    """Add ``spans``, the maximal runs of repeated bytes in ``text`` as sorted start/stop offsets.

    A UTF-8 byte is repeated if it lies in a sequence of ``window`` bytes that also occurs elsewhere
    in the same or another row. Matches may overlap but never cross rows. Every occurrence is
    marked, including the first, and duplicate rows match each other. Null text is treated as empty,
    and text shorter than the window has no spans. ``doc_id`` may be null or duplicated. All rows
    are preserved, an existing ``spans`` column is overwritten, and empty input produces empty
    output. ``crowded_anchor`` is a skew threshold and does not affect results.

    If ``passage_words`` is set, also add ``passages`` in the same format, covering every repeated
    sequence of that many words regardless of word length or whitespace.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"The window must have from 1 to {MAX_WINDOW} bytes")
    if passage_words is not None and not 2 <= passage_words <= MAX_WINDOW:
        raise ValueError(f"A passage must have from 2 to {MAX_WINDOW} words")
    span_dfs = {"spans": _search_spans(docs, ByteSymbols, window, crowded_anchor)}
    if passage_words is not None:
        span_dfs["passages"] = _search_spans(
            docs, WordSymbols, passage_words, crowded_anchor
        )
    joined = to_keyed_rows(docs.drop(*span_dfs))
    for name, spans in span_dfs.items():
        joined = joined.join(
            beside_texts(spans.withColumnRenamed("spans", name)), ROW_KEY, "left"
        )
    empty = F.array().cast(joined.schema["spans"].dataType)
    return joined.select(
        "row.*", *[F.coalesce(name, empty).alias(name) for name in span_dfs]
    )


def with_kept_bytes(docs: DataFrame) -> DataFrame:
    """Add ``kept_bytes``, the bytes of ``text`` outside ``spans``. UTF-8 characters may be split."""
    return docs.withColumn(
        "kept_bytes", _concat_gaps(F.col("spans"), _bytes_between).cast("binary")
    )


def text_outside_spans(spans: Column) -> Column:
    """Return the characters of ``text`` fully outside ``spans``, which may overlap or be unsorted."""
    return _concat_gaps(spans, _characters_between)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, min_bytes: int = 400
) -> DataFrame:
    """Remove repeated spans of at least ``min_words`` words or ``min_bytes`` bytes from ``text``.

    Shorter spans, such as a boilerplate notice, are kept. Partially covered characters are removed
    entirely, and a row is dropped if removal leaves only whitespace. Other texts, including nulls,
    are unchanged, as are all other columns except ``spans``. See ``find_repeated_spans`` for the
    definition of a repeat. The search window is sized for the shortest possible passage:
    single-byte words with single-byte separators.
    """
    window = min(2 * min_words - 1, min_bytes, MAX_WINDOW)

    def remove_passages(data: bytes, spans: list[dict]) -> str | None:
        passages = [
            span
            for span in spans
            if span["stop"] - span["start"] >= min_bytes
            or len(data[span["start"] : span["stop"]].split()) >= min_words
        ]
        text = "".join(
            part.decode(errors="ignore")
            for part in _bytes_outside_spans(data, passages)
        )
        return text if text.strip() or not passages else None

    def remove_passages_batch(texts: pa.Array, spans: pa.Array) -> list[str | None]:
        return list(map(remove_passages, texts.to_pylist(), spans.to_pylist()))

    has_no_spans = F.size("spans") == 0
    affected_bytes = F.when(has_no_spans, "").otherwise(sanitise_text()).cast("binary")
    cleaned_text = chunked_udf(remove_passages_batch, "string")(affected_bytes, "spans")
    return (
        find_repeated_spans(docs, window)
        .withColumn("text", F.when(has_no_spans, F.col("text")).otherwise(cleaned_text))
        .filter(has_no_spans | F.isnotnull("text"))
        .drop("spans")
    )


def _search_spans(
    docs: DataFrame, unit: SymbolUnit, window: int, crowded_anchor: int
) -> DataFrame:
    """Return the key and ``spans`` of each row with a repeated sequence of ``window`` symbols."""
    data = sanitise_text().cast("binary").alias("data")
    sources = docs.select(*row_key(), F.lit(0).cast("long").alias("origin"), data)
    span_dfs = []
    with Workspace(docs.sparkSession) as workspace:
        for anchor_size in (math.ceil(window / 4), window - window // 12, window):
            excerpts = _find_shared_excerpts(
                sources, unit, window, anchor_size, workspace
            )
            max_variants = crowded_anchor if anchor_size < window else math.inf
            routes, duplicate_spans = _route(excerpts, max_variants, workspace)
            segments = workspace.stage(
                _extract_routed_ranges(sources, routes, unit, window)
            )
            is_skewed = F.isnull("home")
            bytes_by_skew = dict(
                segments.groupBy(is_skewed).agg(F.sum("size")).collect()
            )
            assigned_segments = segments.filter(~is_skewed)
            shard_spans = _search_shards(
                assigned_segments, bytes_by_skew.get(False, 0), unit, window
            )
            span_dfs += [duplicate_spans, workspace.stage(shard_spans)]
            if True not in bytes_by_skew:
                break
            sources = segments.filter(is_skewed).select(*_SOURCE, "data")
        return stage(_merge_spans_per_row(union_all(span_dfs)))


def _find_shared_excerpts(
    sources: DataFrame,
    unit: SymbolUnit,
    window: int,
    anchor_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the location, anchor and digest of each excerpt whose anchor occurs more than once."""

    def fingerprint_excerpts(chunk: pa.RecordBatch) -> Columns:
        symbols = unit(chunk["data"])
        values = symbols.values()
        offsets = symbols.offsets
        row_idx, starts, stops, anchors, anchor_repeats = extract_excerpts(
            values, offsets, window, anchor_size
        )
        view = memoryview(values)
        digests = [
            xxh3_64_intdigest(view[a:b])
            for a, b in zip(starts.tolist(), stops.tolist())
        ]
        starts, stops = symbols.byte_ranges(row_idx, starts, stops)
        base_offsets = chunk["origin"].to_numpy()[row_idx]
        return {name: chunk[name].take(row_idx) for name in _SOURCE} | {
            "start": starts + base_offsets,
            "stop": stops + base_offsets,
            "anchor": anchors,
            "digest": np.array(digests, np.uint64).view(np.int64),
            "uses": anchor_repeats + 1,
        }

    schema = ", ".join(f"{name} long" for name in [*_PLACE, "anchor", "digest", "uses"])
    excerpts = workspace.stage(map_chunks(sources, fingerprint_excerpts, schema))
    shared_anchors = workspace.stage(
        excerpts.groupBy("anchor").agg(F.sum("uses").alias("n")).filter("n > 1")
    )
    excerpts_with_counts = skewed_lookup(excerpts, shared_anchors, ["anchor"], "n")
    return workspace.stage(
        excerpts_with_counts.filter(F.isnotnull("n")).drop("n", "uses")
    )


def _route(
    excerpts: DataFrame, max_variants: float, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the locations to search and the spans of known duplicates that need no search.

    Each location has a shard key, ``home``, which is null if its anchor is skewed.
    """
    location = F.struct(*_PLACE)
    variants = workspace.stage(
        excerpts.groupBy("anchor", "digest").agg(
            F.count("*").alias("copies"),
            F.array_distinct(F.array(F.min(location), F.max(location))).alias("sent"),
        )
    )
    n_variants = F.count("*")
    first = F.min(F.col("sent")[0])
    block_hash = F.xxhash64(
        first["id"], first["tag"], F.floor(first["start"] / _STRETCH_BYTES)
    )
    shard_key = F.when(n_variants <= _SMALL_ANCHOR, block_hash).otherwise(
        F.xxhash64("anchor")
    )
    shard_keys = workspace.stage(
        variants.groupBy("anchor").agg(
            n_variants.alias("n"),
            F.when(n_variants <= max_variants, shard_key).alias("home"),
        )
    )
    routes = skewed_lookup(variants, shard_keys, ["anchor"], "n").select(
        "home", F.inline("sent")
    )
    frequent_variants = variants.filter(F.col("copies") > F.size("sent")).drop("sent")
    excerpts_with_counts = skewed_lookup(
        excerpts, frequent_variants, ["anchor", "digest"], "copies"
    )
    return routes, excerpts_with_counts.filter(F.isnotnull("copies")).select(*_SPAN)


def _extract_routed_ranges(
    sources: DataFrame, routes: DataFrame, unit: SymbolUnit, window: int
) -> DataFrame:
    """Return the routed byte ranges as source rows with a shard key (``home``).

    No window appears in more than one output row.
    """
    columns = [*_SOURCE, "home", "size", "data"]

    def iter_segments(row: dict) -> Iterator[tuple]:
        merged = []
        data = row["data"]
        origin = row["origin"]
        for start, stop, shard_key in map(dict.values, row["places"]):
            start, stop = start - origin, stop - origin
            same_shard_key = merged and merged[-1][2] == shard_key
            if same_shard_key and unit.count(data, start, merged[-1][1]) == window - 1:
                start = merged.pop()[0]
            merged.append((start, stop, shard_key))
        for start, stop, shard_key in merged:
            yield row["id"], row["tag"], origin + start, shard_key, stop - start, data[
                start:stop
            ]

    def extract_segments(chunk: pa.RecordBatch) -> Columns:
        rows = [segment for row in chunk.to_pylist() for segment in iter_segments(row)]
        return dict(zip(columns, map(list, zip(*rows))))

    locations = F.sort_array(F.collect_list(F.struct("start", "stop", "home"))).alias(
        "places"
    )
    routes_by_source = beside_texts(routes.groupBy(*_SOURCE).agg(locations))
    routed_sources = sources.join(routes_by_source, _SOURCE).dropDuplicates(_SOURCE)
    schema = "id long, tag long, origin long, home long, size long, data binary"
    return map_chunks(routed_sources, extract_segments, schema)


def _search_shards(
    segments: DataFrame, n_bytes: int, unit: SymbolUnit, window: int
) -> DataFrame:
    shard = F.pmod("home", F.lit(max(1, math.ceil(n_bytes / SHARD_BYTES))))
    return map_shards(
        segments.select(shard.alias("shard"), *_SOURCE, "data"),
        partial(_search_shard, unit, window),
        "id long, tag long, start long, stop long",
    )


def _search_shard(unit: SymbolUnit, window: int, shard: pa.Table) -> Columns:
    symbols = unit(shard["data"].combine_chunks())
    codes, offsets = symbols.codes(), symbols.offsets
    # Shift codes to reserve 1 as the segment separator (never in a window) and 0 as the terminator.
    text = np.append(np.insert(codes + 2, offsets[1:], 1), codes.dtype.type(0))
    segment_starts = offsets[:-1] + np.arange(len(shard))
    prev_suffix, lcp = compute_permuted_lcp(text, build_suffix_array(text))
    window_starts = expand_ranges(segment_starts, np.diff(offsets) - window + 1)
    matched = window_starts[lcp[window_starts] >= window]
    is_repeated = np.zeros(len(text), bool)
    is_repeated[matched] = is_repeated[prev_suffix[matched]] = True
    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    row_idx = np.searchsorted(segment_starts, starts, side="right") - 1
    starts, stops = symbols.byte_ranges(
        row_idx, starts - row_idx, ends - row_idx + window - 1
    )
    base_offsets = shard["origin"].to_numpy()[row_idx]
    spans = {"start": starts + base_offsets, "stop": stops + base_offsets}
    return {name: shard[name].take(row_idx) for name in ROW_KEY} | spans


def _merge_spans_per_row(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per row key. Text length bounds the spans per key."""
    window_spec = f"PARTITION BY {', '.join(ROW_KEY)} ORDER BY start, stop"
    prev_max_stop = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.distinct()
        .selectExpr("*", f"start > {prev_max_stop} AS after_gap")
        .selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS run")
        .groupBy(*ROW_KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _bytes_outside_spans(data: bytes, spans: list[dict]) -> Iterator[bytes]:
    bounds = [{"stop": 0}, *spans, {"start": len(data)}]
    return (data[left["stop"] : right["start"]] for left, right in pairwise(bounds))


def _concat_gaps(
    spans: Column, slice_fn: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply ``slice_fn`` to each byte range of ``text`` outside ``spans`` and concatenate."""

    def concat_slices(data: Column) -> Column:
        # With starts and stops sorted independently, each gap runs from a stop to the next start.
        gap_starts = F.array_prepend(F.sort_array(spans["stop"]), 0)
        gap_stops = F.array_append(F.sort_array(spans["start"]), F.length(data))
        parts = F.zip_with(
            gap_starts, gap_stops, lambda a, b: slice_fn(data, a, b).cast("string")
        )
        return F.array_join(parts, "")

    # Wrap the text in an array so it is encoded once per row rather than once per span.
    return F.transform(F.array(sanitise_text().cast("binary")), concat_slices)[0]


def _bytes_between(data: Column, start: Column, stop: Column) -> Column:
    return F.substring(data, start + 1, stop - start)


def _characters_between(data: Column, start: Column, stop: Column) -> Column:
    def find_char_boundary(offset: Column, step: int) -> Column:
        candidates = F.sequence(offset, offset + 3 * step)
        return F.filter(
            candidates, lambda n: ~F.substring(data, n + 1, 1).between(b"\x80", b"\xbf")
        )[0]

    return _bytes_between(
        data, find_char_boundary(start, 1), find_char_boundary(stop, -1)
    )
