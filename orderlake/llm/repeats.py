"""Exact substring deduplication with suffix arrays (based on Lee et al., 2022).

A *window* is a substring of the target length. Its *anchor* is its minimizer: the minimum hash of
its byte n-grams. Identical windows have the same anchor, and adjacent windows usually share one, so
texts are split into *runs* of consecutive windows with the same anchor. A run with a unique anchor
contains no duplicates. The remaining runs are sharded by anchor, and a suffix array over each shard
finds the duplicate windows.

A skewed anchor can have too many runs for one shard. Its identical runs are then marked as repeats
in full and deduplicated, and the distinct runs are split again using longer n-grams. In the last
possible round, the n-gram is the entire window. Nothing is sampled or capped, and no task holds
more than a few shards in memory.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    get,
    greatest,
    lit,
    log2,
    octet_length,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderlake.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    split_batches,
    flatten_bytes,
    slice_by_bytes,
    concat_ranges,
    run_start_mask,
)
from orderlake.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from orderlake.sources.scratch import Scratch, save

# Rows with the same id hash and text hash are duplicates of the same document.
_DOCUMENT_KEYS = ["id_hash", "text_hash"]
# An excerpt is a document slice starting at byte offset ``origin``, initially the whole document.
_EXCERPT_KEYS = [*_DOCUMENT_KEYS, "origin"]
_EXCERPT_KEY_SCHEMA = "id_hash long, text_hash long, origin long"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})

_SHARD_BITS = 18
_ARRAY_BYTES = 1 << 20
_HASHING_BYTES = 64 << 10
# Approximate maximum size of an excerpt built by merging runs.
_EXCERPT_BYTES = 8 << 10


def mark_repeats(
    docs: DataFrame, min_bytes: int = 400, max_shard_runs: int = 2048
) -> DataFrame:
    """Add ``spans``: the maximal byte ranges of each ``text`` covered by duplicate substrings.

    A substring of ``min_bytes`` UTF-8 bytes is a duplicate if it also occurs at another position,
    in the same text or a different one. Matches never cross text boundaries, and all occurrences
    are marked. Every row counts as a document regardless of ``doc_id``, so duplicate rows match
    each other. Null or short texts have no spans. An existing ``spans`` column is replaced.
    ``max_shard_runs`` bounds task memory and does not affect the result.
    """
    keys = [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]
    excerpt_cols = [lit(0).cast("long").alias("origin"), col("text").cast("binary")]
    with Scratch() as scratch:
        ranges = _find_repeated_ranges(
            docs.select(*keys, *excerpt_cols), min_bytes, max_shard_runs, scratch
        )
        merged_spans = _merge_spans(collect_set(struct("start", "end")))
        spans = save(ranges.groupBy(*_DOCUMENT_KEYS).agg(merged_spans.alias("spans")))
    keyed_docs = docs.drop("spans").select(struct("*").alias("row"), *keys)
    marked = keyed_docs.join(spans, _DOCUMENT_KEYS, "left")
    return marked.select("row.*", coalesce("spans", array()).alias("spans"))


def bytes_outside_spans(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the bytes of ``text`` outside its sorted ``spans``, treating null text as empty.

    A span boundary may split a multi-byte character. With ``whole_characters``, the remaining bytes
    of that character are removed too.
    """

    def remove_spans(content: bytes, row_spans: list[dict]) -> bytes:
        if not row_spans:
            return content
        edges = [
            0,
            *(span[key] for span in row_spans for key in ("start", "end")),
            len(content),
        ]
        parts = [content[start:end] for start, end in zip(edges[::2], edges[1::2])]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    @arrow_udf("binary")
    def remove_spans_udf(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        parts = (
            map(remove_spans, contents[rows].to_pylist(), span_lists[rows].to_pylist())
            for rows in slice_by_bytes(contents, _ARRAY_BYTES)
        )
        return pa.concat_arrays([pa.array(part, pa.binary()) for part in parts])

    # Only texts with spans need to be serialized from the JVM to Python.
    content = coalesce(text.cast("binary"), lit(b""))
    has_spans = size(spans) > 0
    return when(has_spans, remove_spans_udf(when(has_spans, content), spans)).otherwise(
        content
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove the spans found by `mark_repeats` from ``text``, dropping fully duplicated texts.

    Other columns and texts without duplicates, including null texts, are unchanged.
    """
    nested_docs = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("others")
    )
    has_spans = size("spans") > 0
    remainder = bytes_outside_spans(
        col("text"), col("spans"), whole_characters=True
    ).cast("string")
    first_span = get("spans", 0)
    is_fully_repeated = has_spans & (
        first_span["end"] - first_span["start"] == octet_length("text")
    )
    filtered_docs = mark_repeats(nested_docs, min_bytes).filter(~is_fully_repeated)
    text = when(has_spans, remainder).otherwise(col("text"))
    columns = {
        name: text if name == "text" else col("others")[name] for name in docs.columns
    }
    return filtered_docs.select(
        *(column.alias(name) for name, column in columns.items())
    )


def find_repeated_windows(
    excerpts: list[bytes], window_size: int
) -> tuple[np.ndarray, ...]:
    """Return the excerpt index, start and end of each range of consecutive duplicate windows."""
    content, offsets = flatten_bytes(
        pa.array([excerpt + b" " for excerpt in excerpts], pa.binary())
    )
    # Shift bytes by 2 to reserve 0 as the end-of-text sentinel and 1 as the excerpt separator.
    text = np.append(content.astype(np.uint16) + 2, np.uint16(0))
    text[offsets[1:] - 1] = 1
    predecessors, lcp = compute_permuted_lcp(text, build_suffix_array(text))
    is_repeated = lcp >= window_size
    is_repeated[predecessors[is_repeated]] = True
    tail_lengths = np.minimum(np.diff(offsets), window_size)
    is_repeated[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False

    edges = np.flatnonzero(np.diff(is_repeated, prepend=False))
    row_idx = np.searchsorted(offsets, edges[::2], "right") - 1
    return (
        row_idx,
        edges[::2] - offsets[row_idx],
        edges[1::2] - offsets[row_idx] + window_size - 1,
    )


def _find_repeated_ranges(
    excerpts: DataFrame, window_size: int, max_shard_runs: int, scratch: Scratch
) -> DataFrame:
    """Return the document keys, ``start`` and ``end`` of ranges covered by duplicate windows."""
    sharded_dfs = []
    range_dfs = []
    slack = 2 * window_size // 3
    while True:
        runs = _find_shared_runs(excerpts, window_size, slack, max_shard_runs, scratch)
        runs_to_fetch = runs.filter("shard IS NOT NULL")
        skewed_runs = runs.filter("shard IS NULL")
        if has_skew := not skewed_runs.isEmpty():
            first_run = F.min(struct(*runs.columns)).alias("first")
            distinct_runs = skewed_runs.groupBy("anchor", "digest").agg(
                first_run, count("*").alias("copies")
            )
            distinct_runs = scratch.save(distinct_runs)
            duplicates = skewed_runs.join(
                distinct_runs.filter("copies > 1"), ["anchor", "digest"], "semi"
            )
            range_dfs.append(duplicates.select(*_DOCUMENT_KEYS, "start", "end"))
            runs_to_fetch = (
                runs_to_fetch.union(distinct_runs.select("first.*"))
                if slack
                else runs_to_fetch
            )
        excerpts = scratch.save(
            _fetch_run_excerpts(excerpts, runs_to_fetch, window_size)
        )
        sharded_dfs.append(excerpts.filter("shard IS NOT NULL"))
        if not has_skew or not slack:
            break
        excerpts = excerpts.filter("shard IS NULL").drop("shard")
        slack = slack // 8
    range_dfs.append(_search_shards(reduce(DataFrame.union, sharded_dfs), window_size))
    return reduce(DataFrame.union, range_dfs)


def _find_shared_runs(
    excerpts: DataFrame,
    window_size: int,
    slack: int,
    max_shard_runs: int,
    scratch: Scratch,
) -> DataFrame:
    """Return runs with a non-unique anchor and their ``shard``, null for skewed anchors."""

    def generate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _ARRAY_BYTES):
            parts = [
                _split_into_runs(part, window_size, slack)
                for part in split_batches([chunk], _HASHING_BYTES)
            ]
            yield pa.concat_batches(parts)

    schema = f"{_EXCERPT_KEY_SCHEMA}, start long, end long, anchor long, digest long"
    runs = scratch.save(excerpts.mapInArrow(generate_runs, schema))

    # Co-locate anchors that are close together in their first text, so duplicates reach a shard as
    # long excerpts rather than overlapping runs. Anchors with more runs use narrower buckets.
    locality_key = F.min(shiftright("text_hash", 1) + col("start"))
    log_count = ceil(log2(count("*"))).cast("int")
    bucket = call_function(
        "shiftright", locality_key, greatest(_SHARD_BITS - log_count, lit(0))
    )
    shard = when(count("*") <= max_shard_runs, xxhash64(log_count, bucket))
    anchors = runs.groupBy("anchor").agg(shard.alias("shard"), count("*").alias("runs"))
    anchors = scratch.save(anchors.filter("runs > 1").drop("runs"))
    shared_runs = scratch.save(runs.join(anchors, "anchor"))
    scratch.free(runs, anchors)
    return shared_runs


def _split_into_runs(
    excerpts: pa.RecordBatch, window_size: int, slack: int
) -> pa.RecordBatch:
    """Split excerpts into runs, taking anchors from n-grams of ``window_size - slack`` bytes."""
    content, offsets = flatten_bytes(excerpts["text"])
    hashes = _sliding_reduce(
        content.astype(np.uint64) + 1, window_size - slack, _combine_hashes
    )
    anchors = _sliding_reduce(hashes, slack + 1, np.minimum)

    window_ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    splits = np.unique(
        np.concatenate([np.flatnonzero(run_start_mask(anchors)), offsets, window_ends])
    )
    # If an anchor slides out of the window but another occurrence remains, the run may contain
    # duplicate windows of its own, so split it in two.
    recurrences = np.setdiff1d(
        np.flatnonzero(hashes[: len(anchors)] == anchors) + 1, splits
    )
    splits = np.union1d(
        splits, recurrences[run_start_mask(np.searchsorted(splits, recurrences))]
    )
    row_idx = np.searchsorted(offsets, splits[:-1], "right") - 1
    # Split runs longer than slack + 1 windows, which only occur in periodic text.
    n_parts = np.where(
        splits[:-1] < window_ends[row_idx], -(-np.diff(splits) // (slack + 1)), 0
    )
    starts = np.repeat(splits[:-1], n_parts) + (slack + 1) * concat_ranges(
        np.zeros_like(n_parts), n_parts
    )
    ends = (
        np.minimum(starts + slack + 1, np.repeat(splits[1:], n_parts)) + window_size - 1
    )
    row_idx = np.repeat(row_idx, n_parts)

    raw = content.tobytes()
    digests = [
        xxhash.xxh3_64_intdigest(raw[a:b])
        for a, b in zip(starts.tolist(), ends.tolist())
    ]
    shift = (excerpts["origin"].to_numpy() - offsets[:-1])[row_idx]
    columns = {name: excerpts[name].take(row_idx) for name in _EXCERPT_KEYS}
    columns |= {"start": starts + shift, "end": ends + shift}
    columns |= {"anchor": anchors[starts].view(np.int64)}
    return pa.record_batch(
        columns | {"digest": np.array(digests, np.uint64).view(np.int64)}
    )


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * 0x9E3779B97F4A7C15
    mixed ^= mixed >> 29
    mixed += right
    return mixed


def _fetch_run_excerpts(
    excerpts: DataFrame, runs: DataFrame, window_size: int
) -> DataFrame:
    """Extract the bytes of runs as new excerpts, merging consecutive runs in the same shard."""

    def slice_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _ARRAY_BYTES):
            starts, ends, shards = chunk["runs"].flatten().flatten()
            starts, ends = starts.to_numpy(), ends.to_numpy()
            row_idx = np.repeat(np.arange(len(chunk)), chunk["runs"].value_lengths())
            is_start = run_start_mask(row_idx) | run_start_mask(
                shards.fill_null(0).to_numpy()
            )
            is_start |= run_start_mask(starts // _EXCERPT_BYTES)
            is_start[1:] |= starts[1:] != ends[:-1] - window_size + 1
            ends, starts, row_idx = (
                ends[np.roll(is_start, -1)],
                starts[is_start],
                row_idx[is_start],
            )

            content, offsets = flatten_bytes(chunk["text"])
            shift = (offsets[:-1] - chunk["origin"].to_numpy())[row_idx]
            sliced = content[concat_ranges(starts + shift, ends - starts)]
            columns = {name: chunk[name].take(row_idx) for name in _DOCUMENT_KEYS}
            columns |= {
                "origin": starts,
                "text": to_binary_column(sliced, lengths_to_offsets(ends - starts)),
            }
            yield pa.record_batch(columns | {"shard": shards.filter(is_start)})

    # Duplicate document rows produce duplicate runs; collect_set gives each row one copy of each.
    sorted_runs = sort_array(collect_set(struct("start", "end", "shard")))
    joined = excerpts.join(
        runs.groupBy(*_EXCERPT_KEYS).agg(sorted_runs.alias("runs")), _EXCERPT_KEYS
    )
    return joined.mapInArrow(
        slice_runs, f"{_EXCERPT_KEY_SCHEMA}, text binary, shard long"
    )


def _search_shards(excerpts: DataFrame, window_size: int) -> DataFrame:
    """Find the duplicate byte ranges in each shard.

    No window position belongs to two excerpts, so small shards can share one suffix array.
    """

    def search_excerpts(rows: list[dict]) -> pa.RecordBatch:
        row_idx, starts, ends = find_repeated_windows(
            [row["text"] for row in rows], window_size
        )
        columns = {
            name: np.array([row[name] for row in rows])[row_idx]
            for name in _EXCERPT_KEYS
        }
        origins = columns.pop("origin")
        return pa.record_batch(
            columns | {"start": origins + starts, "end": origins + ends}
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for chunk in split_batches(batches, _ARRAY_BYTES)
            for row in chunk.to_pylist()
        )
        buffer, buffer_bytes = [], 0
        for _, shard_rows in groupby(rows, itemgetter("shard")):
            shard_rows = list(shard_rows)
            shard_bytes = sum(len(row["text"]) for row in shard_rows)
            if buffer and buffer_bytes + shard_bytes > _ARRAY_BYTES:
                yield search_excerpts(buffer)
                buffer, buffer_bytes = [], 0
            buffer += shard_rows
            buffer_bytes += shard_bytes
        if buffer:
            yield search_excerpts(buffer)

    by_shard = excerpts.repartition("shard").sortWithinPartitions("shard")
    return by_shard.mapInArrow(
        search_partition, "id_hash long, text_hash long, start long, end long"
    )


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge_intervals(sorted_spans: list[dict]) -> list[dict]:
        merged = []
        for span in sorted_spans:
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        return merged

    @arrow_udf("array<struct<start long, end long>>")
    def merge_spans_udf(span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [merge_intervals(row.as_py()) for row in span_lists], pa.list_(_SPAN_TYPE)
        )

    return merge_spans_udf(sort_array(spans))
