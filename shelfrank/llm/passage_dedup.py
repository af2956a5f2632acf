"""Exact substring deduplication of a corpus using suffix arrays.

A single suffix array over the whole corpus would not fit in one task. Instead, windows are partitioned by anchor,
a short substring of the window, so identical windows are co-located. One suffix array is then built per anchor over
the surrounding text segments. Hashes are used only for partitioning; equality is checked on the raw bytes.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.batches import flatten_bytes, split_batch_by_size
from shelfrank.llm.columns import (
    DOCUMENT_KEY,
    wrap_rows,
    document_key,
    let,
    unwrap_rows,
    text_or_empty,
)
from shelfrank.llm.key_counts import find_duplicate_keys
from shelfrank.llm.scratch import Store, scratch_tables
from shelfrank.llm.windows import Runs, find_anchored_runs, find_first_occurrences
from shelfrank.operators.skew import repartition_by_keys, broadcast_or_salted_join
from shelfrank.runtime import materialize

ANCHOR_BYTES = 32
MAX_WINDOW = 4096
MAX_INDEX_BYTES = 8192
PIECE_BYTES = 1 << 18

_HASH_BATCH_BYTES = 1 << 16
_INDEX_BATCH_BYTES = 1 << 18
_POSITION_COLUMNS = [*DOCUMENT_KEY, "offset"]
_POSITION_SCHEMA = "doc_order long, doc_hash long, offset long"
_RUN_COLUMNS = ["key", "start", "n_windows", "n_anchors"]


def dedup_passages(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` UTF-8 bytes that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by offset. Substrings may overlap, never span documents, and are
    matched against the original input. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal byte ranges, end
    exclusive) and ``kept_bytes`` to every row. ``text`` is replaced with the retained bytes, using U+FFFD for
    partially removed characters. Output columns overwrite input columns of the same name.

    Null text is treated as empty and stays null. Long texts are processed in full, in overlapping chunks. Null IDs
    sort last, ties on ID are broken by hash, and rows with the same ID and text are treated as one document and get
    the same result. Empty input returns an empty DataFrame.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"The window must be between 1 and {MAX_WINDOW} bytes.")
    anchor_sizes = sorted({min(ANCHOR_BYTES, (window + 1) // 2), window})
    with scratch_tables(docs.sparkSession) as store:
        deltas = _duplicate_window_deltas(
            _chunk_documents(docs, window), window, anchor_sizes, store
        )
        edges = (
            deltas.groupBy(*DOCUMENT_KEY, "at")
            .agg(F.sum("step").alias("step"))
            .where(F.col("step") != 0)
        )
        edges = materialize(
            edges.groupBy(*DOCUMENT_KEY).agg(
                F.sort_array(F.collect_list("at")).alias("edges")
            )
        )
    return _remove_duplicate_spans(
        wrap_rows(docs, *document_key()).join(
            edges.hint("shuffle_hash"), DOCUMENT_KEY, "left"
        ),
        window,
    )


def _chunk_documents(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into size-bounded chunks that overlap so that each window falls in exactly one chunk."""

    def split_into_chunks(data: Column) -> Column:
        def extract_chunk(offset: Column) -> Column:
            chunk = F.substring(data, offset + 1, PIECE_BYTES + window - 1)
            return F.struct(offset.cast("long").alias("offset"), chunk.alias("data"))

        offsets = F.sequence(F.lit(0), F.length(data) - window, F.lit(PIECE_BYTES))
        return F.when(F.length(data) >= window, F.transform(offsets, extract_chunk))

    keyed_docs = docs.select(*document_key(), "text")
    return keyed_docs.select(
        *DOCUMENT_KEY, F.inline(let(text_or_empty().cast("binary"), split_into_chunks))
    )


def _duplicate_window_deltas(
    chunks: DataFrame, window: int, anchor_sizes: Sequence[int], store: Store
) -> DataFrame:
    """Return ``(document, at, step)`` deltas whose running sum is 1 where a duplicate window starts and 0 elsewhere.

    A window with a repeated anchor is a duplicate unless the suffix array shows it is the first occurrence. Identical
    segments are indexed once, at their earliest position. An anchor with too many distinct segments for one index
    (a hot key, such as a common phrase) is split by recursing on those segments with the next, longer anchor size.
    """
    candidates = _find_candidate_runs(chunks, window, anchor_sizes[0], store)
    segments = store(_distinct_segments(chunks, candidates, window))
    # Most candidate runs end where the next one starts, so those boundaries need no delta.
    starts = F.col("runs.start")
    ends = F.transform("runs", lambda run: run.start + run.n_windows)
    outer_bounds = (
        F.sort_array(F.array_except(*pair)) for pair in ((starts, ends), (ends, starts))
    )
    merged_runs = candidates.select(
        *_POSITION_COLUMNS, F.inline(F.arrays_zip(*outer_bounds)).alias("start", "end")
    )
    deltas = _runs_to_deltas(
        merged_runs.withColumn("n_windows", F.col("end") - F.col("start")), +1
    )

    if anchor_sizes[1:]:
        key_sizes = segments.groupBy("key").agg(F.sum("n_bytes").alias("n_bytes"))
        hot_keys = materialize(
            key_sizes.where(F.col("n_bytes") > MAX_INDEX_BYTES).select(
                "key", F.lit(True).alias("crowded")
            )
        )
        if not hot_keys.isEmpty():
            segments = broadcast_or_salted_join(
                segments, hot_keys, ["key"], spread_by="data", how="left"
            )
            hot_segments = store(
                repartition_by_keys(
                    segments.where("crowded").select(*_POSITION_COLUMNS, "data"),
                    *_POSITION_COLUMNS,
                )
            )
            all_windows = hot_segments.withColumns(
                {"start": F.lit(0), "n_windows": F.length("data") - window + 1}
            )
            deltas = deltas.union(_runs_to_deltas(all_windows, -1)).union(
                _duplicate_window_deltas(hot_segments, window, anchor_sizes[1:], store)
            )
            segments = segments.where(F.col("crowded").isNull())
    return deltas.union(
        _runs_to_deltas(store(_find_first_windows(segments, window)), -1)
    )


def _runs_to_deltas(runs: DataFrame, sign: int) -> DataFrame:
    start = F.col("offset") + F.col("start")
    boundary_deltas = F.create_map(
        start, F.lit(sign), start + F.col("n_windows"), F.lit(-sign)
    )
    return runs.select(*DOCUMENT_KEY, F.explode(boundary_deltas).alias("at", "step"))


def _runs_to_record_batch(texts: pa.StructArray, runs: Runs) -> pa.RecordBatch:
    positions = {name: texts.field(name).take(runs.text) for name in _POSITION_COLUMNS}
    return pa.record_batch(
        positions | {"start": runs.start, "n_windows": runs.n_windows}
    )


def _find_candidate_runs(
    chunks: DataFrame, window: int, anchor_size: int, store: Store
) -> DataFrame:
    """Return each chunk's ``runs`` of windows whose anchor occurs more than once, without shuffling any text."""

    def compute_anchored_runs(chunk_batch: pa.RecordBatch) -> pa.RecordBatch:
        runs, key, n_anchors = find_anchored_runs(
            *flatten_bytes(chunk_batch["data"]), window, anchor_size
        )
        bounds = np.searchsorted(runs.text, np.arange(len(chunk_batch) + 1))
        fields = key, *(
            values.astype(np.int32)
            for values in (runs.start, runs.n_windows, n_anchors)
        )
        list_arrays = [pa.ListArray.from_arrays(bounds, field) for field in fields]
        return pa.record_batch(
            [*chunk_batch.select(_POSITION_COLUMNS).columns, *list_arrays],
            [*_POSITION_COLUMNS, *_RUN_COLUMNS],
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sub_batches = split_batch_by_size(
                batch, pc.binary_length(batch["data"]).to_numpy(), _HASH_BATCH_BYTES
            )
            yield pa.concat_batches(list(map(compute_anchored_runs, sub_batches)))

    schema = f"{_POSITION_SCHEMA}, key array<long>, start array<int>, n_windows array<int>, n_anchors array<int>"
    with scratch_tables(chunks.sparkSession) as temp_store:
        chunk_runs = temp_store(chunks.mapInArrow(process_batches, schema))
        runs = chunk_runs.select("*", F.posexplode("key").alias("run_no", "own_key"))
        runs = runs.select(
            *_POSITION_COLUMNS,
            *(F.col(name)[F.col("run_no")].alias(name) for name in _RUN_COLUMNS),
        )
        periodic_keys = F.filter(
            "key", lambda _, run_no: F.col("n_anchors")[run_no] > 1
        )
        keys_to_count = F.when(
            F.array_max("n_anchors") > 1, F.concat("key", periodic_keys)
        ).otherwise(F.col("key"))
        duplicate_keys = temp_store(
            find_duplicate_keys(chunk_runs.select(keys_to_count.alias("keys"))).select(
                "key"
            )
        )
        candidates = runs.join(duplicate_keys.hint("shuffle_hash"), "key", "left_semi")
        return store(
            candidates.groupBy(*_POSITION_COLUMNS).agg(
                F.collect_set(F.struct(*_RUN_COLUMNS)).alias("runs")
            )
        )


def _distinct_segments(
    chunks: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Extract the segment covered by each candidate run and deduplicate, keeping the earliest position."""

    def extract_segments(data: Column) -> Column:
        def attach_segment(run: Column) -> Column:
            return run.withField(
                "data", F.substring(data, run.start + 1, run.n_windows + (window - 1))
            )

        return F.transform("runs", attach_segment)

    segments = chunks.join(candidates.hint("shuffle_hash"), _POSITION_COLUMNS).select(
        *_POSITION_COLUMNS, F.inline(let(F.col("data"), extract_segments))
    )
    position = F.struct(
        *DOCUMENT_KEY, (F.col("offset") + F.col("start")).alias("offset")
    )
    first_occurrences = segments.groupBy("key", "n_anchors", "data").agg(
        F.min(position).alias("place")
    )
    return first_occurrences.select(
        "key", "n_anchors", "place.*", "data", F.length("data").alias("n_bytes")
    )


def _find_first_windows(segments: DataFrame, window: int) -> DataFrame:
    """Return the runs of windows that are first occurrences, using one suffix array per anchor."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # After segment deduplication, many anchors occur only once and need no suffix array.
            is_shared = batch["n_anchors"].to_numpy() > 1
            singletons = batch["segments"].filter(~is_shared).flatten()
            batch = batch.filter(is_shared)
            n_windows = np.diff(flatten_bytes(singletons.field("data"))[1]) - window + 1
            yield _runs_to_record_batch(
                singletons,
                Runs(np.arange(len(singletons)), np.zeros_like(n_windows), n_windows),
            )
            for groups in split_batch_by_size(
                batch["segments"], batch["n_bytes"].to_numpy(), _INDEX_BATCH_BYTES
            ):
                texts = groups.flatten()
                starts = groups.offsets.to_numpy()
                yield _runs_to_record_batch(
                    texts,
                    find_first_occurrences(
                        *flatten_bytes(texts.field("data")), starts - starts[0], window
                    ),
                )

    sorted_segments = F.sort_array(
        F.collect_list(F.struct(*_POSITION_COLUMNS, "data"))
    ).alias("segments")
    totals = (F.sum(name).alias(name) for name in ("n_bytes", "n_anchors"))
    groups = (
        repartition_by_keys(segments, "key")
        .groupBy("key")
        .agg(sorted_segments, *totals)
    )
    # Sort by size, since suffix arrays built in one batch take as many iterations as the longest one.
    return groups.sortWithinPartitions("n_bytes").mapInArrow(
        index_batches, f"{_POSITION_SCHEMA}, start long, n_windows long"
    )


def _remove_duplicate_spans(docs: DataFrame, window: int) -> DataFrame:
    """Remove spans from wrapped rows, where ``edges`` alternately opens and closes runs of duplicate window starts."""
    edges, cuts = F.col("edges"), F.col("cuts")

    def is_outer_edge(edge: Column, i: Column) -> Column:
        overlaps = F.when(i % 2 == 0, edge <= F.get(edges, i - 1)).otherwise(
            edge >= F.get(edges, i + 1)
        )
        return ~F.coalesce(overlaps, F.lit(False))

    def bounds_to_spans(bounds: Column) -> Column:
        starts = F.filter(bounds, lambda _, i: i % 2 == 0)
        ends = F.filter(bounds, lambda _, i: i % 2 == 1)
        return F.arrays_zip(starts.alias("start"), ends.alias("end"))

    def extract_retained_parts(data: Column) -> Column:
        gaps = bounds_to_spans(
            F.concat(
                F.array(F.lit(0)), cuts.cast("array<int>"), F.array(F.length(data))
            )
        )
        return F.transform(
            gaps,
            lambda gap: F.substring(data, gap.start + 1, gap.end - gap.start).cast(
                "string"
            ),
        )

    data = F.coalesce("row.text", F.lit("")).cast("binary")
    byte_edges = F.transform(
        F.coalesce(edges, F.array()), lambda edge, i: edge + i % 2 * (window - 1)
    )
    docs = (
        docs.withColumn("edges", byte_edges)
        .withColumn("cuts", F.filter(edges, is_outer_edge))
        .withColumn("parts", let(data, extract_retained_parts))
        .withColumns(
            {
                "n_bytes": F.length(data).cast("long"),
                "kept_bytes": F.concat_ws("", "parts").cast("binary"),
            }
        )
    )
    text = F.when(
        F.col("row.text").isNotNull(),
        F.concat_ws("", F.transform("parts", F.make_valid_utf8)),
    )
    n_removed = F.col("n_bytes") - F.length("kept_bytes")
    return unwrap_rows(
        docs,
        "n_bytes",
        "kept_bytes",
        n_removed=n_removed,
        removed_spans=bounds_to_spans(cuts),
        text=text,
    )
