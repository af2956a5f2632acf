"""Character shingles and MinHash bands for lines, using Spark built-ins or NumPy (several times faster).

Shingles are hashed once onto a hash ring. Each band starts at its own ring offset and takes the next ``band_size``
hashes, so two lines with similarity ``s`` share a band key with probability of about ``s ** band_size``.
Short lines have too few shingles for this and use half-size bands. A line that could match both short and long
lines gets bands of both sizes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.batches import (
    flatten_bytes,
    splitmix64_finalize,
    split_batch_by_size,
)
from shelfrank.llm.columns import let
from shelfrank.llm.linking import Bands
from shelfrank.llm.scratch import Store

SHORT_LINE_SHINGLES = 32

_CRC_MODULUS = 2**32
# Values are smaller than 2 GB, so this many bits can index the shingles of any line.
_POSITION_BITS = 30
# Maximum run of equal hashes that a band skips by direct comparison.
_MAX_DUPLICATE_LOOKAHEAD = 4
_PROBED_HASHES = 12
# The NumPy path packs a line's index within its slice above this many hash bits, so one sort orders by both.
_HASH_BITS = 48
_SLICE_BYTES = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class LineMatcher:
    """MinHash LSH matcher for near-duplicate lines. The defaults give 99% recall for pairs at the threshold."""

    threshold: float = 0.8
    shingle_chars: int = 8
    n_bands: int = 16
    band_size: int = 6

    def shingles(self, line: Column) -> Column:
        """Return the distinct hashes of a line's shingles."""
        return F.array_distinct(
            _shingle_hashes(F.encode(line, "UTF-32"), 4, self.shingle_chars, F.xxhash64)
        )

    def bands(self, lines: DataFrame, store: Store) -> Bands:
        """Compute and store the band keys for each ``node`` from its ``text``.

        Deduplicating all hashes would cost as much as computing them, so duplicates are skipped only when a band
        encounters them. Highly repetitive lines are deduplicated up front, since every band would hit duplicates.
        """
        hashes, start = F.col("hashes"), F.col("start")
        unsorted_hashes = _shingle_hashes(
            F.encode("text", "UTF-16LE"), 2, self.shingle_chars, F.crc32
        )
        ring_offsets = F.array(
            *(
                F.lit(band * _CRC_MODULUS // self.n_bands).cast("long")
                for band in range(self.n_bands)
            )
        )
        bands = (
            lines.select("node", F.sort_array(unsorted_hashes).alias("hashes"))
            .withColumn(
                "hashes",
                F.when(
                    _has_many_duplicates(hashes), F.array_distinct(hashes)
                ).otherwise(hashes),
            )
            .withColumn("size", F.explode(self._band_sizes(hashes)))
            .withColumn("mark", F.explode(ring_offsets))
        )
        # Drop bands with no hash before the next ring offset, as they would duplicate the next band's key.
        bands = _with_start_index(bands).where(
            F.get(hashes, start) < F.col("mark") + _CRC_MODULUS / self.n_bands
        )
        return Bands.of_rows(store(self._with_key(bands).select("node", "key")))

    def _band_sizes(self, hashes: Column) -> Column:
        """Return a line's one or two band sizes. A prefix of the hashes is usually enough to detect a long line."""
        full_size = F.lit(self.band_size)
        half_size = F.lit(self._half_size)
        long_line_cutoff = math.ceil(SHORT_LINE_SHINGLES / self.threshold)
        prefixes = (
            F.slice(hashes, 1, long_line_cutoff + 4),
            F.slice(hashes, 1, 2 * long_line_cutoff),
            hashes,
        )
        is_long = reduce(
            or_,
            (
                F.size(F.array_distinct(prefix)) >= long_line_cutoff
                for prefix in prefixes
            ),
        )
        needs_full_bands = F.size(F.array_distinct(hashes)) >= SHORT_LINE_SHINGLES
        return (
            F.when(is_long, F.array(full_size))
            .when(needs_full_bands, F.array(full_size, half_size))
            .otherwise(F.array(half_size))
        )

    def _with_key(self, bands: DataFrame) -> DataFrame:
        """Add ``key``, a hash of the first ``size`` distinct hashes on the ring from ``start``.

        The fast path scans the hashes by index without copying. Building a set is many times more expensive, so it
        is only a fallback for when the scan hits a long run of duplicates or could wrap all the way around the ring.
        """
        hashes, start, size = map(F.col, ("hashes", "start", "size"))
        n_hashes, positions = F.size(hashes), [start]
        for i in range(1, self.band_size):
            bands = bands.withColumn(
                f"place_{i}", _next_distinct_position(hashes, positions[-1]) % n_hashes
            )
            positions.append(F.col(f"place_{i}"))
        fast_path_key = F.xxhash64(
            *(
                F.when(size > i, F.get(hashes, position))
                for i, position in enumerate(positions)
            )
        )
        use_fast_path = positions[-1].isNotNull() & (
            n_hashes > _MAX_DUPLICATE_LOOKAHEAD * (self.band_size - 1)
        )

        nearby_hashes = F.array_distinct(
            F.slice(hashes, start + 1, _MAX_DUPLICATE_LOOKAHEAD * size)
        )
        rotated_hashes = F.array_union(F.slice(hashes, start + 1, n_hashes), hashes)
        fallback_hashes = F.when(F.size("nearby") >= size, F.col("nearby")).otherwise(
            rotated_hashes
        )
        bands = bands.withColumn("nearby", F.when(~use_fast_path, nearby_hashes))
        return bands.withColumn(
            "key",
            F.when(use_fast_path, fast_path_key).otherwise(
                F.xxhash64(F.slice(fallback_hashes, 1, size))
            ),
        )

    @property
    def _half_size(self) -> int:
        return (self.band_size + 1) // 2


def _with_start_index(bands: DataFrame) -> DataFrame:
    """Add ``start``, the number of sorted ``hashes`` below ``mark``, using a binary search in generated code."""
    n_below = F.col("below")
    bands = bands.withColumn("below", F.lit(0))
    for step in (1 << power for power in reversed(range(_POSITION_BITS))):
        is_below = F.get("hashes", n_below + (step - 1)) < F.col("mark")
        bands = bands.withColumn(
            "below", F.when(is_below, n_below + step).otherwise(n_below)
        )
    # The explode blocks predicate pushdown, so the optimizer does not inline the search into a downstream filter.
    return bands.withColumn("start", F.explode(F.array(n_below))).drop("below")


def _has_many_duplicates(hashes: Column) -> Column:
    """Check whether over a third of the leading sorted hashes are duplicates. Null if there are too few to probe."""
    duplicate_flags = (
        F.get(hashes, i) == F.get(hashes, i + 1) for i in range(_PROBED_HASHES)
    )
    return (
        sum(is_duplicate.cast("int") for is_duplicate in duplicate_flags)
        > _PROBED_HASHES // 3
    )


def _next_distinct_position(hashes: Column, position: Column) -> Column:
    """Return the index after the run of equal hashes at ``position``, or null if the run exceeds the lookahead."""
    current_hash = F.get(hashes, position)
    run_length = F.when(~F.get(hashes, position + 1).eqNullSafe(current_hash), 1)
    for offset in range(2, _MAX_DUPLICATE_LOOKAHEAD + 1):
        run_length = run_length.when(
            ~F.get(hashes, position + offset).eqNullSafe(current_hash), offset
        )
    return position + run_length


def _shingle_hashes(
    encoded: Column, unit_bytes: int, size: int, hash_fn: Callable[[Column], Column]
) -> Column:
    """Hash every window of ``size`` code units. Binary values can be sliced in constant time, unlike strings.

    Nulls cannot occur. Making that explicit lets Spark sort the hashes as primitives, which is several times faster.
    """

    def hash_windows(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1),
            F.greatest(F.length(data) - unit_bytes * size + 1, F.lit(1)),
            F.lit(unit_bytes),
        )
        return F.transform(
            starts, lambda start: hash_fn(F.substring(data, start, unit_bytes * size))
        )

    return F.coalesce(let(F.coalesce(encoded, F.lit(b"")), hash_windows), F.array())


class VectorizedLineMatcher(LineMatcher):
    """A ``LineMatcher`` that vectorizes per-character work with NumPy. Requires Python on the executors."""

    def shingles(self, line: Column) -> Column:
        @F.arrow_udf("array<long>")
        def shingles(lines: pa.Array) -> pa.Array:
            rings = (
                (line_offsets, ring & (1 << _HASH_BITS) - 1)
                for ring, line_offsets in self._rings(lines)
            )
            return pa.concat_arrays([pa.ListArray.from_arrays(*ring) for ring in rings])

        return shingles(F.make_valid_utf8(line))

    def bands(self, lines: DataFrame, store: Store) -> Bands:
        @F.arrow_udf("array<long>")
        def band_keys(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays([self._keys(*ring) for ring in self._rings(texts)])

        return Bands.of_arrays(
            store(
                lines.select("node", band_keys(F.make_valid_utf8("text")).alias("keys"))
            )
        )

    def _rings(self, lines: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each slice, yield a flat array of every line's sorted distinct hashes and the line offsets into it."""
        size = self.shingle_chars
        lines = pc.utf8_rpad(lines, size, "\n")
        for chunk in split_batch_by_size(
            lines, pc.binary_length(lines).to_numpy(), _SLICE_BYTES
        ):
            hashes = np.frombuffer(
                flatten_bytes(chunk)[0].tobytes().decode().encode("utf-32-le"), "<u4"
            ).astype(np.uint64)
            width = 1
            while step := min(width, size - width):
                mixed = hashes[:-step] * (_HASH_MULTIPLIER + 2 * width)
                hashes = (mixed ^ mixed >> 29) + hashes[step:]
                width = width + step
            line_no = np.repeat(
                np.arange(len(chunk)) << _HASH_BITS, pc.utf8_length(chunk).to_numpy()
            )
            start_line = line_no[: len(hashes)]
            end_line = line_no[size - 1 :]
            ring = np.sort(
                (
                    start_line
                    | (hashes * _HASH_MULTIPLIER >> 64 - _HASH_BITS).view(np.int64)
                )[start_line == end_line]
            )
            ring = ring[np.append(True, ring[1:] != ring[:-1])]
            yield ring, np.searchsorted(ring, np.arange(len(chunk) + 1) << _HASH_BITS)

    def _keys(self, ring: np.ndarray, line_offsets: np.ndarray) -> pa.Array:
        line_starts = line_offsets[:-1, None]
        n_shingles = np.diff(line_offsets)[:, None]
        ring_offsets = np.arange(self.n_bands) * ((1 << _HASH_BITS) // self.n_bands)
        band_starts = (
            np.searchsorted(
                ring,
                (np.arange(len(line_starts)) << _HASH_BITS)[:, None] + ring_offsets,
            )
            - line_starts
        )
        band_hashes = (
            ring[
                line_starts
                + (band_starts + np.arange(self.band_size)[:, None, None]) % n_shingles
            ]
            & (1 << _HASH_BITS) - 1
        )
        keys = (
            splitmix64_finalize(band_hashes.view(np.uint64))
            .cumsum(axis=0)
            .view(np.int64)
        )

        has_hash_in_range = np.diff(band_starts, append=n_shingles) > 0
        needs_full_bands = n_shingles >= SHORT_LINE_SHINGLES
        needs_half_bands = n_shingles * self.threshold < SHORT_LINE_SHINGLES
        key_mask = np.hstack(
            [has_hash_in_range & needs_full_bands, has_hash_in_range & needs_half_bands]
        )
        keys = np.hstack([keys[-1], keys[self._half_size - 1]])[key_mask]
        return pa.ListArray.from_arrays(
            np.append(0, key_mask.sum(axis=1).cumsum()), keys
        )
