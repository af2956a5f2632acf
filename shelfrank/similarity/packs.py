"""Block nested-loop join for rows whose blocking keys are too frequent to shuffle on.

Shuffling by key writes a row once per key and per slice of a large block. Instead, rows are partitioned into
packs (serialized batches of bounded size) and stored once. Each cross join task reads two packs and matches their
keys in memory, so only one copy is kept on disk regardless of how many pairs are compared.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shelfrank.runtime import materialize
from shelfrank.similarity.keys import KeyGenerator
from shelfrank.similarity.sparse_rows import SparseRows, bounded_slices, concat_ranges
from shelfrank.similarity.tiles import Batches

PACK_ROWS = 32_768
PACK_BYTES = 32 << 20

# Split small tables into roughly one pack per this many rows, so they still use multiple cores.
_MIN_PACK_ROWS = 4_096
_ROW_BYTES = 192
_PAIRS_PER_BATCH = 1 << 16
_LISTED_PAIRS_PER_BATCH = 1 << 12
# Fixed overhead of a matrix multiplication, in units of its per-pair cost.
_BLOCK_COST = 16_000

BlockingKeySpecs = Sequence[Column | KeyGenerator]
PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


class Pack(NamedTuple):
    """A batch of rows with one inverted index per blocking scheme: ``key`` and ``owner`` (row index), sorted by key."""

    rows: pa.RecordBatch
    postings: list[pa.RecordBatch]


class CandidateFilter(Protocol):
    """A cheap prefilter for pairs of left and right rows that never rejects a true match."""

    # Cost of testing one explicitly listed pair, relative to one pair in a block.
    listed_cost: int

    def of_block(self, a: np.ndarray, b: np.ndarray) -> PairBatches:
        """Yield the pairs in the Cartesian product of ``a`` and ``b`` that pass the filter."""

    def of_listed(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the pairs ``(a[i], b[i])`` that pass the filter."""


def cross_join_key() -> Column:
    """Return an array with one constant blocking key, which pairs every row with every other row."""
    return F.array(F.lit(0))


def fold_keys_to_32_bits(keys: np.ndarray) -> np.ndarray:
    """XOR-fold keys to 32 bits. Collisions only add candidate pairs to filter."""
    return (keys ^ keys >> 32) & (1 << 32) - 1


def build_packs(
    materialized_df: DataFrame,
    key_specs: BlockingKeySpecs = (),
    cluster_by: Column | None = None,
    prepare: Callable[[Pack], Pack] | None = None,
) -> DataFrame:
    """Serialize rows with an ``id`` column into one pack per partition and materialize the result.

    Each of the ``key_specs`` gives the key array for one blocking scheme. They may read a ``keys`` column, which is
    then dropped. Keys can be larger than their row, so generated keys are added only after the shuffle.
    Rows with the same ``cluster_by`` value are colocated where they fit. ``prepare`` optionally enriches each pack.
    """
    named_specs = {f"keys_{i}": spec for i, spec in enumerate(key_specs)}
    generators = {
        name: spec for name, spec in named_specs.items() if not isinstance(spec, Column)
    }
    rows = materialized_df.select(
        "*",
        *(
            spec.alias(name)
            for name, spec in named_specs.items()
            if name not in generators
        ),
    ).drop("keys")
    array_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, ArrayType)
    ]
    array_cols += [
        F.arrow_udf(generator, "array<long>")("indices", "values")
        for generator in generators.values()
    ]
    row_bytes = sum(
        (8 * F.size(column).cast("long") for column in array_cols), F.lit(_ROW_BYTES)
    )
    n_rows, n_bytes = rows.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first()
    min_packs = min(
        n_rows // _MIN_PACK_ROWS + 1,
        materialized_df.sparkSession.sparkContext.defaultParallelism,
    )
    n_packs = max(
        min_packs, math.ceil(n_rows / PACK_ROWS), math.ceil(n_bytes / PACK_BYTES)
    )
    partitioned = (
        rows.repartition(n_packs, "id")
        if cluster_by is None
        else rows.repartitionByRange(n_packs, cluster_by, "id")
    )
    serialize = partial(
        _serialize_pack, key_names=list(named_specs), makers=generators, prepare=prepare
    )
    packs = partitioned.mapInArrow(serialize, "pack array<binary>")
    return materialize(packs.select(F.spark_partition_id().alias("pack_no"), "pack"))


def map_pack_pairs(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[Pack, Pack], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to every pair of packs. A self-join processes each unordered pair once, including self-pairs."""
    is_self_join = left is right

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for left_no, left_data, right_no, right_data in zip(
                *batch.columns, strict=True
            ):
                left_pack = _deserialize_pack(left_data)
                yield from func(
                    left_pack,
                    (
                        left_pack
                        if is_self_join and left_no == right_no
                        else _deserialize_pack(right_data)
                    ),
                )

    # The hint makes each task read its two packs directly from storage, avoiding a broadcast.
    pack_pairs = (
        left.toDF("left_no", "left")
        .hint("shuffle_replicate_nl")
        .crossJoin(right.toDF("right_no", "right"))
    )
    return (
        pack_pairs.where("left_no <= right_no") if is_self_join else pack_pairs
    ).mapInArrow(process_batches, schema)


def generate_candidate_pairs(
    left: Pack, right: Pack, candidate_filter: CandidateFilter
) -> PairBatches:
    """Yield bounded batches of deduplicated row index pairs that share a key and pass the filter.

    Only the cheapest blocking scheme is used, so each scheme must find all true matches on its own.
    """
    schemes = (
        _Blocks.of(*postings, candidate_filter.listed_cost)
        for postings in zip(left.postings, right.postings, strict=True)
    )
    blocks = min(schemes, key=lambda scheme: scheme.cost)
    n_right = len(right.rows)
    seen = np.zeros(len(left.rows) * n_right // 8 + 1, np.uint8)
    for a, b in coalesce_arrays(blocks.passing(candidate_filter), _PAIRS_PER_BATCH):
        pair_ids = (a * n_right + b)[a < b] if left is right else a * n_right + b
        pair_ids = np.sort(pair_ids[seen[pair_ids >> 3] >> (pair_ids & 7) & 1 == 0])
        pair_ids = pair_ids[np.diff(pair_ids, prepend=-1) > 0]
        np.bitwise_or.at(seen, pair_ids >> 3, (1 << (pair_ids & 7)).astype(np.uint8))
        yield np.divmod(pair_ids, n_right)


def coalesce_arrays(
    chunks: Iterable[tuple[np.ndarray, ...]], min_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate tuples of equal-length arrays into batches of at least ``min_size``. The last may be smaller."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        if len(chunk[0]):
            buffer.append(chunk)
            n_buffered += len(chunk[0])
        if n_buffered >= min_size:
            yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
            buffer, n_buffered = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer, strict=True)))


def chunk_indices(indices: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    """Split ``indices`` into chunks of at most ``chunk_size``."""
    return (
        indices[start : start + chunk_size]
        for start in range(0, len(indices), chunk_size)
    )


class _Blocks(NamedTuple):
    """One block per key shared by two packs. Three offsets into ``owners`` delimit its left and then its right rows."""

    owners: np.ndarray
    large: np.ndarray
    small: np.ndarray
    cost: int

    @classmethod
    def of(
        cls, left: pa.RecordBatch, right: pa.RecordBatch, listed_cost: int
    ) -> "_Blocks":
        encoded_postings = [
            (postings["key"].to_numpy().astype(np.int64) * 2 + side) << 30
            | postings["owner"].to_numpy()
            for side, postings in enumerate((left, right))
        ]
        merged = np.sort(np.concatenate(encoded_postings), kind="stable")
        key_and_side = merged >> 30
        run_offsets = np.flatnonzero(np.diff(key_and_side, prepend=-1, append=-1))
        run_values = key_and_side[run_offsets[:-1]]
        bounds = run_offsets[
            np.flatnonzero(run_values[:-1] ^ run_values[1:] == 1)[:, None]
            + np.arange(3)
        ]
        n_pairs = np.diff(bounds).prod(axis=1)
        pairwise_costs = n_pairs * listed_cost
        matmul_costs = n_pairs + _BLOCK_COST
        is_large = pairwise_costs > matmul_costs
        return cls(
            merged & (1 << 30) - 1,
            bounds[is_large],
            bounds[~is_large],
            np.minimum(pairwise_costs, matmul_costs).sum(),
        )

    def passing(self, candidate_filter: CandidateFilter) -> PairBatches:
        for start, middle, stop in self.large.tolist():
            yield from candidate_filter.of_block(
                self.owners[start:middle], self.owners[middle:stop]
            )
        n_left, n_right = np.diff(self.small).T
        for chunk in bounded_slices(n_left * n_right, _LISTED_PAIRS_PER_BATCH):
            n_candidates = np.repeat(n_right[chunk], n_left[chunk])
            a = np.repeat(
                self.owners[concat_ranges(self.small[chunk, 0], n_left[chunk])],
                n_candidates,
            )
            b = self.owners[
                concat_ranges(
                    np.repeat(self.small[chunk, 1], n_left[chunk]), n_candidates
                )
            ]
            mask = candidate_filter.of_listed(a, b)
            yield a[mask], b[mask]


def _serialize_pack(
    batches: Batches,
    key_names: list[str],
    makers: dict[str, KeyGenerator],
    prepare: Callable[[Pack], Pack] | None,
) -> Batches:
    for name, generator in makers.items():
        batches = [
            batch.append_column(name, generator(batch["indices"], batch["values"]))
            for batch in batches
        ]
    if batches := list(batches):
        rows = pa.concat_batches(batches)
        pack = Pack(
            rows.drop_columns(key_names),
            [_build_postings(SparseRows.of(rows[name])) for name in key_names],
        )
        rows, postings = prepare(pack) if prepare else pack
        yield pa.record_batch(
            {"pack": [list(map(_serialize_batch, [rows, *postings]))]}
        )


def _build_postings(keys: SparseRows) -> pa.RecordBatch:
    sorted_keys, row_indices = np.divmod(
        np.sort(fold_keys_to_32_bits(keys.indices) << 30 | keys.owners), 1 << 30
    )
    return pa.record_batch(
        {
            "key": sorted_keys.astype(np.uint32),
            "owner": row_indices.astype(np.min_scalar_type(len(keys.sizes))),
        }
    )


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_pack(parts: pa.ListScalar) -> Pack:
    rows, *postings = (
        pa.ipc.open_stream(part.as_buffer()).read_next_batch() for part in parts
    )
    return Pack(rows, postings)
