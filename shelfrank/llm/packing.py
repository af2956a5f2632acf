"""Bin-pack document pieces into fixed-capacity training sequences."""

from collections import Counter
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columns import wrap_rows, unwrap_rows
from shelfrank.llm.numbering import with_row_number
from shelfrank.llm.packing_plan import Pattern, plan_sequences
from shelfrank.llm.scratch import scratch_tables
from shelfrank.llm.tokenizing import tokenize_pieces
from shelfrank.runtime import create_small_df, materialize

_SLOT_SCHEMA = "slot_length long, first_no long, n_pieces long, first_sequence long, per_sequence long, first_offset long"


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece of ``length`` tokens a ``sequence_id`` and an ``offset``, both zero-based with no gaps.

    The whole corpus is solved as one bin-packing problem. Only the length histogram (at most ``capacity`` entries)
    is collected to the driver and packed, using dominance reduction and best fit. Pieces are then numbered across
    the cluster, ordered by length and then by hash, and each piece's position is derived from its row number.

    Duplicate rows are separate pieces, and nulls in other columns are allowed. Rows whose length is null, below 1
    or above the capacity cannot be packed and get nulls. Output columns overwrite input columns with the same
    names. Empty input produces empty output.
    """
    spark = pieces.sparkSession
    length = F.col("length")
    with scratch_tables(spark) as store:
        wrapped_pieces = store(
            wrap_rows(
                pieces,
                F.when(length.between(1, capacity), length)
                .cast("long")
                .alias("length"),
            )
        )
        histogram = dict(
            wrapped_pieces.where(length.isNotNull()).groupBy("length").count().collect()
        )
        ranked = with_row_number(
            wrapped_pieces,
            length.asc_nulls_last(),
            F.xxhash64(F.to_json("row")),
            F.monotonically_increasing_id(),
        )

    # Each length adds at most three patterns to a plan, so this table's size is bounded by the capacity.
    slots = materialize(
        create_small_df(
            spark, _build_slots(plan_sequences(histogram, capacity)), _SLOT_SCHEMA
        )
    )
    index_in_slot = F.col("row_no") - F.col("first_no")
    join_condition = (length == F.col("slot_length")) & index_in_slot.between(
        0, F.col("n_pieces") - 1
    )
    return unwrap_rows(
        ranked.join(F.broadcast(slots), join_condition, "left"),
        sequence_id=F.col("first_sequence")
        + F.floor(index_in_slot / F.col("per_sequence")),
        offset=F.col("first_offset") + index_in_slot % F.col("per_sequence") * length,
    )


def packing_layout(docs: DataFrame, capacity: int = 1024, **options) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with their checksum, ``ids_crc32``."""
    pieces = tokenize_pieces(docs, capacity, **options)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    ).alias("ids")
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        ids,
        F.expr("pieces.doc_id as doc_ids"),
        F.expr("pieces.offset as offsets"),
    )


def _build_slots(plan: Counter[Pattern]) -> list[dict]:
    """Build one slot per run of equal lengths in a pattern, mapping piece row numbers to sequences and offsets."""
    slots, first_sequence = [], 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, run in groupby(pattern):
            per_sequence = len(list(run))
            placement = {
                "first_sequence": first_sequence,
                "per_sequence": per_sequence,
                "first_offset": offset,
            }
            slots.append(
                {"slot_length": length, "n_pieces": per_sequence * n_sequences}
                | placement
            )
            offset += per_sequence * length
        first_sequence += n_sequences

    first_no = 0
    for slot in sorted(slots, key=lambda slot: slot["slot_length"]):
        slot["first_no"], first_no = first_no, first_no + slot["n_pieces"]
    return slots
