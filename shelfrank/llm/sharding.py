"""Assignment of documents to size-bounded shards with extendible hashing. Uses only Spark built-ins."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.columns import wrap_rows, unwrap_rows, text_or_empty
from shelfrank.llm.numbering import with_row_number
from shelfrank.operators.skew import repartition_by_keys, broadcast_or_salted_join
from shelfrank.runtime import materialize
from shelfrank.sources.outputs import Output

HASH_BITS = 63
MAX_LEVEL_BITS = 16

_DIRECTORY_ENTRY_COLUMNS = ["depth", "bucket_bytes"]


def assign_shards(docs: DataFrame, max_bytes: int = 16 << 20) -> DataFrame:
    """Add each row's ``shard``, the shard's local ``depth`` and ``shard_bytes``, and the row's ``n_bytes``.

    Rows are hashed by ID and text, and sized by the UTF-8 length of the text. All rows start in one bucket, and only
    buckets larger than ``max_bytes`` are split, on the next hash bit. Shards are named by hash prefix, e.g. ``h0110``,
    so adding documents never reassigns rows of a shard that still fits, and input partitioning has no effect.

    Null and empty texts have size zero, and null IDs are hashed like any other. A text larger than the limit gets its
    own shard, the only case where a shard exceeds the limit. Duplicate rows share a hash, so if they do not fit in
    one shard they go to overflow pages ``h0110-0``, ``h0110-1`` and so on. Output columns overwrite input columns of
    the same name. Empty input returns an empty DataFrame.
    """
    if max_bytes < 1:
        raise ValueError("A shard must hold at least one byte.")
    hash_code = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)
    rows = wrap_rows(
        docs,
        hash_code.alias("code"),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
    )
    levels = _build_directory(materialize(rows.drop("row")), max_bytes)

    assigned = rows.withColumn("entry", F.lit(None))
    for bits, entries in levels.items():
        lookup = entries.select(
            "cell", F.struct(*_DIRECTORY_ENTRY_COLUMNS).alias("found")
        )
        assigned = broadcast_or_salted_join(
            assigned.withColumn("cell", _hash_prefix(F.lit(bits))),
            lookup,
            ["cell"],
            "code",
            how="left",
        )
        assigned = assigned.withColumn("entry", F.coalesce("entry", "found")).drop(
            "cell", "found"
        )
    assigned = assigned.select("*", "entry.*").drop("entry")
    shard_name = F.concat(
        F.lit("h"),
        F.substring(F.lpad(F.bin("code"), HASH_BITS, "0"), 1, F.col("depth")),
    )
    assigned = assigned.withColumns(
        {"shard": shard_name, "shard_bytes": F.col("bucket_bytes")}
    )

    is_oversized = F.col("bucket_bytes") > max_bytes
    if not reduce(DataFrame.unionByName, levels.values()).where(is_oversized).isEmpty():
        assigned = assigned.where(~is_oversized).unionByName(
            _assign_overflow_pages(materialize(assigned.where(is_oversized)), max_bytes)
        )
    return unwrap_rows(assigned, "n_bytes", "shard", "depth", "shard_bytes")


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write one Parquet file per shard as the next version of ``output_dir`` and read the result back."""
    spark = sharded.sparkSession
    writer = (
        repartition_by_keys(sharded, "shard")
        .sortWithinPartitions("shard", "doc_id")
        .write.partitionBy("shard")
    )
    return spark.read.schema(sharded.schema).parquet(
        Output(spark, output_dir).replace(writer.parquet)
    )


def _hash_prefix(bits: Column) -> Column:
    return F.call_function("shiftright", F.col("code"), HASH_BITS - bits)


def _build_directory(sizes: DataFrame, max_bytes: int) -> dict[int, DataFrame]:
    """Build a multilevel directory: for each prefix length, the bucket of every ``cell`` resolved at that level.

    Deeper levels cover only the cells that are still oversized, so one deep split does not double the directory.
    """
    levels, bits = {}, 0
    largest_cell_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    while largest_cell_bytes is not None:
        previous_bits = bits
        bits = min(
            bits
            + min((largest_cell_bytes // max_bytes).bit_length() + 4, MAX_LEVEL_BITS),
            HASH_BITS,
        )
        cells = materialize(_split_buckets(sizes, previous_bits, bits, max_bytes))
        levels[bits] = cells.where(F.col("depth").isNotNull())
        oversized = cells.where(F.col("depth").isNull())
        largest_cell_bytes = oversized.agg(F.max("cell_bytes")).first()[0]
        if largest_cell_bytes is not None:
            sizes_with_cell = sizes.withColumn("cell", _hash_prefix(F.lit(bits)))
            sizes = materialize(
                broadcast_or_salted_join(
                    sizes_with_cell, oversized.select("cell"), ["cell"], "code"
                ).drop("cell")
            )
    return levels


def _split_buckets(
    sizes: DataFrame, from_bits: int, to_bits: int, max_bytes: int
) -> DataFrame:
    """For each ``to_bits``-bit cell, find the shallowest enclosing bucket that fits or has a single hash, if any."""
    cells = sizes.groupBy(_hash_prefix(F.lit(to_bits)).alias("cell")).agg(
        F.sum("n_bytes").alias("cell_bytes"),
        F.min("code").alias("code"),
        F.max("code").alias("last_code"),
    )
    candidates = cells.withColumn(
        "depth", F.explode(F.sequence(F.lit(from_bits), F.lit(to_bits)))
    )
    bucket_window = Window.partitionBy("depth", _hash_prefix(F.col("depth")))
    candidates = candidates.withColumns(
        {
            "bucket_bytes": F.sum("cell_bytes").over(bucket_window),
            "one_hash": F.min("code").over(bucket_window)
            == F.max("last_code").over(bucket_window),
        }
    )
    is_leaf = (F.col("bucket_bytes") <= max_bytes) | F.col("one_hash")
    leaves = candidates.groupBy("cell", "cell_bytes").agg(
        F.min(F.when(is_leaf, F.struct(*_DIRECTORY_ENTRY_COLUMNS))).alias("entry")
    )
    return leaves.select("cell", "cell_bytes", "entry.*")


def _assign_overflow_pages(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Split the rows of oversized single-hash buckets into overflow pages."""
    numbered = with_row_number(
        rows, "code", F.xxhash64(F.to_json("row")), F.monotonically_increasing_id()
    )
    first_row_numbers = materialize(
        numbered.groupBy("code").agg(F.min("row_no").alias("first_no"))
    )
    rows_per_page = F.greatest(F.floor(max_bytes / F.col("n_bytes")), F.lit(1))
    page = F.floor((F.col("row_no") - F.col("first_no")) / rows_per_page)
    page_bytes = rows_per_page * F.col("n_bytes")
    paged = broadcast_or_salted_join(
        numbered, first_row_numbers, ["code"], spread_by="row_no"
    ).withColumns(
        {
            "shard": F.concat_ws("-", "shard", page.cast("string")),
            "shard_bytes": F.least(
                page_bytes, F.col("bucket_bytes") - page * page_bytes
            ),
        }
    )
    return paged.select(*rows.columns)
