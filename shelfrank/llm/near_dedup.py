"""Detect near-duplicate documents with BagMinHash, using the weighted Jaccard similarity of their word shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.bag_minhash import compute_signatures, word_shingles
from shelfrank.llm.batches import (
    concat_ranges,
    splitmix64_finalize,
    split_batch_by_size,
)
from shelfrank.llm.columns import (
    DOCUMENT_KEY,
    wrap_rows,
    document_key,
    unwrap_rows,
    text_or_empty,
)
from shelfrank.llm.components import with_root
from shelfrank.llm.linking import Bands, find_similarity_components
from shelfrank.llm.scratch import scratch_tables
from shelfrank.operators.skew import broadcast_or_salted_join
from shelfrank.runtime import materialize

_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class DocumentMatching:
    """Similarity and LSH settings for near-duplicate documents. The defaults give 99.99% recall at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 6


def find_near_duplicate_clusters(
    docs: DataFrame, config: DocumentMatching = DocumentMatching()
) -> DataFrame:
    """Return one row per document with ``doc_id``, its cluster's ``class_id`` and ``class_size``, and a ``kept`` flag.

    Two texts match if their weighted Jaccard similarity (sum of minimum shingle counts over sum of maximum counts)
    meets the threshold. A cluster is a connected component; the document with the smallest id is kept and provides
    the cluster id.

    Null text is treated as empty, and all texts with no words form one cluster. A text shorter than a shingle only
    matches texts with the same words, and long texts are not truncated. Null ids sort last, ties on id are broken
    by a hash, and rows with the same id and text are treated as one document. Other columns are not read. Empty
    input produces empty output.
    """
    return _cluster_documents(docs, config).drop(*DOCUMENT_KEY)


def drop_near_duplicates(
    docs: DataFrame, config: DocumentMatching = DocumentMatching()
) -> DataFrame:
    """Keep exactly one row, with its columns unchanged, per cluster from ``find_near_duplicate_clusters``."""
    retained_keys = _cluster_documents(docs, config).where("kept").select(*DOCUMENT_KEY)
    canonical_row = F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias(
        "row"
    )
    unique_docs = (
        wrap_rows(docs, *document_key()).groupBy(*DOCUMENT_KEY).agg(canonical_row)
    )
    return unwrap_rows(
        unique_docs.join(retained_keys.hint("shuffle_hash"), DOCUMENT_KEY, "left_semi")
    )


def _cluster_documents(docs: DataFrame, config: DocumentMatching) -> DataFrame:
    keyed_docs = docs.select(
        "doc_id", *document_key(), text_or_empty().cast("binary").alias("text")
    )
    sort_key = F.struct(*DOCUMENT_KEY, "doc_id")
    with scratch_tables(docs.sparkSession) as store:
        hashed_docs = keyed_docs.withColumns(
            {"digest": F.unhex(F.sha2("text", 256)), "keys": _band_keys(config)}
        )
        members = store(hashed_docs.drop("text").dropDuplicates(DOCUMENT_KEY))
        distinct_texts = store(
            members.groupBy("digest")
            .agg(
                F.min(sort_key).alias("first"),
                F.count("*").alias("n_copies"),
                F.first("keys").alias("keys"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )

        def lookup_texts(nodes: DataFrame) -> DataFrame:
            doc_keys = materialize(
                distinct_texts.join(nodes, "node").select(
                    "node", "first.doc_order", "first.doc_hash"
                )
            )
            return (
                broadcast_or_salted_join(
                    keyed_docs, doc_keys, DOCUMENT_KEY, spread_by="doc_hash"
                )
                .select("node", "text")
                .distinct()
            )

        bands = Bands.of_arrays(distinct_texts)
        forest = find_similarity_components(
            bands,
            lookup_texts,
            lambda text: _shingle_occurrences(text, config),
            config.threshold,
        )
        node_roots = materialize(with_root(distinct_texts.drop("keys"), forest))
        clusters = materialize(
            node_roots.groupBy("root").agg(
                F.min("first").alias("head"), F.sum("n_copies").alias("class_size")
            )
        )
        clustered_docs = members.join(node_roots.join(clusters, "root"), "digest")
        cluster_id = F.col("head.doc_id").alias("class_id")
        is_canonical = (F.col("head") == sort_key).alias("kept")
        return materialize(
            clustered_docs.select(
                *DOCUMENT_KEY, "doc_id", cluster_id, "class_size", is_canonical
            )
        )


def _band_keys(config: DocumentMatching) -> Column:
    signature_size = config.n_bands * config.band_size

    @F.arrow_udf("array<long>")
    def band_keys(texts: pa.Array) -> pa.Array:
        # Short texts need as many BagMinHash points as long ones, so include the signature in each text's size.
        chunks = split_batch_by_size(
            texts, pc.binary_length(texts).to_numpy() + 8 * signature_size, _SLICE_BYTES
        )
        bag_chunks = (
            [word_shingles(text, config.shingle_words) for text in chunk.to_pylist()]
            for chunk in chunks
        )
        signatures = np.vstack(
            [compute_signatures(bags, signature_size) for bags in bag_chunks]
        ).reshape(len(texts), config.band_size, -1)
        keys = np.arange(config.n_bands, dtype=np.uint64) << 32
        for row in range(config.band_size):
            keys = splitmix64_finalize(keys + signatures[:, row])
        return pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))

    return band_keys("text")


def _shingle_occurrences(text: Column, config: DocumentMatching) -> Column:
    """Return one distinct element per shingle occurrence, so set Jaccard equals the multisets' weighted Jaccard."""

    @F.arrow_udf("array<long>")
    def expand_occurrences(texts: pa.Array) -> pa.Array:
        bags = (word_shingles(text.as_py(), config.shingle_words) for text in texts)
        return pa.array(
            [concat_ranges(bag.elements.view(np.int64), bag.weights) for bag in bags],
            pa.list_(pa.int64()),
        )

    return expand_occurrences(text)
