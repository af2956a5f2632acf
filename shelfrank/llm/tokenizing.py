"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfrank.llm.batches import flatten_bytes, concat_ranges, split_batch_by_size
from shelfrank.llm.columns import text_or_empty

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHED_BYTES = 64 << 20

_SLICE_BYTES = 8 << 20
_WORD_BATCH_SIZE = 256
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_pieces(
    docs: DataFrame,
    max_tokens: int = 1024,
    end_id: int = 2,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of ``max_tokens``; only the first may be shorter.

    Returns one row per ``doc_id`` and ``piece``, with ``start`` and ``length`` in tokens and ``ids`` packed as
    little-endian 32-bit integers. The tokenizer is loaded from a ``tokenizers`` JSON file, by default in
    ``$TOKENIZER_DIR``, and broadcast to the executors.

    Null or empty text yields only the end id. Long texts are not truncated. Null document ids are preserved, and
    duplicate rows each produce their own pieces. Other columns are ignored, and empty input yields empty output.
    """
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_path.read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = WordCachingEncoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        for batch in batches:
            for sub_batch in split_batch_by_size(
                batch, pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES
            ):
                ids, offsets = encoder.encode(sub_batch["text"])
                yield _split_into_pieces(
                    sub_batch["doc_id"],
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                    max_tokens,
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, n_tokens: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-n_tokens // max_tokens)
    doc_idx = np.repeat(np.arange(len(n_tokens)), n_pieces)
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    ends = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_tokens
    lengths = np.minimum(ends, max_tokens)
    buffers = [
        None,
        pa.py_buffer(np.append(0, 4 * lengths.cumsum())),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    packed_ids = pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
        pa.binary()
    )
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        ends - lengths,
        lengths,
        packed_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


class WordCachingEncoder:
    """Tokenizer wrapper that caches the token ids of each distinct word without changing the output.

    A plain byte-level tokenizer starts a new token at every space that follows a visible character, so texts can
    safely be split there. With any other kind of tokenizer, texts are not split.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_at_spaces = _supports_word_caching(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        is_word_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_at_spaces:
            # Visible characters are printable ASCII and all two-byte characters from U+00C0 onward.
            after_visible = (data[1:-1] - 0x21 < 0x5E) | (data[:-2] - 0xC3 < 0x1D)
            is_word_boundary[2:-1] = after_visible & (data[2:] == 0x20)
        is_word_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        first_word_idx = np.searchsorted(word_offsets, text_offsets)
        is_edge_word = np.zeros(len(word_offsets), bool)
        is_edge_word[first_word_idx] = is_edge_word[first_word_idx - 1] = True
        is_interior = np.zeros(len(words.dictionary), bool)
        is_interior[words.indices.to_numpy()[~is_edge_word[:-1]]] = True
        encoded = self._ids_of(words.dictionary, is_interior).take(words.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[first_word_idx]

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _ids_of(self, words: pa.Array, is_interior: np.ndarray) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > MAX_CACHED_BYTES:
            self._forget()
        matches = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        interior_misses = np.flatnonzero((cache_idx < 0) & is_interior)
        edge_misses = np.flatnonzero((cache_idx < 0) & ~is_interior)
        misses = np.append(interior_misses, edge_misses)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        encoded = self._encode_joined(words.take(interior_misses)), self._encode_each(
            words.take(edge_misses).to_pylist()
        )
        self._words, self._ids = map(
            pa.concat_arrays, ([self._words, words.take(misses)], [self._ids, *encoded])
        )
        return self._ids.take(cache_idx)

    def _encode_each(self, texts: Iterable[str]) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            [np.array(encode([text])[0].ids, np.uint32) for text in texts],
            self._ids.type,
        )

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode interior words in batches to reduce tokenizer calls; they can be concatenated in any order."""
        ids = self._encode_each(
            map("".join, batched(words.to_numpy(False), _WORD_BATCH_SIZE))
        ).values
        token_offsets = np.append(0, self._token_bytes[ids.to_numpy()].cumsum())
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_offsets, flatten_bytes(words)[1]), ids
        )


def _supports_word_caching(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", ())
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            re.fullmatch("[!-~]+", token["content"]) and not token["rstrip"]
            for token in added_tokens
        )
    )
