"""Byte-level BPE encoding and decoding with a two-tier lookup.

Pre-tokens that exactly match a vocabulary entry are resolved with a minimal perfect hash. The rest
fall back to heap-based BPE merging over a linked list of bytes. Pre-tokens are deduplicated within
each batch before either tier runs.
"""

import base64
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from morrow.llm.arrays import (
    hash_slices,
    pack_bytes,
    pack_lists,
    make_struct_array,
    unpack_bytes,
    unpack_lists,
)
from morrow.llm.batches import limit_arrow_batch_size, per_text
from morrow.llm.merges import BpeMerger
from morrow.llm.perfect_hash import MinimalPerfectHash
from morrow.llm.pretokens import PreTokenizer
from morrow.session import broadcast

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"


class Tokenizer:
    """A byte-level BPE tokenizer without special tokens. A token's ID is its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.size = max(ranks.values()) + 1
        self._merger = BpeMerger(ranks)
        self._split = PreTokenizer()

        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(tokens_by_id.get, range(self.size)), pa.binary())
        token_hashes = _hash_pieces(pa.array(list(ranks), pa.binary()))
        self._slot_of = MinimalPerfectHash(token_hashes)
        self._id_in_slot = np.zeros(len(ranks), np.int32)
        self._id_in_slot[self._slot_of(token_hashes)] = list(ranks.values())

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a ``.tiktoken`` rank file, by default `DEFAULT_RANKS_FILE` in ``$TOKENIZER_DIR``.

        The file only needs to be available where the job is submitted, not on the executors.
        """
        ranks_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        lines = (
            line.rpartition(b" ")
            for line in ranks_file.read_bytes().splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, _, rank in lines})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        data, text_offsets = unpack_bytes(texts)
        piece_offsets = self._split(data, text_offsets)
        pieces = pack_bytes(data, piece_offsets).dictionary_encode()
        ids, id_offsets = unpack_lists(
            self._resolve(pieces.dictionary).take(pieces.indices)
        )
        return pack_lists(ids, id_offsets[np.searchsorted(piece_offsets, text_offsets)])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        ids, id_offsets = unpack_lists(id_lists)
        tokens = self._tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= self.size)))
        if tokens.null_count:
            raise ValueError("some ids are not in the vocabulary")
        data, token_offsets = unpack_bytes(tokens)
        return pack_bytes(data, token_offsets[id_offsets])

    def _resolve(self, pieces: pa.Array) -> pa.Array:
        """Return the token IDs for each pre-token, falling back to BPE merging on a lookup miss."""
        candidate_ids = self._id_in_slot[self._slot_of(_hash_pieces(pieces))]
        misses = np.flatnonzero(pc.not_equal(self._tokens.take(candidate_ids), pieces))
        lookup_ids = pack_lists(candidate_ids, np.arange(len(pieces) + 1))
        indices = np.arange(len(pieces))
        indices[misses] = len(pieces) + np.arange(len(misses))
        return pa.concat_arrays(
            [lookup_ids, self._merger.merge_all(pieces.take(misses))]
        ).take(indices)


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize `docs`, returning ``doc_id`` and ``token_ids`` for each input row.

    Null and empty texts produce no tokens. Invalid UTF-8 bytes are encoded as U+FFFD, and special
    token strings are encoded as ordinary text.
    """
    tokenizer_bc = broadcast(docs.sparkSession, tokenizer)
    ids = per_text(
        docs.sparkSession, lambda texts: tokenizer_bc.value.encode(texts), "array<int>"
    )
    return docs.select("doc_id", ids.alias("token_ids"))


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a new ``decoded`` column. A null list produces no bytes.

    The output is binary because a truncated token list may end in the middle of a character.
    Unknown token IDs raise an error.
    """
    limit_arrow_batch_size(encoded.sparkSession)
    tokenizer_bc = broadcast(encoded.sparkSession, tokenizer)

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return tokenizer_bc.value.decode(id_lists)

    return encoded.withColumn("decoded", decode("token_ids"))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and then decode `docs`, using one Python worker instead of two."""
    tokenizer_bc = broadcast(docs.sparkSession, tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer_bc.value.encode(texts)
        return make_struct_array(token_ids=ids, decoded=tokenizer_bc.value.decode(ids))

    result = per_text(
        docs.sparkSession, encode_and_decode, "token_ids array<int>, decoded binary"
    )
    return docs.select("doc_id", result.alias("both")).select("doc_id", "both.*")


def _hash_pieces(pieces: pa.Array) -> np.ndarray:
    data, offsets = unpack_bytes(pieces)
    return hash_slices(data, offsets[:-1], np.diff(offsets))
