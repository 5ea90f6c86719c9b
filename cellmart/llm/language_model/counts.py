"""Aggregate n-gram counts across blocks and return to each block the totals for its n-grams.

A block sends each shard one request with its n-gram keys and local counts, and receives the totals
in the same order. Keys are hashes, so shards are balanced, and hot keys cause no skew because an
n-gram has at most one entry per block. Requests are sorted, delta-encoded and compressed, which
reduces the shuffle to about four bytes per n-gram.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

from cellmart.llm.language_model.ngrams import NGrams
from cellmart.llm.tasks import lengths_to_offsets

REQUEST_SCHEMA = "block long, length int, shard int, keys binary, counts binary"
RESPONSE_SCHEMA = (
    "block long, length int, shard int, counts binary, tokens long, types long"
)

# The key of a multi-word n-gram has a collision probability of about 2 ** -SPARE_BITS.
SPARE_BITS = 21


@dataclass(frozen=True)
class KeySpace:
    """Key derivation and shard assignment for a corpus of a given size."""

    corpus_tokens: int
    shards: int

    def keys_of(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and shard ids for n-grams of one length. Unigrams keep all 64 bits."""
        bits = (
            64 if length == 1 else min(64, self.corpus_tokens.bit_length() + SPARE_BITS)
        )
        keys = hashes >> np.uint64(64 - bits)
        return keys, (keys // np.uint64((2**bits - 1) // self.shards)).view(np.int64)


def build_count_requests(
    block_id: int, ngrams: NGrams, key_space: KeySpace
) -> Iterator[tuple]:
    """Yield a block's count requests as rows of ``REQUEST_SCHEMA``."""
    for length, order in enumerate(ngrams.orders, 1):
        (keys, shards), counts = (
            key_space.keys_of(ngrams.hashes[order], length),
            ngrams.counts[order],
        )
        starts = np.flatnonzero(np.diff(shards, prepend=-1)).tolist()
        for start, end in pairwise([*starts, len(keys)]):
            message = delta_encode(keys[start:end]), pack(counts[start:end])
            yield block_id, length, int(shards[start]), *message


def answer_requests(requests: pa.Table) -> pa.Table:
    """Sum a shard's counts by key and return one response per request.

    Only the first response carries the shard's token and type totals.
    """
    keys = [delta_decode(message.as_py()) for message in requests["keys"]]
    offsets = lengths_to_offsets([len(request_keys) for request_keys in keys])
    codes, unique_keys = pd.factorize(np.concatenate(keys))
    totals = np.zeros(len(unique_keys), np.uint64)
    codes_by_request = np.split(codes, offsets[1:-1])
    for request_codes, message in zip(
        codes_by_request, requests["counts"], strict=True
    ):
        np.add.at(totals, request_codes, unpack(message.as_py()))
    is_first = np.arange(len(requests)) == 0
    return pa.table(
        {
            **{name: requests[name] for name in ("block", "length", "shard")},
            "counts": [
                pack(totals[request_codes]) for request_codes in codes_by_request
            ],
            "tokens": is_first * int(totals.sum()),
            "types": is_first * int(np.count_nonzero(totals)),
        }
    )


def decode_corpus_counts(responses: pa.Table) -> np.ndarray:
    """Decode a block's responses into the count of each of its n-grams in all training texts."""
    packed_counts = responses.sort_by(
        [("length", "ascending"), ("shard", "ascending")]
    )["counts"]
    empty_ngram_count = np.zeros(1, np.uint64)
    return np.concatenate(
        [empty_ngram_count, *map(unpack, packed_counts.to_pylist())]
    ).view(np.int64)


def pack(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes, least significant first, and compress them."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = ((values >> 8 * i).astype(np.uint8).tobytes() for i in range(width))
    return bytes([width]) + zstandard.compress(b"".join(planes), 1)


def unpack(message: bytes) -> np.ndarray:
    """Decode the output of ``pack``."""
    planes = np.frombuffer(zstandard.decompress(message[1:]), np.uint8).reshape(
        message[0], -1
    )
    return sum(plane.astype(np.uint64) << 8 * i for i, plane in enumerate(planes))


def delta_encode(values: np.ndarray) -> bytes:
    """Pack ascending integers as the differences between consecutive values."""
    return pack(np.diff(values, prepend=np.uint64(0)))


def delta_decode(message: bytes) -> np.ndarray:
    """Decode the output of ``delta_encode``."""
    return np.cumsum(unpack(message))
