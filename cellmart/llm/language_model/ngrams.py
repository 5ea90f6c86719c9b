"""Tokenize a block of texts and extract its distinct n-grams."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cellmart.llm.tasks import lengths_to_offsets

# Ids of the empty n-gram and of the boundary token, which ends each text and precedes the next.
EMPTY, END = 0, 1

# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """The concatenated token ids of a block of texts. Word ids are assigned in hash order."""

    tokens: np.ndarray
    # Number of tokens in each text.
    lengths: np.ndarray
    word_hashes: np.ndarray


@dataclass(frozen=True)
class NGrams:
    """Distinct n-grams, indexed by order then hash from ``EMPTY``. Token ids are unigram ids."""

    # The id range of each n-gram order, starting at order 1.
    orders: list[slice]
    # Per n-gram: the ids of its prefix (all but the last token), last token and suffix (all but
    # the first token).
    prefix: np.ndarray
    last: np.ndarray
    suffix: np.ndarray
    # A 64-bit hash that is stable across blocks, and the count in this block's training texts.
    hashes: np.ndarray
    counts: np.ndarray


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Lowercase A-Z, split on ASCII whitespace and append ``END`` to each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = word_lists.flatten().dictionary_encode()
    vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64)
    word_hashes, ranks = np.unique(hashes, return_inverse=True)

    is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    word_ids = (ranks + END + 1).astype(np.int32)[encoded.indices.to_numpy()[is_word]]
    word_hashes = np.pad(word_hashes, (END + 1, 0))
    return TokenizedTexts(
        np.insert(word_ids, offsets[1:], END), np.diff(offsets) + 1, word_hashes
    )


def list_ngrams(
    tokenized: TokenizedTexts, is_training: np.ndarray, order: int
) -> NGrams:
    """Return the distinct n-grams up to ``order``. None extends back past the previous ``END``."""
    tokens = tokenized.tokens
    vocab_size = len(tokenized.word_hashes)
    train_mask = np.repeat(is_training, tokenized.lengths)
    empty_ids = np.full(vocab_size, EMPTY, np.int32)
    word_ids = np.arange(vocab_size, dtype=np.int32)
    tables = [
        (
            empty_ids,
            word_ids,
            empty_ids,
            tokenized.word_hashes,
            np.bincount(tokens[train_mask], minlength=vocab_size),
        )
    ]
    offsets = [END, vocab_size]

    # Per position: the id and hash of the n-gram that ends there, and whether it is valid.
    token_hashes = tokenized.word_hashes[tokens]
    ngram_ids = tokens.copy()
    hashes = token_hashes
    is_valid = np.ones(len(tokens), bool)
    for length in range(2, order + 1):
        if length > 2:
            is_valid &= np.roll(tokens, length - 2) != END
        prefix_hashes = np.roll(hashes, 1) * _HASH_MULTIPLIER
        hashes = (
            prefix_hashes ^ prefix_hashes >> np.uint64(32)
        ) * _HASH_MULTIPLIER + token_hashes
        positions, is_first = _argsort_hashes(hashes, is_valid)
        first_pos = positions[is_first]
        ranks = np.cumsum(is_first, dtype=np.int32) - 1
        counts = np.bincount(ranks[train_mask[positions]], minlength=len(first_pos))
        tables.append(
            (
                ngram_ids[first_pos - 1],
                tokens[first_pos],
                ngram_ids[first_pos],
                hashes[first_pos],
                counts,
            )
        )
        ngram_ids[positions] = offsets[-1] + ranks
        offsets.append(offsets[-1] + len(first_pos))
    orders = [slice(start, end) for start, end in pairwise(offsets)]
    return NGrams(orders, *map(np.concatenate, zip(*tables, strict=True)))


def _argsort_hashes(
    hashes: np.ndarray, is_valid: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the valid positions sorted by hash, and a mask of each hash's first occurrence.

    The position is packed into the low bits, since sorting values is much faster than argsort.
    """
    bits = np.uint64(len(hashes).bit_length())
    packed = np.sort(
        (hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64))[is_valid]
    )
    high_bits = packed >> bits
    is_first = np.ones(len(packed), bool)
    is_first[1:] = high_bits[1:] != high_bits[:-1]
    return (packed ^ high_bits << bits).view(np.int64), is_first
