"""Encode and decode text with a SentencePiece byte-pair encoding (BPE) model.

A piece sequence is a valid BPE encoding if and only if re-encoding each adjacent pair yields the
same pair. Each text has exactly one such sequence, so it can be found by backtracking instead of
merging the whole text: take the longest piece compatible with the previous one, and if there is
none, mark the position as failed and backtrack. No position is entered twice, so time is linear.
"""

import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from cellmart.llm.tasks import (
    Batches,
    slice_by_bytes,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    to_utf8_bytes,
)

SPACE_MARK = "▁"
# Per-worker cache limits for encoded words and pair compatibility checks.
CACHED_WORDS = 400_000
CACHED_PAIRS = 600_000
# Longer words are not cached: in scripts without spaces, an entire text is a single word.
CACHED_WORD_BYTES = 48

_PieceType = ModelProto.SentencePiece
_NONE = -1
_SLICE_BYTES = 2 << 20
_UNDECODABLE_BYTE = re.compile("[\udc80-\udcff]")


def encode(
    documents: DataFrame, model_path: str, *, decoded: bool = False
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows into ``(doc_id, ids)``, appending the EOS id.

    If ``decoded`` is true, add a ``decoded`` column with the round-tripped text. Null or empty text
    yields only the EOS id. Duplicate rows are preserved and other columns are ignored. The model
    file only needs to be readable on the driver.
    """
    model = _broadcast_model(documents, model_path)

    def encode_batches(batches: Batches):
        tokenizer = _load_tokenizer(model.value)
        for batch in slice_by_bytes(batches, "text", _SLICE_BYTES):
            ids = tokenizer.encode(batch["text"])
            yield [batch["doc_id"], ids] + ([tokenizer.decode(ids)] if decoded else [])

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    return map_batches(texts, encode_batches, schema)


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows into ``(doc_id, text)``.

    Null ids and control ids produce no text. Each invalid UTF-8 byte is replaced with U+FFFD.
    """
    model = _broadcast_model(encoded_df, model_path)

    def decode_batches(batches: Batches):
        tokenizer = _load_tokenizer(model.value)
        for batch in batches:
            yield [batch["doc_id"], tokenizer.decode(batch["ids"])]

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>").alias("ids")
    ids_df = encoded_df.select(F.col("doc_id").cast("long"), ids)
    return map_batches(ids_df, decode_batches, "doc_id long, text string")


class Tokenizer:
    """BPE tokenizer for Arrow arrays. Uses plain spaces in place of the model's space marker."""

    def __init__(self, model: ModelProto) -> None:
        self._end_id = model.trainer_spec.eos_id
        self._prefix = b" " if model.normalizer_spec.add_dummy_prefix else b""
        self._kinds = np.array([piece.type for piece in model.pieces], np.int8)
        self._texts = [piece.piece.replace(SPACE_MARK, " ") for piece in model.pieces]
        self._lengths = [len(text) for text in self._texts]
        vocab = {
            self._texts[i]: i
            for i in np.flatnonzero(self._kinds == _PieceType.NORMAL).tolist()
        }
        self._scores = {text: model.pieces[i].score for text, i in vocab.items()}
        self._shorter = [
            next(
                (
                    vocab[text[:n]]
                    for n in range(len(text) - 1, 0, -1)
                    if text[:n] in vocab
                ),
                _NONE,
            )
            for text in self._texts
        ]
        self._matcher = ahocorasick.Automaton()
        for text, i in vocab.items():
            self._matcher.add_word(text, (len(text) - 1, i))
        self._matcher.make_automaton()
        surfaces = [_decode_piece(piece, model.trainer_spec) for piece in model.pieces]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._byte_ids = {
            surfaces[i][0]: i
            for i in np.flatnonzero(self._kinds == _PieceType.BYTE).tolist()
        }
        self._fits = _BoundedCache(self._survive_merging, CACHED_PAIRS)
        self._word_ids = _BoundedCache(self._encode_word, CACHED_WORDS)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. Pieces never span words, so each distinct word is encoded once."""
        words, first_word_indices = self._split(texts)
        dict_encoded = words.dictionary_encode()
        packed_ids = [
            (
                self._word_ids[word]
                if len(word) <= CACHED_WORD_BYTES
                else self._encode_word(word)
            )
            for word in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        data, offsets = _get_array_buffers(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        token_offsets = offsets[first_word_indices] // 4
        ids = np.insert(data.view(np.int32), token_offsets[1:], self._end_id)
        return to_list_array(ids, token_offsets + np.arange(len(token_offsets)))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids, stripping the dummy prefix space added during encoding."""
        flat_ids = ids.flatten().to_numpy()
        data, offsets = _get_array_buffers(self._surfaces.take(flat_ids))
        piece_types = self._kinds[flat_ids]
        texts = []
        for first, last in pairwise(
            lengths_to_offsets(ids.value_lengths().to_numpy()).tolist()
        ):
            # A control token produces no text but still terminates a byte sequence.
            is_control = piece_types[first:last] == _PieceType.CONTROL
            bounds = offsets[[first, *(first + np.flatnonzero(is_control)), last]]
            text = "".join(
                _decode_utf8(data[start:end].tobytes())
                for start, end in pairwise(bounds)
            )
            if (
                self._prefix
                and text
                and piece_types[first + is_control.argmin()] == _PieceType.NORMAL
            ):
                text = text.removeprefix(" ")
            texts.append(text)
        return texts

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words, including leading spaces, and the index of each text's first word."""
        marker = SPACE_MARK.encode()
        normalized = [
            text and self._prefix + text.replace(marker, b" ")
            for text in to_utf8_bytes(texts)
        ]
        text_offsets = lengths_to_offsets([len(text) for text in normalized])
        content = b"".join(normalized)
        is_space = np.frombuffer(content, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        return words, np.searchsorted(word_offsets, text_offsets)

    def _encode_word(self, word_bytes: bytes) -> bytes:
        """Encode a word as packed 32-bit ids, using byte fallback for out-of-vocabulary characters."""
        word = _decode_utf8(word_bytes)
        longest_matches = [_NONE] * len(word)
        for end, (end_offset, piece_id) in self._matcher.iter(word):
            longest_matches[end - end_offset] = piece_id
        ids, start = [], 0
        if _NONE in longest_matches:
            for position, piece_id in enumerate(longest_matches):
                if piece_id == _NONE:
                    ids += self._backtrack(longest_matches[start:position])
                    ids += [self._byte_ids[byte] for byte in word[position].encode()]
                    start = position + 1
        return array("i", ids + self._backtrack(longest_matches[start:])).tobytes()

    def _backtrack(self, longest_matches: Sequence[int]) -> list[int]:
        """Encode a run of in-vocabulary characters, given the longest match at each position."""
        if not longest_matches:
            return []
        lengths = self._lengths
        prefix_ids = self._shorter
        compatible = self._fits
        vocab_size = len(self._texts)
        num_chars = len(longest_matches)
        failed = bytearray(num_chars // 8 + 1)
        stack = [_NONE]
        position = 0
        piece_id = longest_matches[0]
        while True:
            end = position + lengths[piece_id]
            if (
                not failed[end >> 3] >> (end & 7) & 1
                and compatible[stack[-1] * vocab_size + piece_id]
            ):
                stack.append(piece_id)
                if end == num_chars:
                    return stack[1:]
                position, piece_id = end, longest_matches[end]
                continue
            while (piece_id := prefix_ids[piece_id]) == _NONE:
                failed[position >> 3] |= 1 << (position & 7)
                piece_id = stack.pop()
                position -= lengths[piece_id]

    def _survive_merging(self, pair_key: int) -> bool:
        """Check that BPE merging (highest score, then leftmost) rebuilds a pair from its characters."""
        expected = [
            self._texts[i] for i in divmod(pair_key, len(self._texts)) if i != _NONE
        ]
        symbols = list("".join(expected))
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            best_index = scores.index(max(scores))
            if scores[best_index] == -np.inf:
                break
            symbols[best_index] += symbols.pop(best_index + 1)
        return symbols == expected


class _BoundedCache(dict):
    """Size-limited memoization cache.

    When full, it evicts the newest half of its entries, since frequent keys tend to appear early.
    """

    def __init__(self, func: Callable, limit: int) -> None:
        self._function = func
        self._limit = limit

    def __missing__(self, key: object) -> object:
        if len(self) >= self._limit:
            for _ in range(self._limit // 2):
                self.popitem()
        value = self[key] = self._function(key)
        return value


def parse_model(content: bytes) -> ModelProto:
    """Parse a serialized model, raising ValueError if its tokenization cannot be matched exactly."""
    model = ModelProto.FromString(content)
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    unsupported = {
        "a type other than BPE": trainer.model_type != TrainerSpec.BPE,
        "no byte fallback": not trainer.byte_fallback,
        "no end id": trainer.eos_id < 0,
        "normalisation rules": normalizer.precompiled_charsmap
        or model.denormalizer_spec.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or not normalizer.escape_whitespaces,
        "user-defined or unused pieces": any(
            piece.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
            for piece in model.pieces
        ),
        "pieces that span words": any(
            SPACE_MARK in piece.piece.lstrip(SPACE_MARK) for piece in model.pieces
        ),
    }
    if reasons := [reason for reason, present in unsupported.items() if present]:
        raise ValueError(f"The model has {', '.join(reasons)}")
    return model


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    """Validate and broadcast the model file, which takes about 15 bytes per vocabulary piece."""
    content = Path(model_path).read_bytes()
    parse_model(content)
    return df.sparkSession.sparkContext.broadcast(content)


@lru_cache(maxsize=1)
def _load_tokenizer(content: bytes) -> Tokenizer:
    return Tokenizer(ModelProto.FromString(content))


def _decode_piece(piece: _PieceType, trainer: TrainerSpec) -> bytes:
    """Return the decoded bytes of a piece. Byte pieces have the form ``<0x0A>``."""
    if piece.type == _PieceType.BYTE:
        return bytes.fromhex(piece.piece[3:5])
    special_surfaces = {_PieceType.CONTROL: "", _PieceType.UNKNOWN: trainer.unk_surface}
    return special_surfaces.get(
        piece.type, piece.piece.replace(SPACE_MARK, " ")
    ).encode()


def _get_array_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a newly built (unsliced) binary array."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    return np.frombuffer(values.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _UNDECODABLE_BYTE.sub("\ufffd", content.decode(errors="surrogateescape"))
