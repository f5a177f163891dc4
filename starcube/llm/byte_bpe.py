"""Byte-level BPE tokenisation using a SentencePiece model built directly from a vocabulary.

SentencePiece merges the adjacent pair with the highest score, while byte-level BPE merges the
pair with the lowest rank. To match, each byte is mapped to a printable character, each token
becomes a piece scored by its negated rank, and normalisation is disabled. No training is needed.
"""

from __future__ import annotations

import base64
import json
import string
import struct
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import chain, pairwise
from operator import methodcaller
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starcube.llm.arrays import (
    binary_array,
    flatten_binary,
    list_array,
    list_lengths,
    lengths_to_offsets,
)
from starcube.llm.batches import Columns, add_columns, text_bytes

# Pre-tokenisation regex for byte-level vocabularies. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken and tokenizers evaluate SPLIT_PATTERN against Unicode 16. These are its letters and
# digits added since Unicode 15, the latest version that unicodedata is guaranteed to cover.
_POST_UNICODE_15_ALNUM_PATTERN = regex.compile(
    r"[\u1C89-\u1C8A\uA7CB-\uA7CD\uA7DA-\uA7DC\U000105C0-\U000105F3\U00010D40-\U00010D65"
    r"\U00010D6F-\U00010D85\U00010EC2-\U00010EC4\U00011380-\U00011389\U0001138B\U0001138E"
    r"\U00011390-\U000113B5\U000113B7\U000113D1\U000113D3\U000116D0-\U000116E3"
    r"\U00011BC0-\U00011BE0\U00011BF0-\U00011BF9\U00013460-\U000143FA\U00016100-\U0001611D"
    r"\U00016130-\U00016139\U00016D40-\U00016D6C\U00016D70-\U00016D79\U00018CFF"
    r"\U0001CCF0-\U0001CCF9\U0001E5D0-\U0001E5ED\U0001E5F0-\U0001E5FA\U0002EBF0-\U0002EE5D]"
)

# Standard byte-to-Unicode mapping: printable Latin-1 bytes map to themselves, the rest to 256 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_BYTE_TO_CODE_POINT = [
    byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte)
    for byte in range(256)
]
_CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in enumerate(_BYTE_TO_CODE_POINT)
}

# In UTF-8, every Unicode whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_MAX_CACHE_BYTES = 16 << 20
_SLICE_BYTES = 3 << 20
_PRE_TOKENS_PER_CALL = 16


def to_piece(token: bytes) -> str:
    """Convert token bytes to a piece in the printable byte alphabet."""
    return token.decode("latin-1").translate(_BYTE_TO_CODE_POINT)


def from_piece(piece: str) -> bytes:
    """Convert a piece back to its token bytes."""
    return piece.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a SentencePiece BPE model with the ranks as piece ids and the unknown piece last."""
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    # Field numbers from sentencepiece_model.proto. Model: 1 = pieces, 2 = trainer, 3 = normaliser.
    # Piece: 1 = text, 2 = score, 3 = type (2: unknown). Trainer: 3 = model type (2: BPE).
    # Normaliser: 1 = name, 3 to 5 = flags for adding, collapsing and escaping spaces.
    pieces = [
        _encode_protobuf_field(1, to_piece(token).encode())
        + _encode_protobuf_field(2, -float(rank))
        for rank, token in enumerate(sorted(ranks, key=ranks.__getitem__))
    ]
    pieces.append(
        _encode_protobuf_field(1, b"<no token>") + _encode_protobuf_field(3, 2)
    )
    normalizer_spec = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, 0)
        + _encode_protobuf_field(4, 0)
        + _encode_protobuf_field(5, 0)
    )
    serialized_pieces = b"".join(_encode_protobuf_field(1, piece) for piece in pieces)
    return (
        serialized_pieces
        + _encode_protobuf_field(2, _encode_protobuf_field(3, 2))
        + _encode_protobuf_field(3, normalizer_spec)
    )


@dataclass(frozen=True)
class Vocabulary:
    """A serialised SentencePiece ``model`` and ``specials``, a mapping of special tokens to ids.

    With ``whole_words``, an in-vocabulary pre-token is one token even if no merges produce it.
    """

    model: bytes
    specials: Mapping[str, int] = field(default_factory=dict)
    whole_words: bool = True

    def __post_init__(self) -> None:
        if any(not token or " " in token for token in self.specials):
            raise ValueError("a special token can be neither empty nor hold a space")

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Vocabulary:
        """Load a tiktoken rank file, with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            serialize_model(
                {base64.b64decode(token): int(rank) for token, rank in lines}
            )
        )

    @classmethod
    def from_tokenizer_file(cls, path: str | Path) -> Vocabulary:
        """Load a byte-level BPE tokenizer from JSON. Token ids must follow the merge order."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        merged_ids = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        if merged_ids != sorted(set(merged_ids)):
            raise ValueError(f"the ids in {path} do not follow the order of its merges")
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ranks = {
            from_piece(piece): rank
            for piece, rank in model["vocab"].items()
            if piece not in special_tokens
        }
        return cls(
            serialize_model(ranks), special_tokens, model.get("ignore_merges", False)
        )


def _build_byte_mask(byte_values: bytes | list[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is True for ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(ids.astype("<i4").view(np.uint8), 4 * offsets)


def _build_unicode_placeholders(text: str) -> dict[int, str]:
    """Map characters unassigned in Unicode 16 to non-alphanumeric placeholders of equal byte length.

    The ``regex`` module supports later versions and would otherwise match them as part of a word.
    """
    return {
        ord(character): "\0" * len(character.encode())
        for character in set(text)
        if unicodedata.category(character) == "Cn"
        and not _POST_UNICODE_15_ALNUM_PATTERN.match(character)
    }


class _Codec:
    """Per-task encoder and decoder that loads the model lazily.

    Texts are first split into chunks at guaranteed pre-token boundaries. Chunks repeat often, so
    their token ids are cached and only cache misses go through the regex and the model.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._model = vocabulary.model
        self._whole_words = vocabulary.whole_words
        self._specials = dict(vocabulary.specials)
        self._forget()

    def _forget(self) -> None:
        self._chunks = self._chunk_ids = pa.array([], pa.large_binary())

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _tokens(self) -> pa.Array:
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        tokens_by_id = dict(enumerate(map(from_piece, pieces)))
        tokens_by_id |= {
            token_id: text.encode() for text, token_id in self._specials.items()
        }
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )

    def _sure_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find safe split offsets: text and line starts, whitespace before a word, and word ends."""
        letters = string.ascii_letters.encode()
        special_bytes = "".join(self._specials).encode()
        starts_word = ~_build_byte_mask(
            [*_WHITESPACE_LEAD_BYTES, *(text.encode()[0] for text in self._specials)]
        )
        ends_word = ~_build_byte_mask([*letters, *special_bytes, *range(128, 256)])
        current_bytes, next_bytes = data[:-1], data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True

        spaces = np.flatnonzero(
            (current_bytes == ord(" ")) | (current_bytes == ord("\n"))
        )
        last_spaces = spaces[starts_word[next_bytes[spaces]] & ~is_boundary[spaces + 1]]
        is_boundary[last_spaces] = is_boundary[
            last_spaces[current_bytes[last_spaces] == ord("\n")] + 1
        ] = True
        candidates = np.flatnonzero(next_bytes < ord("A"))
        is_boundary[
            candidates[
                _build_byte_mask(letters)[current_bytes[candidates]]
                & ends_word[next_bytes[candidates]]
            ]
            + 1
        ] = True
        return np.flatnonzero(is_boundary)

    def _pre_token_sizes(self, chunks: pa.Array) -> np.ndarray:
        """Return the byte length of each pre-token, counting a special token as one pre-token."""
        pre_tokenize = regex.compile(SPLIT_PATTERN).findall
        texts = [
            chunk.decode(errors="surrogateescape") for chunk in chunks.to_numpy(False)
        ]
        joined_text = " ".join(texts)
        if placeholders := _build_unicode_placeholders(joined_text):
            texts = [text.translate(placeholders) for text in texts]
        pre_tokens = map(pre_tokenize, texts)
        if present_specials := list(filter(joined_text.__contains__, self._specials)):
            special_pattern = regex.compile(
                r"(\L<specials>)", specials=present_specials
            )
            parts = chain.from_iterable(map(special_pattern.split, texts))
            pre_tokens = (
                [part] if part in self._specials else pre_tokenize(part)
                for part in parts
            )
        to_bytes = methodcaller("encode", "utf-8", "surrogateescape")
        return np.fromiter(
            map(len, map(to_bytes, chain.from_iterable(pre_tokens))), np.int64
        )

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Apply BPE merges and return the packed token ids of each pre-token.

        Pre-tokens are batched, with a space delimiter after each. No piece contains a space, so
        the delimiter blocks merges and is encoded as the unknown id.
        """
        code_points = np.insert(
            np.array(_BYTE_TO_CODE_POINT, "<u2")[data], offsets[1:], ord(" ")
        )
        delimited_text = code_points.tobytes().decode("utf-16-le")
        batch_starts = (offsets + np.arange(len(offsets)))[
            ::_PRE_TOKENS_PER_CALL
        ].tolist()
        batches = [
            delimited_text[start:stop]
            for start, stop in pairwise([*batch_starts, len(delimited_text)])
        ]
        encoded = self._processor.encode(batches, num_threads=1)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        delimiters = np.flatnonzero(ids == self._processor.unk_id())
        return _pack_token_ids(
            np.delete(ids, delimiters),
            np.append(0, delimiters - np.arange(len(delimiters))),
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        data, chunk_offsets = flatten_binary(chunks)
        offsets = lengths_to_offsets(self._pre_token_sizes(chunks))
        vocab_ids = (
            pc.index_in(binary_array(data, offsets), self._tokens)
            .fill_null(-1)
            .to_numpy()
        )
        is_single_token = (
            vocab_ids >= 0
            if self._whole_words
            else np.isin(vocab_ids, [*self._specials.values()])
        )
        single_token_ids = _pack_token_ids(vocab_ids, np.arange(len(offsets)))
        ids, id_offsets = flatten_binary(
            pc.if_else(is_single_token, single_token_ids, self._merge(data, offsets))
        )
        return binary_array(ids, id_offsets[np.searchsorted(offsets, chunk_offsets)])

    def encode(self, texts: pa.Array, packed: bool) -> Columns:
        if self._chunks.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        data, offsets = flatten_binary(texts)
        chunk_offsets = self._sure_cuts(data, offsets)
        num_cached = len(self._chunks)
        chunks = pa.concat_arrays(
            [self._chunks, binary_array(data, chunk_offsets)]
        ).dictionary_encode()
        self._chunks = chunks.dictionary
        new_chunk_ids = self._encode_chunks(self._chunks[num_cached:])
        self._chunk_ids = pa.concat_arrays([self._chunk_ids, new_chunk_ids])

        ids, id_offsets = flatten_binary(
            self._chunk_ids.take(chunks.indices[num_cached:])
        )
        row_offsets = id_offsets[np.searchsorted(chunk_offsets, offsets)]
        return [
            (
                binary_array(ids, row_offsets)
                if packed
                else list_array(ids.view("<i4"), row_offsets // 4)
            )
        ]

    def decode(self, encoded: pa.Array) -> Columns:
        is_invalid = encoded.is_null().to_numpy(zero_copy_only=False)
        if pa.types.is_list(encoded.type):
            ids = encoded.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(list_lengths(encoded))
        else:
            is_invalid |= pc.binary_length(encoded).fill_null(0).to_numpy() % 4 > 0
            data, offsets = flatten_binary(pc.if_else(is_invalid, b"", encoded))
            ids, offsets = data.view("<i4"), offsets // 4
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        unknown_indices = np.flatnonzero(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        is_invalid[np.searchsorted(offsets, unknown_indices, "right") - 1] = True
        data, token_offsets = flatten_binary(tokens)
        decoded = binary_array(data, token_offsets[offsets])
        return [decoded.take(pa.array(np.arange(len(decoded)), mask=is_invalid))]


def encode(df: DataFrame, vocabulary: Vocabulary, packed: bool = False) -> DataFrame:
    """Tokenise ``text`` into an ``ids`` column, without truncation or a shuffle.

    ``ids`` is an integer array or, if ``packed``, a binary value of little-endian 32-bit integers.

    Null or empty text produces no tokens. Invalid UTF-8 bytes and characters unassigned in Unicode
    16 are encoded like punctuation. Ties between equally ranked merges resolve leftmost first.
    Duplicate rows get identical ids. Other columns pass through, an existing ``ids`` column is
    replaced, and empty input returns an empty DataFrame.
    """
    encode_fn = partial(_Codec(vocabulary).encode, packed=packed)
    schema = "ids binary" if packed else "ids array<int>"
    return add_columns(df, encode_fn, schema, text_bytes(), slice_bytes=_SLICE_BYTES)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids``, in array or packed form, into a binary ``decoded`` column.

    The result is null if ``ids`` is null or contains a null, truncated or out-of-vocabulary id.
    Other columns pass through, an existing ``decoded`` column is replaced, and empty input returns
    an empty DataFrame.
    """
    return add_columns(df, _Codec(vocabulary).decode, "decoded binary", F.col("ids"))
