"""Array representations of a text batch: whitespace-delimited words and lowercased letters."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from starcube.llm.arrays import flatten_binary, lengths_to_offsets, mix64

SPACE = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class Words:
    """UTF-8 texts tokenized on ASCII whitespace (space and 0x09 to 0x0D).

    ``data`` holds the texts at the offsets ``text_starts``, each followed by a space. Word
    ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``first[t]:first[t + 1]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False) -> None:
        data, offsets = flatten_binary(texts)
        self.data = np.insert(data, offsets[1:], SPACE)
        self.text_starts = offsets + np.arange(len(offsets))
        if lower:
            self.data += (self.data - np.uint8(ord("A")) < 26) * np.uint8(32)
        self._in_word = (self.data != SPACE) & (self.data - np.uint8(9) >= 5)
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Words up to 32 bytes are hashed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        pending_idx = np.flatnonzero(lengths > 8)
        for offset in (8, 16, 24):
            remaining = lengths[pending_idx] - offset
            chunk = (
                uint64_view[self.starts[pending_idx] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending_idx] = mix64(hashes[pending_idx] ^ chunk)
            pending_idx = pending_idx[remaining > 8]
        for i in pending_idx:
            hashes[i] = xxh64_intdigest(self.data[self.starts[i] : self.ends[i]])
        return hashes

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each ``start:end`` range, joined by single spaces."""
        keep_mask = self._in_word.copy()
        keep_mask[self.ends] = True
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        normalized = self.data[keep_mask]
        normalized[offsets[1:] - 1] = SPACE
        buffer = normalized.tobytes()
        return [
            buffer[a:b]
            for a, b in zip(offsets[starts].tolist(), (offsets[ends] - 1).tolist())
        ]


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )


class Letters:
    """Code points of UTF-8 texts, with letters lowercased and non-letters replaced by spaces.

    Combining marks are preserved because many scripts rely on them. Each text is padded with a
    space on both sides: code point ``i`` of text ``t`` is ``points[text_starts[t] + 1 + i]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.texts = [text.decode(errors="replace") for text in texts.to_pylist()]
        self.text_starts = lengths_to_offsets([len(text) + 2 for text in self.texts])
        concatenated = "".join(f" {text} " for text in self.texts)
        code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
        lookup = np.bincount(code_points).astype(np.uint32)
        for code_point in np.flatnonzero(lookup):
            lookup[code_point] = _normalize_character(chr(code_point))
        self.points = lookup[code_points]
