"""Pre-tokenization for byte-level BPE: special token handling, normalization and word splitting."""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagefold.llm.batches import RaggedArray, run_starts

# This byte never occurs in valid UTF-8, so it can mark a word as a special token.
SPECIAL_TOKEN_MARKER = b"\xff"

# Vocabularies map printable Latin-1 bytes to themselves, and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 0x100)
)

# Config of tokenizers that split text into lowercase words, single digits and runs of symbols.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_SPACE, _LETTER, _NUMBER, _SIGN, _IRREGULAR = range(5)


def token_to_bytes(token: str) -> bytes:
    """Convert a token from the byte-level vocabulary alphabet to raw bytes."""
    return token.translate(_NON_PRINTABLE_BYTES).encode("latin-1")


@dataclass(frozen=True)
class Pretokenizer:
    """Splits text chunks into words. A chunk is leading whitespace plus the text up to the next whitespace."""

    normalizer: Any
    splitter: Any
    special_tokens: list[str]
    splits_by_class: bool

    @classmethod
    def of(cls, config: dict, normalizer: Any, splitter: Any) -> Pretokenizer:
        """Build from a tokenizer's JSON ``config``, normalizer and splitter. Words must not span whitespace."""
        norm_config = config["normalizer"] or {}
        split_config = config["pre_tokenizer"] or {}
        steps = norm_config.get("normalizers"), split_config.get("pretokenizers")
        splits_by_class = steps == (_WORD_NORMALIZERS, _WORD_SPLITTERS)
        is_plain_byte_level = (
            split_config.get("type") == "ByteLevel"
            and split_config.get("use_regex", True)
            and not norm_config
        )
        if not splits_by_class and (
            not is_plain_byte_level or split_config["add_prefix_space"]
        ):
            raise ValueError(
                "only byte-level tokenizers that split before white space are supported"
            )
        for token in config["added_tokens"]:
            is_non_literal = (
                token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
                or (token["normalized"] and norm_config)
            )
            if is_non_literal or re.search(r"\s", token["content"]):
                raise ValueError(
                    f"the added token {token['content']!r} must match literally and hold no white space"
                )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        return cls(normalizer, splitter, special_tokens, splits_by_class)

    def words(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words as bytes and the chunk index of each. Word order is preserved within a chunk."""
        if self.splits_by_class:
            words, chunk_ids, fallback_indices = self._split_regular(chunks)
        else:
            words, chunk_ids, fallback_indices = (
                pa.array([], pa.binary()),
                np.zeros(0, int),
                np.arange(len(chunks)),
            )
        fallback_splits = [
            self._split(chunk) for chunk in chunks.take(fallback_indices).to_pylist()
        ]
        fallback_words = pa.array(fallback_splits, pa.list_(pa.binary()))
        fallback_chunk_ids = fallback_indices[
            fallback_words.value_parent_indices().to_numpy()
        ]
        return pa.concat_arrays([words, fallback_words.flatten()]), np.concatenate(
            [chunk_ids, fallback_chunk_ids]
        )

    def _split(self, chunk: str) -> list[bytes]:
        words = []
        pattern = f"({'|'.join(map(re.escape, self.special_tokens)) or '(?!)'})"
        for index, part in enumerate(re.split(pattern, chunk)):
            if index % 2:
                words.append(SPECIAL_TOKEN_MARKER + part.encode())
            else:
                normalized = (
                    self.normalizer.normalize_str(part) if self.normalizer else part
                )
                words += [
                    token_to_bytes(word)
                    for word, _ in self.splitter.pre_tokenize_str(normalized)
                ]
        return words

    def _split_regular(
        self, chunks: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split chunks that contain only context-independent characters, using a vectorized fast path.

        Return the words, the chunk index of each, and the indices of the chunks that need the ``_split`` fallback.
        """
        chars = RaggedArray.of_code_points(chunks)
        char_counts = np.bincount(chars.values, minlength=1)
        lookup = np.zeros((2, len(char_counts)), "<u4")
        for code_point in np.flatnonzero(char_counts).tolist():
            lookup[:, code_point] = self._classify(chr(code_point))
        classes = lookup[0].astype(np.uint8)[chars.values]
        chunk_ids = chars.owners
        needs_fallback = np.zeros(len(chunks), bool)
        needs_fallback[chunk_ids[classes == _IRREGULAR]] = True
        for token in self.special_tokens:
            needs_fallback |= pc.match_substring(chunks, token).to_numpy(
                zero_copy_only=False
            )
        is_word_start = classes == _NUMBER
        is_word_start[run_starts(chunk_ids, classes)] = True
        keep_mask = (classes != _SPACE) & ~needs_fallback[chunk_ids]
        data = np.frombuffer(
            lookup[1][chars.values[keep_mask]].tobytes().decode("utf-32-le").encode(),
            np.uint8,
        )
        starts = np.flatnonzero(data & 0xC0 != 0x80)[is_word_start[keep_mask]]
        return (
            RaggedArray(data, np.append(starts, len(data))).to_binary(),
            chunk_ids[is_word_start & keep_mask],
            np.flatnonzero(needs_fallback),
        )

    def _classify(self, char: str) -> tuple[int, int]:
        """Return a character's class and normalized code point, probing the tokenizer so its Unicode tables apply."""
        normalized = self.normalizer.normalize_str(char)
        # Combining marks and Hangul jamo may compose with the preceding character; an apostrophe may start a contraction.
        may_compose = (
            unicodedata.category(char) in ("Mn", "Mc", "Me", "Cn")
            or 0x1100 <= ord(char) <= 0x11FF
        )
        if may_compose or len(normalized) != 1 or normalized == "'":
            return _IRREGULAR, 0
        joins_letter, joins_symbol = (
            len(self.splitter.pre_tokenize_str(prefix + normalized)) == 1
            for prefix in "a!"
        )
        char_class = (
            (_SPACE if joins_symbol else _LETTER)
            if joins_letter
            else (_SIGN if joins_symbol else _NUMBER)
        )
        return char_class, ord(normalized)
