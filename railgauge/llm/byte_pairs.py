"""Batched byte-level BPE encoding that skips merges for pre-tokens that are already a single token."""

import json
import os
import re
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from railgauge.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from railgauge.llm.words import CharacterTable, to_code_points

ID_BYTES = 4
_WHITE, _LETTER, _NUMBER, _OTHER = range(4)
# Contraction suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_PRETOKEN_CACHE_SIZE = 400_000
_MAX_CACHED_PRETOKEN_LENGTH = 32

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
_BYTE_TO_UNICODE = {byte: byte for byte in range(256)} | {
    byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}


def default_tokenizer_path() -> str:
    """Return the path of the 50,000-token byte-level vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Vocabulary:
    """A ``tokenizers`` byte-level BPE vocabulary that tracks which of its entries encode to a single token.

    Vocabulary membership is not enough: the merge order can split a string that has its own id. Every entry is
    therefore encoded once here, before any job runs. Executors receive the result and do not need the file.
    """

    def __init__(self, path: str | None = None):
        self._definition = Path(path or default_tokenizer_path()).read_text(
            encoding="utf-8"
        )
        _require_plain_byte_level(json.loads(self._definition))
        tokenizer = Tokenizer.from_str(self._definition)
        tokenize = tokenizer.model.tokenize
        vocab = tokenizer.get_vocab(with_added_tokens=False)
        self.split_ids = frozenset(
            token_id
            for text, token_id in vocab.items()
            if [t.id for t in tokenize(text)] != [token_id]
        )

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text counts of tokens, pre-tokens, and pre-tokens that encode to a single token."""
        encoded, indices, offsets = _get_encoder(
            self._definition, self.split_ids
        ).distinct_pretokens(texts)
        lengths = (np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID_BYTES)[
            indices
        ]
        return (
            row_sums(lengths, offsets),
            np.diff(offsets),
            row_sums((lengths == 1).astype(np.int64), offsets),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        encoded, indices, offsets = _get_encoder(
            self._definition, self.split_ids
        ).distinct_pretokens(texts)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID_BYTES
        ids = np.frombuffer(b"".join(encoded), np.uint32)[
            concat_ranges(lengths_to_offsets(lengths)[indices], lengths[indices])
        ]
        return ids, lengths_to_offsets(lengths[indices])[offsets]


def _require_plain_byte_level(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token[option]
        for token in definition["added_tokens"]
        for option in ("lstrip", "rstrip", "single_word")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "only plain byte-level BPE with the standard split rule is supported"
        )


class _Encoder:
    """Per-worker encoder for one vocabulary. Its lookup tables are reused across tasks and bounded in size."""

    def __init__(self, definition: str, split_ids: frozenset[int]):
        tokenizer = Tokenizer.from_str(definition)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._classes = CharacterTable(self._class_of, np.int8)
        added_tokens = {
            token.content.encode(): token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._added = re.compile(
            b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        single_tokens = {
            text.translate(_UNICODE_TO_BYTE).encode("latin-1"): token_id
            for text, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
            if token_id not in split_ids
        }
        self._whole = {
            pretoken: array("I", [token_id]).tobytes()
            for pretoken, token_id in (single_tokens | added_tokens).items()
        }
        self._known = dict(self._whole)

    def distinct_pretokens(
        self, texts: pa.Array
    ) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Return packed ids per distinct pre-token, each pre-token's index into them, and per-text offsets."""
        data, byte_offsets = from_binary_array(texts)
        boundaries = self._cuts(texts, data)
        pretokens = to_binary_array(boundaries, data).dictionary_encode()
        if len(self._known) > len(self._whole) + _PRETOKEN_CACHE_SIZE:
            self._known = dict(self._whole)
        get_cached = self._known.get
        encoded = [
            get_cached(pretoken) or self._merged(pretoken)
            for pretoken in pretokens.dictionary.to_numpy(zero_copy_only=False)
        ]
        return (
            encoded,
            pretokens.indices.to_numpy(),
            np.searchsorted(boundaries, byte_offsets),
        )

    def _merged(self, pretoken: bytes) -> bytes:
        tokens = self._merge(pretoken.decode("latin-1").translate(_BYTE_TO_UNICODE))
        ids = array("I", [token.id for token in tokens]).tobytes()
        if len(pretoken) <= _MAX_CACHED_PRETOKEN_LENGTH:
            self._known[pretoken] = ids
        return ids

    def _class_of(self, character: str) -> int:
        """Classify a character by probing the pre-tokenizer, so the result follows the library's Unicode version."""
        for probe, char_class in (("a", _LETTER), ("1", _NUMBER), ("!", _OTHER)):
            if len(self._split(probe + character)) == 1:
                return char_class
        return _WHITE

    def _cuts(self, texts: pa.Array, data: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each pre-token, followed by the total byte length."""
        code_points, text_offsets = to_code_points(texts)
        char_to_byte = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        added_spans = np.searchsorted(
            char_to_byte, [match.span() for match in self._added.finditer(data)]
        ).reshape(-1, 2)
        is_hard_boundary = np.zeros(len(code_points) + 1, bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[added_spans] = True

        classes = self._classes(code_points)
        is_last_whitespace = (
            (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_hard_boundary[1:-1]
        )
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_boundary[:-2] |= is_last_whitespace

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        is_boundary[
            concat_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )
        ] = False
        return char_to_byte[np.flatnonzero(is_boundary)]


_get_encoder = lru_cache(maxsize=1)(_Encoder)
