"""Cached tokenisation: split texts into pre-tokens and run the tokenizer only once per distinct pre-token."""

import json
import os
import unicodedata
from collections.abc import Sequence
from functools import cache, cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from creditloom.errors import CreditloomError
from creditloom.llm.tasks import sizes_to_offsets
from creditloom.llm.words import (
    WHITE_SPACE,
    code_points,
    unflatten_bytes,
    flatten_bytes,
    leading_bytes,
    hash_rows,
)

# Character classes. Text is never split next to an _UNSURE character.
_UNSURE, _SPACE, _LETTER, _NUMBER, _SIGN = range(5)
_CHAR_CLASS_BY_CATEGORY = {"L": _LETTER, "N": _NUMBER, "P": _SIGN, "S": _SIGN}

# The split pattern of word-level BPE tokenizers, and the normalisers compatible with it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)

KEY_BYTES = 32
_ENCODE_BATCH_SIZE = 4096


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise CreditloomError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def _classify_char(character: str) -> int:
    """Return the character's class, or `_UNSURE` if it may vary with the Unicode version or normalisation."""
    category = unicodedata.category(character)[0]
    is_stable = (
        category == unicodedata.ucd_3_2_0.category(character)[0]
        and unicodedata.is_normalized("NFC", character)
        and len(character.lower()) == 1
    )
    return _CHAR_CLASS_BY_CATEGORY.get(category, _UNSURE) if is_stable else _UNSURE


@cache
def _build_bmp_char_classes() -> np.ndarray:
    """Build the class lookup table for the BMP. The last entry is `_UNSURE` and covers all higher code points."""
    char_classes = np.array(
        [_classify_char(chr(code_point)) for code_point in range(0x10000)], np.uint8
    )
    char_classes[list(WHITE_SPACE)] = _SPACE
    char_classes[ord("'")] = _UNSURE
    return char_classes


def _splits_by_char_class(config: dict) -> bool:
    """Return whether the tokenizer is known to end a pre-token after every run of letters, numbers or symbols."""
    normaliser = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(
            step in _LOCAL_NORMALISERS
            for step in normaliser.get("normalizers", [normaliser])
        )
        and bool(
            steps[0].get("use_regex")
            or steps[0].get("pattern") == {"Regex": _WORD_PATTERN}
        )
        and all(
            step["type"] in ("Split", "ByteLevel") and not step.get("add_prefix_space")
            for step in steps
        )
        and not any(
            token["single_word"] or token["rstrip"] for token in config["added_tokens"]
        )
    )


def _get_char_classes(config: dict, markers: Sequence[str]) -> np.ndarray:
    if not _splits_by_char_class(config):
        return np.array([_UNSURE], np.uint8)
    char_classes = _build_bmp_char_classes().copy()
    for character in chain(
        *markers, *(token["content"] for token in config["added_tokens"])
    ):
        if not character.isalpha():
            char_classes.put(ord(character), _UNSURE, mode="clip")
    return char_classes


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens: `uses[firsts[i]:firsts[i + 1]]` holds the indices into `distinct` for text `i`."""

    distinct: pa.Array
    uses: np.ndarray
    firsts: np.ndarray


class PreTokenTable:
    """An open-addressing hash table that assigns indices to pre-tokens in insertion order.

    Keys are stored in full, so lookups have no false positives. A pre-token of 32 bytes or more is
    assigned an index, but lookups for it always miss.
    """

    def __init__(self, capacity: int):
        self.size = 0
        self.capacity = max(capacity, 1)
        self._slot_bits = (2 * self.capacity - 1).bit_length()
        self._keys = np.zeros((self.capacity, KEY_BYTES // 8), np.uint64)
        self._slots = np.full(1 << self._slot_bits, -1, np.int32)

    def _probes(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all keys, the rows whose keys are not truncated, and the initial probe slots of those rows."""
        data, offsets = flatten_bytes(pretokens)
        lengths = np.diff(offsets)
        keys = leading_bytes(data, offsets[:-1], lengths, KEY_BYTES)
        keys[:, -1] |= lengths.astype(np.uint64) << 56
        rows = np.flatnonzero(lengths < KEY_BYTES)
        return (
            keys,
            rows,
            (hash_rows(*keys.T)[rows] >> (64 - self._slot_bits)).astype(np.intp),
        )

    def find(self, pretokens: pa.Array) -> np.ndarray:
        """Return the index of each pre-token, or -1 if it is not found."""
        keys, rows, slots = self._probes(pretokens)
        indices = np.full(len(pretokens), -1)
        while len(rows):
            is_occupied = self._slots[slots] >= 0
            rows = rows[is_occupied]
            slots = slots[is_occupied]
            candidates = self._slots[slots]
            is_match = (
                self._keys.take(candidates, axis=0) == keys.take(rows, axis=0)
            ).all(axis=1)
            indices[rows[is_match]] = candidates[is_match]
            rows = rows[~is_match]
            slots = (slots[~is_match] + 1) % len(self._slots)
        return indices

    def add(self, pretokens: pa.Array) -> np.ndarray:
        """Insert pre-tokens and return their indices. They must be distinct and not already in the table."""
        keys, rows, slots = self._probes(pretokens)
        indices = np.arange(self.size, self.size + len(pretokens))
        self._keys[indices] = keys
        self.size += len(pretokens)
        pending = indices[rows]
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            has_collision = self._slots[slots] != pending
            pending = pending[has_collision]
            slots = (slots[has_collision] + 1) % len(self._slots)
        return indices


class _IdCache:
    """A cache of token ids per pre-token, stored in one flat array."""

    def __init__(self, capacity: int):
        self.table = PreTokenTable(capacity)
        self._offsets = np.zeros(capacity + 1, np.int64)
        self._ids = np.zeros(8 * capacity, np.uint32)

    def has_room(self, num_pretokens: int) -> bool:
        size = self.table.size
        capacity = self.table.capacity
        return size + num_pretokens <= capacity and self._offsets[size] < 7 * capacity

    def add(
        self, pretokens: pa.Array, ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        start_index = self.table.size
        start_offset = self._offsets[self.table.size]
        if start_offset + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, start_offset + len(ids))
        self._ids[start_offset : start_offset + len(ids)] = ids
        self._offsets[start_index : start_index + len(lengths) + 1] = (
            start_offset + sizes_to_offsets(lengths)
        )
        return self.table.add(pretokens)

    def ids(self, indices: np.ndarray) -> pa.LargeListArray:
        offsets = self._offsets[: self.table.size + 1]
        buffers = [None, pa.py_buffer(offsets)]
        ids = pa.array(self._ids)
        return pa.Array.from_buffers(
            pa.large_list(ids.type), self.table.size, buffers, children=[ids]
        ).take(indices)


class CachingEncoder:
    """An encoder that produces exactly the same ids as a `tokenizers` file, without adding BOS or EOS tokens.

    Broadcast it so that each Python worker keeps one copy. Its cache of `cache_size` pre-tokens then
    persists across tasks and is cleared when full. Texts are split only where the tokenizer is
    guaranteed to split too, so pre-tokens stay joined around apostrophes, special tokens and rare
    characters. With an unrecognised tokenizer family, texts are not split at all.

    Each of `markers` is encoded as one token and is appended to the vocabulary if it has no id yet. When
    markers are given, the tokenizer's own special tokens are encoded as ordinary text.
    """

    def __init__(
        self,
        tokenizer_path: str,
        cache_size: int = 1 << 20,
        markers: Sequence[str] = (),
    ):
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        for token in config["added_tokens"]:
            token["special"] &= token["content"] not in markers
        self._definition = json.dumps(config | {"truncation": None, "padding": None})
        self._markers = markers
        self._kinds = _get_char_classes(config, markers)
        self._cache_size = cache_size
        self._cache: _IdCache | None = None

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "tokenizer"
        } | {"_cache": None}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Disable parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.add_tokens(
            [AddedToken(marker, normalized=False) for marker in self._markers]
        )
        tokenizer.encode_special_tokens = bool(self._markers)
        return tokenizer

    def split(self, texts: pa.Array) -> PreTokens:
        data, offsets = flatten_bytes(texts)
        classes = self._kinds.take(code_points(data), mode="clip")
        previous = np.roll(classes, 1)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-1][data & 0xC0 != 0x80] = (
            (classes != previous) & (previous > _SPACE) & (classes != _UNSURE)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = unflatten_bytes(data, boundaries).dictionary_encode()
        return PreTokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def tokenise(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise without the cache, returning the flattened ids and the token count of each pre-token."""
        strings = (
            pretokens.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        ids = []
        for start in range(0, len(strings), _ENCODE_BATCH_SIZE):
            batch = strings[start : start + _ENCODE_BATCH_SIZE]
            ids += [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )

    def cached_ids(self, pretokens: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each pre-token, tokenising cache misses. `pretokens` must be distinct."""
        if self._cache is None or not self._cache.has_room(len(pretokens)):
            self._cache = _IdCache(max(self._cache_size, len(pretokens)))
        indices = self._cache.table.find(pretokens)
        if (is_miss := indices < 0).any():
            misses = pretokens.filter(is_miss)
            indices[is_miss] = self._cache.add(misses, *self.tokenise(misses))
        return self._cache.ids(indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        distinct, indices, text_offsets = self.split(texts)
        ids = self.cached_ids(distinct).take(indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]
