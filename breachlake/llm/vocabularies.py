"""Wrappers for public tokenizers that encode each distinct pre-token instead of each full text.

A pre-token is a span of text between two boundaries where the tokenizer is guaranteed to start a new token,
regardless of context. Concatenating the ids of a text's pre-tokens gives exactly what the tokenizer's own library
returns for the whole text, without added special tokens, truncation or padding. Most pre-tokens repeat, so few need
to be tokenized. If a tokenizer has no known safe boundaries, texts are encoded without splitting.
"""

from __future__ import annotations

import codecs
import ctypes
import json
import os
import re
import string
import sys
from abc import ABC, abstractmethod
from itertools import batched, compress
from threading import Timer
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from breachlake.llm.arrays import (
    RaggedArray,
    as_pylist,
    byte_lookup_table,
    read_padded_uint64,
    dictionary_encode,
    is_space,
    lengths_to_offsets,
    splitmix64,
    combine_chunks,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Evict idle vocabularies: workers are reused across stages, and the next stage may need the memory.
_IDLE_TIMEOUT_SECONDS = 10
_LOADED: dict[str, _VocabularyCacheEntry] = {}

_SPACE_MARK = "▁"

# The protobuf field ``normalizer_spec { add_dummy_prefix: false }``. Appending it overrides a model's own setting.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"

# The split pattern of vocabularies with an end-of-word suffix. It drops whitespace.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalisers whose effect on a word doesn't depend on other words.
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# The UTF-8 lead bytes of all control and whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Matches a word that the byte-level pre-tokenizer does not split further.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Byte-level vocabularies map bytes that are unprintable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file, by default in ``TOKENIZER_DIR``. It must exist on every executor."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_vocabulary(path: str) -> Vocabulary:
    """Load a sentencepiece ``.model`` or tokenizers ``.json`` file, cached per process with an idle timeout."""
    task_context = TaskContext.get()
    entry = _LOADED.pop(path, None)
    stage_id = task_context.stageId() if task_context else None
    if entry:
        entry.expiry.cancel()
        vocabulary = entry.vocabulary
    else:
        _evict_stale_vocabularies(stage_id)
        vocabulary = (
            SentencePieceVocabulary(path)
            if path.endswith(".model")
            else JsonVocabulary(path)
        )
    expiry = Timer(_IDLE_TIMEOUT_SECONDS, _LOADED.pop, (path, None))
    _LOADED[path], expiry.daemon = (
        _VocabularyCacheEntry(vocabulary, stage_id, expiry),
        True,
    )
    expiry.start()
    return vocabulary


class _VocabularyCacheEntry(NamedTuple):
    vocabulary: Vocabulary
    last_stage: int | None
    expiry: Timer


def _evict_stale_vocabularies(stage_id: int | None) -> None:
    """Evict vocabularies last used by another stage and release unused memory to the OS."""
    for path in [
        path for path, entry in _LOADED.copy().items() if entry.last_stage != stage_id
    ]:
        _unload(path)
    # The Arrow and glibc allocators each retain freed pages that the other can't reuse.
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _unload(path: str) -> None:
    if entry := _LOADED.pop(path, None):
        entry.expiry.cancel()


class Vocabulary(ABC):
    def __init__(self, size: int) -> None:
        self.size = size
        self._memory = _PreTokenCache(size)

    def encode(
        self, texts: pa.Array | pa.ChunkedArray, end_id: int | None = None
    ) -> RaggedArray:
        """Encode each text as token ids, appending ``end_id`` if given. Nulls are treated as empty strings."""
        codes, dictionary = self.pre_tokens(texts)
        pre_token_ids = RaggedArray.of_bytes(
            self.merged(dictionary).to_binary().take(codes.values), TOKEN_ID_DTYPE
        )
        offsets = pre_token_ids.offsets[codes.offsets]
        if end_id is None:
            return RaggedArray(pre_token_ids.values, offsets)
        return RaggedArray(
            np.insert(pre_token_ids.values, offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
        )

    def pre_tokens(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[RaggedArray, pa.Array]:
        """Split texts into dictionary-encoded pre-tokens. Return each text's codes and the dictionary."""
        data = RaggedArray.of_bytes(self._prepared(combine_chunks(texts).fill_null("")))
        is_boundary = np.zeros(len(data.values) + 1, bool)
        self._mark_cuts(data, is_boundary)
        is_boundary[data.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        codes, dictionary = dictionary_encode(
            RaggedArray(data.values, boundaries).to_binary()
        )
        return RaggedArray(codes, np.searchsorted(boundaries, data.offsets)), dictionary

    def merged(self, pre_tokens: pa.Array) -> RaggedArray:
        """Return the token ids of each pre-token, tokenizing only those missing from this process's cache."""
        keys = self._memory.keys(RaggedArray.of_bytes(pre_tokens))
        is_hit, cached_ids = self._memory.recall(keys)
        new_ids = self.merge(
            [
                text.decode(errors="replace")
                for text in as_pylist(pre_tokens.filter(~is_hit))
            ]
        )
        self._memory.keep(keys[~is_hit], new_ids)
        lengths = np.empty(len(keys), np.int64)
        lengths[is_hit], lengths[~is_hit] = cached_ids.lengths, new_ids.lengths
        ids = np.empty(lengths.sum(), TOKEN_ID_DTYPE)
        is_cached_id = np.repeat(is_hit, lengths)
        ids[is_cached_id], ids[~is_cached_id] = cached_ids.values, new_ids.values
        return RaggedArray(ids, lengths_to_offsets(lengths))

    @abstractmethod
    def merge(self, pre_tokens: list[str]) -> RaggedArray:
        """Run the tokenizer on each pre-token."""

    @abstractmethod
    def strings(self) -> list[str]:
        """Return the decoded text of each token id. Partial characters decode to U+FFFD."""

    @abstractmethod
    def _mark_cuts(self, texts: RaggedArray, is_boundary: np.ndarray) -> None:
        """Set ``is_boundary[i]`` where a new token must start at byte ``i``."""

    def _prepared(self, texts: pa.Array) -> pa.Array:
        return texts


class SentencePieceVocabulary(Vocabulary):
    """A sentencepiece model. Text can be split safely between two characters that are never adjacent in any piece."""

    def __init__(self, path: str) -> None:
        self._model = SentencePieceProcessor(model_file=path)
        super().__init__(self._model.get_piece_size())
        probe = " Aﬁ  é\t\n "
        preserves_text = self._model.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARK
        )
        self._divisible = preserves_text and self._model.is_byte(
            self._model.piece_to_id("<0x80>")
        )
        can_split = np.full((256, 256), self._divisible)
        can_split[:, 0x80:0xC0] = False
        self._apart = can_split & ~_byte_pair_mask(self.strings())
        if self._divisible:
            self._model = SentencePieceProcessor(
                model_proto=self._model.serialized_model_proto() + _NO_DUMMY_PREFIX
            )

    def merge(self, pre_tokens: list[str]) -> RaggedArray:
        return RaggedArray.of_lists(
            self._model.encode(pre_tokens, num_threads=1) if pre_tokens else [],
            TOKEN_ID_DTYPE,
        )

    def strings(self) -> list[str]:
        pieces = self._model.id_to_piece(list(range(self.size)))
        return [
            (
                bytes.fromhex(piece[3:5]).decode(errors="replace")
                if self._model.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ")
            )
            for token_id, piece in enumerate(pieces)
        ]

    def _mark_cuts(self, texts: RaggedArray, is_boundary: np.ndarray) -> None:
        is_boundary[1:-1] = self._apart.take(_byte_pairs(texts.values))

    def _prepared(self, texts: pa.Array) -> pa.Array:
        """Prepend the model's dummy prefix space once per text, since it must not be added to every pre-token."""
        if not self._divisible:
            return texts
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        return pc.if_else(pc.equal(texts, ""), texts, prefixed)


class JsonVocabulary(Vocabulary):
    """A Hugging Face tokenizers model. It splits at the whitespace before a word and the punctuation after it."""

    def __init__(self, path: str) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = Tokenizer.from_file(path)
        self._model.no_truncation()
        self._model.no_padding()
        super().__init__(self._model.get_vocab_size())
        description = json.loads(self._model.to_str())
        special_tokens = [token["content"] for token in description["added_tokens"]]
        starts_word = ~byte_lookup_table(
            _WHITESPACE_LEAD_BYTES
            + bytes(token.encode()[0] for token in special_tokens)
        )
        after_word = np.outer(
            byte_lookup_table(string.ascii_letters.encode()),
            byte_lookup_table(string.punctuation.encode()),
        )
        split_between = (
            after_word | np.outer(byte_lookup_table(b"\n"), starts_word)
        ) & ~_byte_pair_mask(special_tokens)
        split_before = np.outer(is_space(np.arange(256, dtype=np.uint8)), starts_word)
        # Flags per byte pair: bit 0 marks a boundary before the pair, and bit 1 a boundary between its bytes.
        self._cuts = (
            (split_before + 2 * split_between) * _splits_at_words(description)
        ).astype(np.uint8)
        self._separator = (
            min(special_tokens, key=len, default=None) if self._cuts.any() else None
        )
        is_byte_level = (
            self._cuts.any() and description["pre_tokenizer"]["type"] == "ByteLevel"
        )
        self._has_plain_words = is_byte_level and not any(
            map(_PLAIN_WORD.fullmatch, special_tokens)
        )

    def merge(self, pre_tokens: list[str]) -> RaggedArray:
        """Tokenize each pre-token. Plain words go directly to the model, skipping steps that are no-ops for them."""
        if not self._has_plain_words:
            return self._merged_together(pre_tokens)
        is_plain = np.fromiter(
            map(bool, map(_PLAIN_WORD.fullmatch, pre_tokens)), bool, len(pre_tokens)
        )
        tokenize = self._model.model.tokenize
        ids = []
        offsets = [0]
        byte_level_text, _ = codecs.charmap_decode(
            "|".join(compress(pre_tokens, is_plain)).encode(), "strict", _BYTE_ALPHABET
        )
        for word in filter(None, byte_level_text.split("|")):
            ids += [token.id for token in tokenize(word)]
            offsets.append(len(ids))
        plain_ids = RaggedArray(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))
        non_plain = list(compress(pre_tokens, ~is_plain))
        combined_ids = pa.concat_arrays(
            [self._merged_together(non_plain).to_binary(), plain_ids.to_binary()]
        )
        indices = (
            np.where(
                is_plain, len(non_plain) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        return RaggedArray.of_bytes(combined_ids.take(indices), TOKEN_ID_DTYPE)

    def _merged_together(self, pre_tokens: list[str]) -> RaggedArray:
        """Batch pre-tokens by joining them with a special token, as text between such tokens is encoded separately."""
        if self._separator and not any(self._separator in text for text in pre_tokens):
            ids = self._encoded(
                [
                    self._separator.join((*batch, ""))
                    for batch in batched(pre_tokens, 128)
                ]
            ).values
            ends = np.flatnonzero(ids == self._model.token_to_id(self._separator))
            if len(ends) == len(pre_tokens):
                return RaggedArray(
                    np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
                )
        return self._encoded(pre_tokens)

    def strings(self) -> list[str]:
        decoded = self._model.decode_batch(
            [[token_id] for token_id in range(self.size)], skip_special_tokens=False
        )
        suffix = getattr(self._model.model, "end_of_word_suffix", None)
        return [
            (
                f" {text.removesuffix(suffix)}"
                if suffix and text.endswith(suffix)
                else text
            )
            for text in decoded
        ]

    def _mark_cuts(self, texts: RaggedArray, is_boundary: np.ndarray) -> None:
        split_flags = self._cuts.take(_byte_pairs(texts.values))
        is_boundary[:-2] = split_flags & 1
        # No word follows the last byte of a text, regardless of how the next text starts.
        is_boundary[texts.offsets[1:] - 1] = False
        is_boundary[1:-1] |= split_flags > 1

    def _encoded(self, texts: list[str]) -> RaggedArray:
        encodings = (
            self._model.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(texts, 16)
        )
        return RaggedArray.of_lists(
            [encoding.ids for batch in encodings for encoding in batch], TOKEN_ID_DTYPE
        )


class _PreTokenCache:
    """A direct-mapped cache (about 50 MB) of ids for short pre-tokens. It stores their bytes, so hits are exact."""

    _SLOT_BITS = 20
    _KEY_BYTES = 24
    _MAX_IDS = 11
    _MULTIPLIERS = np.array(
        [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
    )

    def __init__(self, vocabulary_size: int) -> None:
        fields = [
            ("key", "u8", 3),
            ("count", "u2"),
            ("ids", np.min_scalar_type(vocabulary_size), self._MAX_IDS),
        ]
        self._entries = np.zeros(2**self._SLOT_BITS, fields)

    def keys(self, texts: RaggedArray) -> np.ndarray:
        starts, sizes = texts.offsets[:-1], texts.lengths
        parts = [
            read_padded_uint64(texts.values, starts + offset, sizes - offset)
            for offset in range(0, self._KEY_BYTES, 8)
        ]
        return np.column_stack(parts)

    def recall(self, keys: np.ndarray) -> tuple[np.ndarray, RaggedArray]:
        """Look up the keys and return a cache-hit mask and the token ids of the hits."""
        entries = self._entries.take(self._slots(keys))
        is_hit = (entries["key"] == keys).all(axis=1) & self._is_whole(keys)
        counts = entries["count"] * is_hit
        ids = entries["ids"][np.arange(self._MAX_IDS) < counts[:, None]]
        return is_hit, RaggedArray(ids, lengths_to_offsets(counts[is_hit]))

    def keep(self, keys: np.ndarray, ids: RaggedArray) -> None:
        is_cacheable = self._is_whole(keys) & (ids.lengths <= self._MAX_IDS)
        entries = np.zeros(is_cacheable.sum(), self._entries.dtype)
        entries["key"], entries["count"] = keys[is_cacheable], ids.lengths[is_cacheable]
        entries["ids"][np.arange(self._MAX_IDS) < entries["count"][:, None]] = (
            ids.values[np.repeat(is_cacheable, ids.lengths)]
        )
        self._entries.put(self._slots(keys[is_cacheable]), entries)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (splitmix64(keys @ self._MULTIPLIERS) >> 64 - self._SLOT_BITS).astype(
            np.int64
        )

    @staticmethod
    def _is_whole(keys: np.ndarray) -> np.ndarray:
        """Check whether each key ends in padding, which means its pre-token was not truncated."""
        return keys[:, -1] >> 56 == 0xFF


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    """Encode each pair of adjacent bytes as a flat index into a 256 x 256 table."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _byte_pair_mask(strings: list[str]) -> np.ndarray:
    """Return a mask of the byte pairs that occur in any of the strings."""
    texts = RaggedArray.of_bytes(pa.array(strings, pa.string()))
    mask = np.zeros((256, 256), bool)
    mask.put(_byte_pairs(texts.values)[np.diff(texts.rows) == 0], True)
    return mask


def _splits_at_words(description: dict) -> bool:
    """Check whether this is a byte-level or end-of-word tokenizer with no step that crosses word boundaries."""
    normaliser = description["normalizer"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    for token in description["added_tokens"]:
        needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        if (
            needs_context
            or (normaliser and token["normalized"])
            or token["content"].split() != [token["content"]]
        ):
            return False
    first, *rest = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if any(step.get("add_prefix_space") for step in (first, *rest)):
        return False
    if first.get("type") == "ByteLevel":
        return first["use_regex"] and not normaliser and not rest
    steps = normaliser.get("normalizers", [normaliser]) if normaliser else []
    word_end_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    is_local = all(step in _LOCAL_NORMALISERS for step in steps) and all(
        step["type"] == "ByteLevel" for step in rest
    )
    return first == word_end_split and is_local
