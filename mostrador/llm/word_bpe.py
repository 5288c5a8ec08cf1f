"""Tokenization for lower-casing BPE vocabularies with an end-of-word suffix, cached per distinct word in each task."""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from mostrador.llm.arrays import (
    TokenizedWords,
    sizes_to_offsets,
    extend_dictionary,
    split_by_bytes,
)
from mostrador.llm.byte_bpe import BatchTokenizer

# The normalizers and pre-tokenizers that such a vocabulary applies before the BPE merges.
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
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

# Latin-1 letters, which all Unicode versions classify and lower-case identically, and clause-ending punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?"
_MOST_KNOWN_WORDS = 1 << 20
_ENCODE_BATCH_BYTES = 1 << 13


def load_tokenizer(path: str) -> WordTokenizer | BatchTokenizer:
    """Return the fastest encoder compatible with this ``tokenizers`` file. The encoder is serialized with the tasks."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    supports_word_cache = (
        (config["normalizer"] or {}).get("normalizers") == _NORMALISERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _SPLITTERS
        and config["model"].get("end_of_word_suffix")
        and not config["model"].get("dropout")
        and all(
            token["content"][0] == "<" and len(token["content"].split()) == 1
            for token in config["added_tokens"]
        )
    )
    return WordTokenizer(definition) if supports_word_cache else BatchTokenizer(path)


class WordTokenizer:
    """Caching tokenizer that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    No token spans whitespace, or a letter and the punctuation after it. Texts are split at those boundaries, and only
    the parts missing from the task's cache are passed to ``tokenizers``. The cache holds up to about a million parts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._forget()

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.string()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text. Null is treated as empty."""
        words = TokenizedWords(texts)
        distinct, word_indices = words.distinct()
        suffixes = pc.utf8_ltrim(distinct, _LETTERS)
        is_simple = pc.equal(pc.ascii_ltrim(suffixes, _PUNCTUATION), "")
        stems = pc.if_else(
            is_simple, pc.utf8_lower(pc.ascii_rtrim(distinct, _PUNCTUATION)), distinct
        )
        cache_indices = (
            self._learn(pa.concat_arrays([stems, pc.if_else(is_simple, suffixes, "")]))
            .reshape(2, -1)
            .T
        )
        ids = self._known_ids.take(cache_indices[word_indices].ravel())
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[2 * words.bounds]

    def _learn(self, parts: pa.Array) -> np.ndarray:
        """Encode and cache any uncached ``parts``, and return the cache index of every part."""
        if len(self._known) > _MOST_KNOWN_WORDS:
            self._forget()
        self._known, cache_indices = extend_dictionary(self._known, parts)
        uncached = self._known[len(self._known_ids) :]
        is_alpha = pc.and_(
            pc.not_equal(uncached, ""), pc.equal(pc.utf8_ltrim(uncached, _LETTERS), "")
        )
        stems = uncached.filter(is_alpha)
        others = uncached.filter(pc.invert(is_alpha))
        encoded = pa.concat_arrays(
            [
                self._known_ids[:0],
                *(
                    self._one_by_one(others[batch])
                    for batch in split_by_bytes(others, _ENCODE_BATCH_BYTES)
                ),
                *(
                    self._as_one_text(stems[batch])
                    for batch in split_by_bytes(stems, _ENCODE_BATCH_BYTES)
                ),
            ]
        )
        original_order = np.argsort(
            np.argsort(is_alpha.to_numpy(zero_copy_only=False), kind="stable")
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, encoded.take(original_order)]
        )
        return cache_indices

    def _one_by_one(self, parts: pa.Array) -> pa.LargeListArray:
        id_lists = self._ids(parts.to_numpy(zero_copy_only=False).tolist())
        offsets = sizes_to_offsets(
            np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        )
        return pa.LargeListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(id_lists), np.uint32)
        )

    def _as_one_text(self, stems: pa.Array) -> pa.LargeListArray:
        """Encode alphabetic words in one call. Each has exactly one end-of-word token, used to split the result."""
        ids = np.array(
            self._ids([" ".join(stems.to_numpy(zero_copy_only=False))])[0], np.uint32
        )
        return pa.LargeListArray.from_arrays(
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1), ids
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        suffix = self._tokenizer.model.end_of_word_suffix
        mask = np.zeros(max(vocabulary.values()) + 1, bool)
        mask[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        return mask
