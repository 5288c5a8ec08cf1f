"""Batch tokenization with a ``tokenizers`` file, encoding each distinct word in a batch only once."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from mostrador.llm.arrays import sizes_to_offsets, to_byte_buffer, split_by_bytes

# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Latin, Greek and Cyrillic letters and common punctuation, which all regex engines classify the same way.
_COMMON_CHARACTERS = r"^[\t\n\r -~¡-ɏΑ-ΡΣ-ώЀ-џ‐-‧]*$"
# tiktoken's running time can be quadratic in word length.
_MAX_COMMON_WORD_LENGTH = 256
_ENCODE_BATCH_BYTES = 1 << 18


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BatchTokenizer:
    """Produces the same token ids as ``Tokenizer.from_file(path).encode(text, add_special_tokens=False)``.

    The file is read on the driver and serialized with the tasks. Plain byte-level BPE never merges across a
    word's leading whitespace, so texts are split there and each distinct word is encoded once. Common words use
    the faster ``tiktoken`` with the same merges. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        definition = json.loads(self._definition)
        self._added = [token["content"] for token in definition["added_tokens"]]
        self._ranks = _extract_merge_ranks(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets into them. Nulls are treated as empty strings."""
        if self._ranks is None:
            ids = self._ids(texts.fill_null(""), self._general_ids)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        words, word_offsets = self._cut(texts)
        distinct_words = words.dictionary
        is_short = pc.less_equal(
            pc.binary_length(distinct_words), _MAX_COMMON_WORD_LENGTH
        )
        is_common = pc.and_(
            is_short, pc.match_substring_regex(distinct_words, _COMMON_CHARACTERS)
        )
        for token in self._added:
            is_common = pc.and_not(is_common, pc.match_substring(distinct_words, token))
        common_ids = self._ids(
            distinct_words.filter(is_common), self._merger.encode_ordinary
        )
        encoded = pa.concat_arrays(
            [
                self._ids(
                    distinct_words.filter(pc.invert(is_common)), self._general_ids
                ),
                common_ids,
            ]
        )
        positions = np.argsort(
            np.argsort(is_common.to_numpy(zero_copy_only=False), kind="stable")
        )
        ids = encoded.take(positions[words.indices.to_numpy()])
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[word_offsets]

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split before each space or line feed whose next byte cannot start whitespace or an added token."""
        starts_word = np.arange(256) > ord(" ")
        starts_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in self._added)]
        ] = False
        data, offsets = to_byte_buffer(texts)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[
            spaces[starts_word[data[spaces + 1]] & ~is_boundary[spaces + 1]]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return words.dictionary_encode(), np.searchsorted(boundaries, offsets)

    @staticmethod
    def _ids(texts: pa.Array, encode_fn) -> pa.LargeListArray:
        chunks = [pa.array([], pa.large_list(pa.uint32()))]
        for batch_slice in split_by_bytes(texts, _ENCODE_BATCH_BYTES):
            id_lists = list(
                map(encode_fn, texts[batch_slice].to_numpy(zero_copy_only=False))
            )
            offsets = sizes_to_offsets(
                np.fromiter(map(len, id_lists), np.int64, len(id_lists))
            )
            chunks.append(
                pa.LargeListArray.from_arrays(
                    offsets, np.fromiter(chain.from_iterable(id_lists), np.uint32)
                )
            )
        return pa.concat_arrays(chunks)

    def _general_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "merges",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def _extract_merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids. Return None unless this is plain byte-level BPE with ids increasing in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        "merges" not in model
        or definition["normalizer"]
        or any(model.get(option) for option in unsupported_options)
        or (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        != ("ByteLevel", False)
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"]
            or token["rstrip"]
            or [token["content"]] != token["content"].split()
            for token in added_tokens
        )
    ):
        return None
    merged_tokens = [
        "".join(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    if (np.diff([model["vocab"][token] for token in merged_tokens]) <= 0).any():
        return None
    # The vocabulary stores visible bytes as themselves and remaps the rest to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = {256 + index: byte for index, byte in enumerate(remapped_bytes)}
    byte_tokens = [token for token in model["vocab"] if len(token) == 1]
    if len(byte_tokens) != 256:
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in byte_tokens + merged_tokens
    }
