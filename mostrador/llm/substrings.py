"""Exact substring deduplication across documents, with a count-min sketch as a prefilter.

A count-min sketch (Cormode and Muthukrishnan, 2005) of all word windows grows with the corpus, so it is never
collected or broadcast. It is sharded by window hash, and blocks of documents exchange packed arrays with the shards:

1. Each block sends every shard a sparse local sketch, using four bytes per distinct window.
2. Each shard merges the sketches and returns one bit per window, set if its estimated count is at least two.
   Counters only overestimate, so there are no false negatives.
3. The blocks compute 128-bit digests of those candidates only, which are grouped to find each one's first document.
4. The blocks remove the windows that also occur in an earlier document.

The texts are shuffled once; steps 1, 3 and 4 reuse that shuffle.
"""

from __future__ import annotations

import math
import re
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mostrador.llm.arrays import (
    TokenizedWords,
    sizes_to_offsets,
    hashes,
    concat_ranges,
    to_byte_buffer,
    release_memory,
)
from mostrador.llm.frames import (
    estimate_corpus_bytes,
    pack_passthrough_columns,
    restore_passthrough_columns,
    assign_blocks,
)

_BLOCKS_PER_SHARD = 4
_COUNTERS_PER_WINDOW = 4
# Arbitrary odd constants: one hash multiplier per sketch row, and the base of the rolling window hash.
_ROW_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_ID = (1 << 63) - 1
_SETTLED = -1
_WHITESPACE = " \t\n\v\f\r"
_WORD_WITH_SPACE = re.compile(f"[^{_WHITESPACE}]+[{_WHITESPACE}]*")


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, block_bytes: int | None = None
) -> DataFrame:
    """Remove duplicate passages from ``text``, adding the original and removed word counts ``n_words`` and ``n_removed``.

    A word is removed if it lies in a window of ``window_words`` consecutive words that also occurs in a document with
    a smaller id. Words must match exactly, whitespace between them is ignored, and all windows are evaluated against
    the original input. Texts with nothing to remove, including null and empty ones, are unchanged; the others keep
    the whitespace that followed each remaining word. Rows that share an id are not deduplicated against each other,
    and null ids sort last. All rows and columns are preserved, except that existing ``n_words`` and ``n_removed``
    columns are overwritten. Long texts are not truncated, and empty input produces empty output.

    ``block_bytes`` is the amount of text per block and defaults to ``choose_block_size``. It does not affect results.
    """
    corpus_bytes = estimate_corpus_bytes(docs)
    num_blocks = corpus_bytes // (block_bytes or choose_block_size(corpus_bytes)) + 1
    num_shards = num_blocks // _BLOCKS_PER_SHARD + 1
    non_null_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias(
        "doc_id"
    )
    partitioned = assign_blocks(
        docs.select(non_null_id, "text", pack_passthrough_columns()), num_blocks
    )

    def build_sketch(rows: pa.Table) -> pa.Table:
        return _WindowBlock(rows, window_words).sketch(num_shards)

    def hash_candidates(rows: pa.Table, estimates: pa.Table) -> pa.Table:
        return _WindowBlock(rows, window_words).candidates(estimates, num_shards)

    def remove_duplicates(rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        return _WindowBlock(rows, window_words).without(duplicates)

    def build_message_schema(*payload_cols: str) -> str:
        return ", ".join(
            [
                "receiver bigint",
                "sender bigint",
                *(f"{name} binary" for name in payload_cols),
            ]
        )

    by_block = partitioned.groupBy("block")
    sketches = by_block.applyInArrow(
        build_sketch, build_message_schema("seed", "twice")
    )
    estimates = sketches.groupBy("receiver").applyInArrow(
        _merge_sketches, build_message_schema("repeated")
    )
    candidates = by_block.cogroup(estimates.groupBy("receiver")).applyInArrow(
        hash_candidates, build_message_schema("digest", "doc_id", "start", "followers")
    )
    duplicates = candidates.groupBy("receiver").applyInArrow(
        _find_duplicate_windows, build_message_schema("start", "followers")
    )
    output_schema = (
        StructType([partitioned.schema["row"]])
        .add("text", "string")
        .add("n_words", "long")
        .add("n_removed", "long")
    )
    deduplicated = by_block.cogroup(duplicates.groupBy("receiver")).applyInArrow(
        remove_duplicates, output_schema
    )
    return restore_passthrough_columns(deduplicated, "text", "n_words", "n_removed")


def choose_block_size(corpus_bytes: int) -> int:
    """Return a block size between 2 MB and 32 MB that scales with the square root of the corpus size.

    Every block writes to every shard, so with a fixed block size the message count would grow quadratically with the
    corpus until each message held a single window. This scaling keeps the growth linear up to about 10 TB.
    """
    return min(max(math.isqrt(100 * corpus_bytes), 2 << 20), 32 << 20)


class _WindowBlock:
    """The word windows of one block. Rows are sorted so that word offsets are stable across steps and task retries."""

    def __init__(self, rows: pa.Table, window_words: int):
        release_memory()
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.length = window_words
        self.words = TokenizedWords(self.rows["text"].combine_chunks())
        self.windows = np.maximum(self.words.counts - window_words + 1, 0)
        self.starts = concat_ranges(self.words.bounds[:-1], self.windows)

    def sketch(self, shards: int) -> pa.Table:
        """Build one message per shard with this block's counter seeds and whether each occurs at least twice."""
        keys, counts = np.unique(self._sketch_keys(shards), return_counts=True)
        return _pack_messages(
            keys >> 32, self.number, seed=keys.astype(np.uint32), twice=counts > 1
        )

    def candidates(self, estimates: pa.Table, shards: int) -> pa.Table:
        """Return the candidate duplicate windows. Only the block's first per digest (the leader) is sent for grouping.

        The others (followers) inherit the leader's result, or are already known duplicates if the leader is in an
        earlier document. This limits skew: a passage is sent to its shard once per block, however often it repeats.
        """
        keys, key_indices = np.unique(self._sketch_keys(shards), return_inverse=True)
        keys_per_shard = np.unique(keys >> 32, return_counts=True)[1]
        is_candidate = _unpack_bits(
            estimates.sort_by("sender"), "repeated", keys_per_shard
        )[key_indices]
        starts = self.starts[is_candidate]
        doc_ids = np.repeat(self.rows["doc_id"].to_numpy(), self.windows)[is_candidate]
        phrases = self.words.phrases(starts, self.length)
        digests = (
            np.fromiter(map(xxhash.xxh3_128_digest, phrases), "S16", len(starts))
            .view(np.int64)
            .reshape(-1, 2)
        )
        leader_indices = _first_index_per_digest(digests, doc_ids)
        is_leader = leader_indices == np.arange(len(leader_indices))
        leaders = {
            "digest": digests[is_leader],
            "doc_id": doc_ids[is_leader],
            "start": starts[is_leader].astype(np.int32),
        }
        followers = np.column_stack(
            [
                starts,
                np.where(
                    doc_ids > doc_ids[leader_indices], _SETTLED, starts[leader_indices]
                ),
            ]
        )[~is_leader]
        return _concat_messages(
            _pack_messages(digests[is_leader, 0] % shards, self.number, **leaders),
            _pack_messages(
                np.full(len(followers), self.number % shards),
                self.number,
                followers=followers.astype(np.int32),
            ),
        )

    def without(self, duplicates: pa.Table) -> pa.Table:
        """Return the block's rows with the words of all duplicate leader and follower windows removed."""
        duplicate_leaders = _unpack_array(duplicates, "start", np.int32)
        followers, leaders = (
            _unpack_array(duplicates, "followers", np.int32).reshape(-1, 2).T
        )
        starts = np.concatenate(
            [
                duplicate_leaders,
                followers[(leaders == _SETTLED) | np.isin(leaders, duplicate_leaders)],
            ]
        )
        coverage_deltas = np.zeros(len(self.words.values) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self.length] -= 1
        keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
        removed_counts = self.words.totals(~keep_mask).astype(np.int64)
        texts = self.rows["text"].to_pylist()
        for row in np.flatnonzero(removed_counts):
            row_mask = keep_mask[
                self.words.bounds[row] : self.words.bounds[row + 1]
            ].tolist()
            texts[row] = "".join(
                compress(_WORD_WITH_SPACE.findall(texts[row]), row_mask)
            ).rstrip(_WHITESPACE)
        text_array = pa.array(texts, self.rows["text"].type)
        return pa.table(
            {
                "row": self.rows["row"],
                "text": text_array,
                "n_words": self.words.counts,
                "n_removed": removed_counts,
            }
        )

    def _sketch_keys(self, shards: int) -> np.ndarray:
        """Return a rolling-hash key per window, with the shard in the high 32 bits and the counter seed in the low 32."""
        distinct_words, word_indices = self.words.distinct()
        powers, inverse_powers = (
            np.full(len(word_indices), base, np.uint64).cumprod()
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        prefix_sums = np.zeros(len(word_indices) + 1, np.uint64)
        np.cumsum(hashes(distinct_words)[word_indices] * powers, out=prefix_sums[1:])
        window_hashes = (
            prefix_sums[self.starts + self.length] - prefix_sums[self.starts]
        ) * inverse_powers[self.starts]
        return (window_hashes >> 32) % shards << 32 | window_hashes & 0xFFFFFFFF


def count_min_estimates(
    seeds: np.ndarray, counts: np.ndarray, width: int
) -> np.ndarray:
    """Add ``counts`` to a count-min sketch with ``width`` counters per row and return the estimate for each seed."""
    estimates = np.full(len(seeds), np.iinfo(np.uint32).max, np.uint32)
    for multiplier in _ROW_MULTIPLIERS:
        buckets = (seeds * np.uint32(multiplier)).astype(np.int64) * width >> 32
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _merge_sketches(sketches: pa.Table) -> pa.Table:
    seeds = _unpack_array(sketches, "seed", np.uint32)
    sizes = _sizes(sketches, "seed", np.uint32)
    counts = _unpack_bits(sketches, "twice", sizes).astype(np.uint32) + 1
    is_repeated = (
        count_min_estimates(seeds, counts, _COUNTERS_PER_WINDOW * len(seeds)) > 1
    )
    return _pack_messages(
        np.repeat(sketches["sender"].to_numpy(), sizes),
        sketches["receiver"][0].as_py(),
        repeated=is_repeated,
    )


def _find_duplicate_windows(candidates: pa.Table) -> pa.Table:
    """Return each block's leaders that also occur under a smaller document id, and pass its followers through."""
    doc_ids = _unpack_array(candidates, "doc_id", np.int64)
    starts = _unpack_array(candidates, "start", np.int32)
    is_duplicate = (
        doc_ids
        > doc_ids[
            _first_index_per_digest(
                _unpack_array(candidates, "digest", np.int64).reshape(-1, 2), doc_ids
            )
        ]
    )
    block_ids = np.repeat(
        candidates["sender"].to_numpy(), _sizes(candidates, "start", np.int32)
    )
    followers = candidates.select(["sender", "receiver", "followers"]).drop_null()
    return _concat_messages(
        _pack_messages(
            block_ids[is_duplicate],
            candidates["receiver"][0].as_py(),
            start=starts[is_duplicate],
        ),
        followers.rename_columns(["receiver", "sender", "followers"]),
    )


def _first_index_per_digest(digests: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """For each window, return the index of the window with the same digest and the smallest document id."""
    order = np.lexsort((doc_ids, digests[:, 1], digests[:, 0]))
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = np.diff(digests[order], axis=0).any(axis=1)
    first_indices = np.empty_like(order)
    first_indices[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    return first_indices


def _concat_messages(*messages: pa.Table) -> pa.Table:
    return pa.concat_tables(messages, promote_options="default")


def _pack_messages(
    receivers: np.ndarray, sender: int, **arrays: np.ndarray
) -> pa.Table:
    """Partition each array by receiver and serialise to one row per receiver, in order. Booleans are bit-packed."""
    order = np.argsort(receivers, kind="stable")
    distinct_receivers, sizes = np.unique(receivers, return_counts=True)
    columns = {
        "receiver": distinct_receivers.astype(np.int64),
        "sender": np.full(len(sizes), sender),
    }
    for name, values in arrays.items():
        if values.dtype == bool:
            offsets = sizes_to_offsets((sizes + 7) // 8)
            bits = np.zeros(8 * offsets[-1], bool)
            bits[concat_ranges(8 * offsets[:-1], sizes)] = values[order]
            data = np.packbits(bits)
        else:
            data = values[order].ravel()
            offsets = sizes_to_offsets(sizes) * values[:1].nbytes
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        columns[name] = pa.Array.from_buffers(
            pa.large_binary(), len(sizes), buffers
        ).cast(pa.binary())
    return pa.table(columns)


def _unpack_array(messages: pa.Table, name: str, dtype: type) -> np.ndarray:
    return to_byte_buffer(messages[name])[0].view(dtype)


def _sizes(messages: pa.Table, name: str, dtype: type) -> np.ndarray:
    return np.diff(to_byte_buffer(messages[name])[1]) // np.dtype(dtype).itemsize


def _unpack_bits(messages: pa.Table, name: str, sizes: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(_unpack_array(messages, name, np.uint8)).view(bool)
    return bits[concat_ranges(8 * sizes_to_offsets((sizes + 7) // 8)[:-1], sizes)]
