"""Compute term frequencies with single-pass in-memory indexing (SPIMI; Heinz and Zobel, 2003).

Each task reads its documents once and accumulates their postings in a block with its own term dictionary. When the
block reaches its memory limit, it is sorted by term and spilled to the shuffle as one run per hash shard. A k-way
heap merge of each shard's runs then groups the postings by term, which gives each term's document frequency.

Runs are shuffled as pages, which Spark sorts by their first term. The merge loads a page only on reaching that term,
so it holds at most one page per run; with as many shards as runs, that is at most about one block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.llm.arrays import (
    TokenizedWords,
    extend_dictionary,
    hashes,
    sizes_to_segment_ids,
    python_lists,
    to_byte_buffer,
    release_memory,
    split_by_bytes,
)

BLOCK_BYTES = 48 << 20

_PAGES_SCHEMA = (
    "shard long, lang string, terms array<string>, docs array<long>, widths array<long>,"
    " sources array<string>, uses array<long>"
)
_FREQUENCIES_SCHEMA = "lang string, term string, source string, uses long, lang_uses long, leading boolean"
_FREQUENCY_COLUMNS = [column.split()[0] for column in _FREQUENCIES_SCHEMA.split(",")]
_TERMS_PER_PAGE = 256
_PAGES_PER_BATCH = 64
_ROWS_PER_BATCH = 1 << 15
_RUNS_PER_TASK = 4
# Byte lookup table: lowercases ASCII letters, maps other ASCII bytes to spaces and leaves non-ASCII bytes unchanged.
_TERM_BYTES = np.array(
    [
        byte if byte > 127 else byte | 32 if chr(byte).isalpha() else 32
        for byte in range(256)
    ],
    "u1",
)

# (term, document frequency, [(source, term frequency), ...])
TermEntry = tuple[str, int, list[tuple[str, int]]]


def compute_term_frequencies(
    docs: DataFrame, min_docs: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Count occurrences (``uses``) per ``source`` of each ``term`` in at least ``min_docs`` documents of a ``lang``.

    ``lang_uses`` is the total across sources, and one row per term is flagged as ``leading``. A term is a run of
    ASCII letters and non-ASCII characters, with A-Z lowercased. ``lang`` and ``source`` must not be null.
    """
    texts = docs.select("lang", "source", "text")
    shards = _RUNS_PER_TASK * max(1, texts.rdd.getNumPartitions())

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = PostingsBlock()
        for batch in batches:
            for chunk in split_by_bytes(batch["text"], block_bytes // 16):
                block.add(batch[chunk])
                if block.size >= block_bytes:
                    yield block.spill(shards)
                    block = PostingsBlock()
                release_memory()
        yield block.spill(shards)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (lang, *row)
            for (_, lang), pages in groupby(_read_pages(batches), itemgetter(0))
            for row in _aggregate_frequencies(
                merge_pages(page for _, page in pages), min_docs
            )
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), _FREQUENCY_COLUMNS)

    spilled = texts.mapInArrow(index_partition, _PAGES_SCHEMA).repartition("shard")
    return spilled.sortWithinPartitions("shard", "lang", F.col("terms")[0]).mapInArrow(
        merge_partition, _FREQUENCIES_SCHEMA
    )


class PostingsBlock:
    """Postings buffered since the last spill: occurrence and document counts per term and (lang, source) group."""

    def __init__(self):
        self._terms = pa.array([], pa.string())
        self._groups: dict[tuple[str, str], int] = {}
        self._postings = pa.table(
            dict.fromkeys(("key", "uses", "docs"), pa.array([], pa.int64()))
        )

    @property
    def size(self) -> int:
        return self._terms.nbytes + self._postings.nbytes

    def add(self, docs: pa.RecordBatch) -> None:
        data, offsets = to_byte_buffer(docs["text"])
        words = TokenizedWords(
            pa.LargeStringArray.from_buffers(
                len(docs), *map(pa.py_buffer, (offsets, _TERM_BYTES[data]))
            )
        )
        self._terms, token_ids = extend_dictionary(self._terms, words.values)
        group_keys = zip(docs["lang"].to_pylist(), docs["source"].to_pylist())
        group_ids = np.array(
            [
                self._groups.setdefault(group_key, len(self._groups))
                for group_key in group_keys
            ]
        )
        term_doc_keys, counts = np.unique(
            token_ids.astype(np.int64) * len(docs) + sizes_to_segment_ids(words.counts),
            return_counts=True,
        )
        term_ids, doc_indices = np.divmod(term_doc_keys, len(docs))
        new_postings = pa.table(
            {
                "key": term_ids << 32 | group_ids[doc_indices],
                "uses": counts,
                "docs": np.ones_like(counts),
            }
        )
        by_key = pa.concat_tables([self._postings, new_postings]).group_by(
            "key", use_threads=False
        )
        self._postings = by_key.aggregate(
            [("uses", "sum"), ("docs", "sum")]
        ).rename_columns(new_postings.column_names)

    def spill(self, shards: int) -> pa.RecordBatch:
        """Return one term-sorted run per shard and language, as pages. ``widths`` is each term's source count."""
        langs, sources = (
            pa.array([group_key[i] for group_key in self._groups], pa.string())
            for i in (0, 1)
        )
        term_ids, group_ids = np.divmod(self._postings["key"].to_numpy(), 1 << 32)
        shard_ids = (hashes(self._terms) % shards).astype(np.int64)[term_ids]
        run_ids = (
            shard_ids * len(langs)
            + langs.dictionary_encode().indices.to_numpy()[group_ids]
        )
        order = np.lexsort((pc.rank(self._terms).to_numpy()[term_ids], run_ids))
        term_ids = term_ids[order]
        group_ids = group_ids[order]
        shard_ids = shard_ids[order]
        run_ids = run_ids[order]

        entry_starts = np.flatnonzero(
            np.diff(term_ids, prepend=-1) | np.diff(run_ids, prepend=-1)
        )
        index_in_run = np.arange(len(entry_starts)) - np.searchsorted(
            run_ids[entry_starts], run_ids[entry_starts]
        )
        page_starts = np.flatnonzero(index_in_run % _TERMS_PER_PAGE == 0)

        def paginate(values, starts: np.ndarray) -> pa.ListArray:
            return pa.ListArray.from_arrays(np.append(starts, len(values)), values)

        return pa.record_batch(
            {
                "shard": shard_ids[entry_starts[page_starts]],
                "lang": langs.take(group_ids[entry_starts[page_starts]]),
                "terms": paginate(
                    self._terms.take(term_ids[entry_starts]), page_starts
                ),
                "docs": paginate(
                    np.add.reduceat(
                        self._postings["docs"].to_numpy()[order], entry_starts
                    ),
                    page_starts,
                ),
                "widths": paginate(
                    np.diff(entry_starts, append=len(term_ids)), page_starts
                ),
                "sources": paginate(sources.take(group_ids), entry_starts[page_starts]),
                "uses": paginate(
                    self._postings["uses"].to_numpy()[order], entry_starts[page_starts]
                ),
            }
        )


def merge_pages(pages: Iterable[Iterator[TermEntry]]) -> Iterator[TermEntry]:
    """Merge term-sorted pages into one sorted stream of entries. Pages must be ordered by their first term."""
    heap: list[tuple[str, int, TermEntry, Iterator[TermEntry]]] = []

    def pop_min_entry() -> TermEntry:
        _, page_index, entry, page = heap[0]
        if next_entry := next(page, None):
            heapq.heapreplace(heap, (next_entry[0], page_index, next_entry, page))
        else:
            heapq.heappop(heap)
        return entry

    for page_index, page in enumerate(pages):
        first_entry = next(page)
        while heap and heap[0][0] <= first_entry[0]:
            yield pop_min_entry()
        heapq.heappush(heap, (first_entry[0], page_index, first_entry, page))
    while heap:
        yield pop_min_entry()


def _read_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, str], Iterator[TermEntry]]]:
    """Yield ``((shard, lang), entries)`` for each page."""

    def iter_entries(
        terms: list, doc_counts: list, widths: list, sources: list, term_counts: list
    ) -> Iterator[TermEntry]:
        postings = zip(sources, term_counts)
        return zip(
            terms, doc_counts, (list(islice(postings, width)) for width in widths)
        )

    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_BATCH):
            shards, langs, *list_columns = batch.slice(start, _PAGES_PER_BATCH).columns
            yield from zip(
                zip(shards.to_pylist(), langs.to_pylist()),
                map(iter_entries, *map(python_lists, list_columns)),
            )


def _aggregate_frequencies(
    entries: Iterator[TermEntry], min_docs: int
) -> Iterator[tuple[str, str, int, int, bool]]:
    for term, term_entries in groupby(entries, itemgetter(0)):
        doc_frequency, counts_by_source = 0, {}
        for _, doc_count, postings in term_entries:
            doc_frequency += doc_count
            for source, count in postings:
                counts_by_source[source] = counts_by_source.get(source, 0) + count
        if doc_frequency >= min_docs:
            lang_total = sum(counts_by_source.values())
            for i, (source, count) in enumerate(counts_by_source.items()):
                yield term, source, count, lang_total, i == 0
