"""SentencePiece encoding and decoding, with oversized documents distributed across tasks by a max-plus parallel scan.

An oversized text is split into chunks at arbitrary positions, even mid-word. Each chunk yields a small transfer matrix
of the best scores between the states at its two boundaries. Multiplying the matrices determines the state at every
boundary, after which each chunk backtracks its own part of the best path. Regular texts use the same recurrence
without a shuffle, treating each distinct word as a chunk with known boundary states.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.llm.arrays import (
    sizes_to_offsets,
    to_byte_buffer,
    release_memory,
    split_by_bytes,
    equal_key_slices,
)
from mostrador.llm.frames import (
    pack_passthrough_columns,
    restore_passthrough_columns,
    stored,
)
from mostrador.llm.subwords.max_plus import (
    BOUNDARY_MARKER,
    ChunkBatch,
    TransitionWeights,
    find_boundary_states,
)
from mostrador.llm.subwords.vocabulary import SPACE_MARKER, Vocabulary

Batches = Iterable[pa.RecordBatch]

_LATTICE_BYTES = 1 << 18
_WORD_LATTICE_BYTES = 1 << 17
_MAX_CACHE_BYTES = 8 << 20
_IDS_PER_BATCH = 1 << 17
_CHUNKS_PER_WORD = 8


def encode(
    docs: DataFrame,
    model_path: str,
    giant_bytes: int = 1 << 16,
    chunk_characters: int = 512,
) -> DataFrame:
    """Return ``docs`` with the token ``ids`` of each full text under a unigram or BPE model, without BOS or EOS tokens.

    Texts larger than ``giant_bytes`` are scanned in parallel chunks of ``chunk_characters``. The ids match the
    SentencePiece library, except that ties between equally likely unigram segmentations may be broken differently
    and user-defined symbols get no precedence. A null text gives null ids and an empty text an empty array.
    ``round_trip`` indicates whether decoding the ids reproduces the text. Document ids are not used. All rows and
    columns are preserved, except that existing ``ids`` and ``round_trip`` columns are overwritten. Empty input
    produces empty output.
    """
    vocabulary = Vocabulary(model_path)
    scan = _ChunkScan(TransitionWeights(vocabulary), chunk_characters)
    decoder = _make_decoder(vocabulary)
    word_encoder = _WordEncoder(scan)
    # A Python worker keeps its copy of a broadcast across tasks, so its first encoder's word cache is reused.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    @F.arrow_udf("ids array<int>, round_trip boolean")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = worker_cache.value.setdefault("encoder", word_encoder)
        for texts in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in split_by_bytes(batch)
        ):
            release_memory()
            ids = encoder.encode(texts)
            round_trip = pc.equal(decoder(ids), texts)
            yield pa.StructArray.from_arrays(
                [ids, round_trip], ["ids", "round_trip"], mask=texts.is_null()
            )

    rows = docs.select("text", pack_passthrough_columns())
    is_oversized = F.coalesce(F.octet_length("text") > giant_bytes, F.lit(False))
    oversized_rows = stored(
        rows.filter(is_oversized).withColumn("key", F.monotonically_increasing_id())
    )
    encoded_oversized = oversized_rows.join(
        scan.across_tasks(oversized_rows.select("key", "text")), "key"
    ).drop("key")
    encoded_oversized = encoded_oversized.withColumn(
        "round_trip", F.arrow_udf(decoder, "string")("ids") == F.col("text")
    )
    encoded_regular = (
        rows.filter(~is_oversized)
        .withColumn("encoded", encode_udf("text"))
        .select("text", "row", "encoded.*")
    )
    result = encoded_regular.unionByName(encoded_oversized)
    if not len(vocabulary.byte_ids):
        result = result.withColumn(
            "ids", _collapse_unknown_runs(F.col("ids"), vocabulary.unknown)
        )
    return restore_passthrough_columns(
        result.fillna(True, "round_trip"), "text", "ids", "round_trip"
    )


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode an array of token ids to text. This is lossless if the model preserves all characters and whitespace.

    SentencePiece represents spaces as U+2581, so that character decodes to a space. Invalid UTF-8 bytes become
    U+FFFD. Control ids, nulls and out-of-vocabulary ids are skipped, and a null array decodes to null.
    """
    return F.arrow_udf(_make_decoder(Vocabulary(model_path)), "string")(ids)


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    piece_bytes = [b""] * (len(vocabulary.pieces) + 1)
    piece_bytes[vocabulary.unknown] = vocabulary.processor.decode(
        [vocabulary.unknown]
    ).encode()
    for byte_value, piece_id in enumerate(vocabulary.byte_ids):
        piece_bytes[piece_id] = bytes([byte_value])
    for piece_id in vocabulary.ordinary:
        piece_bytes[piece_id] = vocabulary.pieces[piece_id].encode()
    lookup_table = pa.array(piece_bytes, pa.large_binary())
    dummy_prefix = (
        SPACE_MARKER
        if vocabulary.processor.normalize("a").startswith(SPACE_MARKER)
        else ""
    )

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        codecs.register_error(
            "each_byte", lambda error: ("\N{REPLACEMENT CHARACTER}", error.start + 1)
        )
        texts = []
        for batch_slice in equal_key_slices(
            id_lists.offsets.to_numpy()[:-1] // _IDS_PER_BATCH
        ):
            ids = id_lists[batch_slice].flatten().fill_null(-1).to_numpy()
            data, piece_offsets = to_byte_buffer(
                lookup_table.take(
                    np.minimum(ids.astype(np.uint64), len(lookup_table) - 1)
                )
            )
            text_offsets = piece_offsets[
                sizes_to_offsets(
                    id_lists[batch_slice].value_lengths().fill_null(0).to_numpy()
                )
            ]
            decoded = (
                str(data[start:end], "utf-8", "each_byte")
                for start, end in pairwise(text_offsets)
            )
            texts += (
                text.removeprefix(dummy_prefix).replace(SPACE_MARKER, " ")
                for text in decoded
            )
        return pa.array(texts, pa.string(), mask=id_lists.is_null())

    return decode_ids


class _WordEncoder:
    """Encodes regular texts word by word, caching the first words it sees, which tend to be the most frequent."""

    def __init__(self, scan: _ChunkScan):
        self._scan, self._weights = scan, scan.weights
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = self._cut(texts)
        cache_indices = (
            pc.index_in(words.dictionary, self._words).fill_null(-1).to_numpy().copy()
        )
        new_words = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        paths = (
            self._best_paths(new_words[batch_slice])
            for batch_slice in split_by_bytes(new_words, _WORD_LATTICE_BYTES)
        )
        known_ids = pa.concat_arrays([self._ids, *paths])
        if self._words.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                known_ids,
            )
        ids = known_ids.take(cache_indices[words.indices.to_numpy()])
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _best_paths(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one vectorised batch, chunking very long ones such as those in scripts without spaces."""
        sizes = pc.utf8_length(words).to_numpy() + 1
        if sizes.max() > _CHUNKS_PER_WORD * self._scan.size:
            return self._scan.in_task(words)
        return ChunkBatch(
            self._weights,
            pc.binary_join_element_wise(BOUNDARY_MARKER, words, BOUNDARY_MARKER, ""),
            1,
            sizes,
        ).best_paths(0, 0)

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split the normalised texts before each run of spaces, unless the vocabulary has pieces that span words."""
        vocabulary = self._weights.vocabulary
        normalised = map(
            vocabulary.processor.normalize, texts.fill_null("").to_pylist()
        )
        data, text_offsets = to_byte_buffer(pa.array(normalised, pa.string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        if vocabulary.splits_words:
            first_byte, second_byte, third_byte = SPACE_MARKER.encode()
            space_offsets = np.flatnonzero(
                (data[:-2] == first_byte)
                & (data[1:-1] == second_byte)
                & (data[2:] == third_byte)
            )
            is_boundary[space_offsets[np.diff(space_offsets, prepend=-4) > 3]] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)


@dataclass(frozen=True)
class _ChunkScan:
    """Parallel scan over chunks of ``size`` characters, each identified by its text's ``key`` and its ``start``."""

    weights: TransitionWeights
    size: int

    def across_tasks(self, texts: DataFrame) -> DataFrame:
        """Return the ``ids`` per ``key``. The scan gathers only a text's matrices in one task; they are smaller than it."""

        def split_into_chunks(batches: Batches) -> Batches:
            normalise = self.weights.vocabulary.processor.normalize
            for batch in batches:
                yield from map(
                    self._cut,
                    batch["key"].to_pylist(),
                    (normalise(text.as_py()) for text in batch["text"]),
                )

        chunks = texts.mapInArrow(
            split_into_chunks,
            "key long, start long, context string, margin long, size long",
        )
        chunks = chunks.repartition("key", "start")
        summaries = chunks.mapInArrow(
            self._summarise,
            "key long, start long, exits array<long>, matrix array<double>",
        )
        states = summaries.groupBy("key").applyInArrow(
            self._combine, "key long, start long, entry long, exit long"
        )
        encoded_chunks = chunks.join(states, ["key", "start"]).mapInArrow(
            self._trace, "key long, start long, ids array<int>"
        )
        sorted_chunks = F.sort_array(F.collect_list(F.struct("start", "ids")))
        return encoded_chunks.groupBy("key").agg(
            F.flatten(sorted_chunks.ids).alias("ids")
        )

    def in_task(self, texts: pa.Array) -> pa.ListArray:
        """Run the same scan on already normalised texts within the current task."""
        batches = list(starmap(self._cut, enumerate(texts.to_pylist())))
        chunks = pa.concat_batches(batches)
        offsets = sizes_to_offsets(list(map(len, batches)))
        summaries = pa.Table.from_batches(self._summarise([chunks]))
        states = pa.concat_tables(
            self._combine(summaries[start:end]) for start, end in pairwise(offsets)
        )
        for name in ("entry", "exit"):
            chunks = chunks.append_column(name, states[name].combine_chunks())
        ids = pa.concat_batches(self._trace([chunks]))["ids"]
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def _cut(self, key: int, text: str) -> pa.RecordBatch:
        padded_text = BOUNDARY_MARKER + text + BOUNDARY_MARKER
        margin = self.weights.vocabulary.longest
        starts = np.arange(1, len(padded_text), self.size)
        contexts = [
            padded_text[max(start - margin, 0) : start + self.size + margin]
            for start in starts
        ]
        extents = {
            "margin": np.minimum(starts, margin),
            "size": np.minimum(len(padded_text) - starts, self.size),
        }
        return pa.record_batch(
            {"key": np.full(len(starts), key), "start": starts, "context": contexts}
            | extents
        )

    def _summarise(self, batches: Batches) -> Batches:
        for rows, chunks in self._solvable(batches):
            exits, matrices = zip(*chunks.transfer_matrices())
            summary = rows.select(["key", "start"]).append_column(
                "exits", pa.array(exits)
            )
            yield summary.append_column(
                "matrix", pa.array([matrix.ravel() for matrix in matrices])
            )

    @staticmethod
    def _combine(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("start")
        exits = summaries["exits"].to_numpy()
        matrices = [
            flat_matrix.reshape(-1, len(states))
            for flat_matrix, states in zip(summaries["matrix"].to_numpy(), exits)
        ]
        path = np.array(
            [
                0,
                *(
                    states[state_index]
                    for states, state_index in zip(
                        exits, find_boundary_states(matrices)[1:]
                    )
                ),
            ]
        )
        return pa.table(
            {
                "key": summaries["key"],
                "start": summaries["start"],
                "entry": path[:-1],
                "exit": path[1:],
            }
        )

    def _trace(self, batches: Batches) -> Batches:
        for rows, chunks in self._solvable(batches):
            ids = chunks.best_paths(rows["entry"].to_numpy(), rows["exit"].to_numpy())
            yield rows.select(["key", "start"]).append_column("ids", ids)

    def _solvable(
        self, batches: Batches
    ) -> Iterable[tuple[pa.RecordBatch, ChunkBatch]]:
        for batch in batches:
            for rows in (
                batch[batch_slice]
                for batch_slice in split_by_bytes(batch["context"], _LATTICE_BYTES)
            ):
                yield rows, ChunkBatch(
                    self.weights,
                    rows["context"],
                    rows["margin"].to_numpy(),
                    rows["size"].to_numpy(),
                )


def _collapse_unknown_runs(ids: Column, unknown_id: int) -> Column:
    """Collapse consecutive unknown ids into one, as SentencePiece does for models without byte fallback."""
    return F.filter(
        ids,
        lambda piece_id, index: (piece_id != unknown_id)
        | ~F.get(ids, index - 1).eqNullSafe(unknown_id),
    )
