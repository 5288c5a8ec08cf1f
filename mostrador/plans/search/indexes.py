"""Incremental maintenance of the product text indexes, at a cost proportional to the changes.

Any change to a table drops its indexes from the new version, but the version's notes record the index files and the
last version they were valid for. Diffing the table files replaced or added since then yields the ids whose text
changed, and only their postings are written, as a new segment. A stock-only or price-only change writes no postings.

Alongside its postings, each index stores a basis table recording what was indexed. If the baseline files no longer
exist, or the texts now come from a different source table, all texts are diffed against the basis table instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.operators import inverted_index
from mostrador.operators.differences import Baseline, differences, read_unshared_files
from mostrador.operators.joins import broadcast_if_small
from mostrador.operators.layout import (
    estimate_shard_count,
    shard_id,
    ensure_parallelism,
)
from mostrador.operators.segments import upsert
from mostrador.session import by_default, checkpoint
from mostrador.sources.shop import Revision, Shop
from mostrador.sources.tables import Table

TEXT_COLUMNS = ("nombre", "descripcion")

_ID_COLUMN = "producto_id"


@dataclass(frozen=True)
class TextIndex:
    """A text index on ``source``. Table ``name`` stores the output of ``postings``, table ``basis`` that of ``kept``.

    Both functions take a DataFrame of ``producto_id`` and the text columns. If searches fetch rows from ``basis``,
    it is hash-partitioned by id into ``basis_shards`` shards per postings shard.
    """

    name: str
    postings: Callable[[DataFrame], DataFrame]
    basis: str
    kept: Callable[[DataFrame], DataFrame]
    basis_shards: int = 0
    source: str = "productos"


def with_index(
    shop: Shop,
    index: TextIndex,
    out_dir: str | None,
    *,
    rebuild: bool = False,
    like: TextIndex | None = None,
) -> Shop:
    """Return the shop with an up-to-date ``index``, updated from its last version in ``out_dir`` or ``shop``.

    If there is no previous version, start from the ``like`` index or else build from scratch. If the index is already
    published for the source table's current files, nothing is read or published.
    """
    candidate_shops = (
        [] if rebuild else [Shop(shop.spark, out_dir), shop] if out_dir else [shop]
    )
    source_stamp = shop.stamp(index.source)
    tables = (index.name, index.basis)
    basis_names = index.basis, (like or index).basis
    prior_indexes = [
        (candidate, candidate.notes[name])
        for name in basis_names
        for candidate in candidate_shops
        if name in candidate.notes
    ]
    for candidate, metadata in prior_indexes:
        if (
            metadata["files"] == source_stamp
            and [name in candidate and candidate.paths(name) for name in tables]
            == metadata["paths"]
        ):
            return candidate

    with by_default(shop.spark, inverted_index.WRITE_SETTINGS), shop.revise(
        out_dir
    ) as revision:
        if prior_indexes:
            _, metadata = prior_indexes[0]
            for name, table_def, paths in zip(
                tables, metadata["declared"], metadata["paths"]
            ):
                revision.adopt(
                    name,
                    replace(Table.from_dict(table_def), source=index.source),
                    paths,
                )
            _update_index(
                revision, index, *_get_change_candidates(revision, index, metadata)
            )
        else:
            _build_index(revision, index, _select_text_columns(shop[index.source]))
        table_defs, paths = [asdict(revision.declared(name)) for name in tables], list(
            map(revision.paths, tables)
        )
        baseline = Baseline.of(revision, index.source)
        revision.notes[index.basis] = dict(
            files=source_stamp, declared=table_defs, paths=paths, baseline=baseline
        )
    return revision


def _select_text_columns(rows: DataFrame) -> DataFrame:
    return rows.select(F.col(rows.columns[0]).alias(_ID_COLUMN), *TEXT_COLUMNS)


def _get_change_candidates(
    revision: Revision, index: TextIndex, metadata: dict
) -> tuple[DataFrame, DataFrame]:
    """Return the previously indexed basis rows and the current texts for the ids that may have changed."""
    baseline_shop = (
        Baseline(*metadata["baseline"]).reopen(revision, index.source)
        if "baseline" in metadata
        else None
    )
    if not baseline_shop:
        return revision[index.basis].drop("shard"), _select_text_columns(
            revision[index.source]
        )
    old_texts, new_texts = map(
        _select_text_columns, read_unshared_files(baseline_shop, revision, index.source)
    )
    return index.kept(old_texts), new_texts


def _build_index(revision: Revision, index: TextIndex, texts: DataFrame) -> None:
    row_count = texts.count()
    shards = estimate_shard_count(texts)
    for name, rows, shard_count in (
        (index.name, index.postings(ensure_parallelism(texts)), shards),
        (index.basis, index.kept(texts), shards * index.basis_shards),
    ):
        layout = (
            dict(shards=shard_count, partition_by=("shard",)) if shard_count else {}
        )
        table_def = Table({}, source=index.source, segment_key=_ID_COLUMN, **layout)
        revision.start_segments(
            name, _arranged(rows, shard_count), table_def, row_count
        )


def _update_index(
    revision: Revision, index: TextIndex, old_basis: DataFrame, texts: DataFrame
) -> None:
    changed_ids = broadcast_if_small(
        differences(old_basis, index.kept(texts), _ID_COLUMN).select(_ID_COLUMN)
    )
    if not changed_ids.isEmpty():
        changed_texts = checkpoint(texts.join(changed_ids, _ID_COLUMN, "left_semi"))
        for name, rows in (
            (index.name, index.postings(changed_texts)),
            (index.basis, index.kept(changed_texts)),
        ):
            apply_sharding = partial(_arranged, shards=revision.declared(name).shards)
            upsert(
                revision,
                name,
                apply_sharding(rows),
                revision.declared(name),
                changed_ids,
                apply_sharding,
            )


def _arranged(rows: DataFrame, shards: int | None) -> DataFrame:
    """Shard postings by token, or basis rows by id if the basis table is sharded."""
    if "token" in rows.columns:
        return inverted_index.cluster_postings(rows, shards)
    return (
        rows.withColumn("shard", shard_id(F.col(_ID_COLUMN), shards)).hint(
            "rebalance", "shard"
        )
        if shards
        else rows
    )
