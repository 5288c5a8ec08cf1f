"""Generate ids for rows inserted into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.operators.dml import find_referencing_tables
from mostrador.operators.joins import union_all
from mostrador.operators.ranking import highest_id, with_global_row_number
from mostrador.sources.shop import Shop


def with_new_ids(
    df: DataFrame, shop: Shop, table: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign consecutive unused ids of ``table`` to the rows of ``df``, ordered by ``order_by``."""
    return with_global_row_number(
        df, order_by, shop.declared(table).id_column, after=last_used_id(shop, table)
    )


def last_used_id(shop: Shop, table: str) -> int:
    """Return the highest stored, archived or referenced id, so that new ids never match an orphaned foreign key."""
    id_column = shop.declared(table).id_column
    columns = [
        (name, id_column) for name in (table, f"{table}_historico") if name in shop
    ]
    columns += [
        (name, rule.column) for name, rule in find_referencing_tables(shop, table)
    ]
    id_dfs = [shop[name].select(F.col(column).alias("id")) for name, column in columns]
    return highest_id(union_all(id_dfs), "id") if id_dfs else 0
