"""Table definitions: schemas, column defaults and constraints.

Parquet does not enforce these; ``mostrador.operators.validation`` validates rows against the constraints.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


@dataclass(frozen=True)
class Rule:
    """A constraint, reported as ``name`` on ``column``. As in SQL, a condition that evaluates to null passes."""

    name: str
    column: str
    condition: str | None = None
    unique_on: tuple[str, ...] = ()
    parent: str | None = None
    cascades: bool = False

    def without_uniqueness(self) -> Rule:
        """Return this rule without its uniqueness check, so that each row can be validated independently."""
        return replace(self, unique_on=())


def key(*columns: str) -> Rule:
    """Build a primary key constraint: the columns must be non-null and unique in combination."""
    not_null_condition = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    return Rule("key", ",".join(columns), not_null_condition, unique_on=columns)


def unique(*expressions: str) -> Rule:
    """No two rows agree in all these columns or SQL expressions, such as ``lower(email)``."""
    return Rule("unique", ",".join(expressions), unique_on=expressions)


def required(column: str) -> Rule:
    return Rule("required", column, f"{column} IS NOT NULL")


def check(column: str, condition: str, name: str = "check") -> Rule:
    return Rule(name, column, condition)


def one_of(column: str, values: Iterable[str], name: str = "check") -> Rule:
    return Rule(name, column, f"{column} IN ({', '.join(map(repr, values))})")


def max_length(column: str, max_code_points: int) -> Rule:
    return Rule("length", column, f"char_length({column}) <= {max_code_points}")


def references(column: str, parent: str, cascades: bool = False) -> Rule:
    """Build a foreign key constraint referencing ``parent``. ``cascades`` enables ``ON DELETE CASCADE`` behaviour."""
    return Rule("reference", column, parent=parent, cascades=cascades)


def _is_type_compatible(stored_type: str, target_type: str) -> bool:
    decimal_matches = [
        re.fullmatch(r"decimal\((\d+),(\d+)\)", sql_type)
        for sql_type in (stored_type, target_type)
    ]
    if all(decimal_matches):
        (precision, scale), (target_precision, target_scale) = (
            map(int, match.groups()) for match in decimal_matches
        )
        return target_scale == scale and target_precision >= precision
    return stored_type == target_type or (stored_type, target_type) == ("int", "bigint")


class Segment(NamedTuple):
    """Metadata for one segment of an upserted table.

    ``size`` is the number of keys it supersedes in older segments. ``keys`` is the folder that lists those keys,
    or ``None`` if the segment's own rows contain all of them.
    """

    size: int
    keys: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition: column names and SQL types, constraints, and SQL defaults for missing columns.

    A derived table (a materialized copy or an index) names its ``source`` table and any ``joined`` table, and is
    dropped when either changes. Copies with the same ``buckets`` (bucket key and count) can be joined and aggregated
    on that key without a shuffle. ``shards`` is a derived table's number of hash partitions. All its files are written
    with the Parquet ``options``. A table upserted on ``segment_key`` has one ``segments`` entry per folder.
    """

    columns: Mapping[str, str]
    rules: tuple[Rule, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    source: str | None = None
    joined: str | None = None
    buckets: tuple[str, int] | None = None
    shards: int | None = None
    partition_by: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    segment_key: str | None = None
    segments: tuple[Segment, ...] = ()

    @classmethod
    def from_dict(cls, data: Mapping) -> Table:
        """Deserialize the output of ``dataclasses.asdict``, including after a JSON round trip."""
        rules = tuple(
            Rule(**{**rule, "unique_on": tuple(rule["unique_on"])})
            for rule in data["rules"]
        )
        tuple_fields = dict(
            rules=rules,
            buckets=data["buckets"] and tuple(data["buckets"]),
            partition_by=tuple(data.get("partition_by", ())),
            segments=tuple(Segment(*segment) for segment in data.get("segments", ())),
        )
        return cls(**{**data, **tuple_fields})

    @property
    def sources(self) -> tuple[str, ...]:
        return tuple(filter(None, (self.source, self.joined)))

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def key_ddl(self) -> str:
        return f"`{self.segment_key}` {self.columns[self.segment_key]}"

    def readable_as(self, df: DataFrame) -> bool:
        """Return whether this table's files can be read with ``df``'s schema: same columns, same or wider types."""
        target_types = dict(df.dtypes)
        type_checks = (
            _is_type_compatible(stored_type, target_types[name])
            for name, stored_type in self.columns.items()
        )
        return target_types.keys() == self.columns.keys() and all(type_checks)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.options(**self.options).partitionBy(*self.partition_by)

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {sql_type}) AS `{name}`"
            for name, sql_type in self.columns.items()
        )
        return spark.range(0).selectExpr(*null_exprs).limit(0)

    def conform(self, df: DataFrame) -> DataFrame:
        """Align ``df`` with the schema for insertion: select the declared columns and fill missing ones with defaults.

        A column with a wider type than declared keeps that type, so large amounts do not overflow.
        """
        input_columns = set(df.columns)
        aligned_df = df.selectExpr(
            *(
                (
                    f"`{name}`"
                    if name in input_columns
                    else f"{self.defaults.get(name, 'NULL')} AS `{name}`"
                )
                for name in self.columns
            )
        )
        return aligned_df.unionByName(self.empty(df.sparkSession))
