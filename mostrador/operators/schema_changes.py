"""Schema changes, each with its effect on the table definition and its rows.

A change only builds a proposal; ``mostrador.plans.maintenance.evolution`` validates the rows and publishes it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from mostrador.sources.tables import Rule, Table, check


class TableDraft(NamedTuple):
    """A table's definition and rows during a schema migration."""

    declared: Table
    rows: DataFrame


class ChangeProposal(NamedTuple):
    """The table after a change (``None`` if dropped). Valid only if no row of ``tested`` violates ``rules``."""

    result: TableDraft | None
    rules: tuple[Rule, ...] = ()
    tested: DataFrame | None = None


def _references_column(rule: Rule, column: str) -> bool:
    return column in rule.column.replace("(", ",").replace(")", ",").split(",")


@dataclass(frozen=True)
class AddColumn:
    """Add a column, backfilled with the SQL expression ``default``. Skipped if it exists."""

    table: str
    column: str
    sql_type: str
    default: str = "NULL"
    rules: tuple[Rule, ...] = ()

    def propose(self, spark: SparkSession, draft: TableDraft) -> ChangeProposal | None:
        old_table = draft.declared
        if self.column in old_table.columns:
            return None
        default_expr = f"CAST({self.default} AS {self.sql_type})"
        new_table = Table(
            {**old_table.columns, self.column: self.sql_type},
            old_table.rules + self.rules,
            {**old_table.defaults, self.column: default_expr},
        )
        backfilled_df = draft.rows.withColumn(self.column, F.expr(default_expr))
        return ChangeProposal(
            TableDraft(new_table, backfilled_df), self.rules, backfilled_df
        )


@dataclass(frozen=True)
class ChangeType:
    """Convert a column, or the SQL expression ``using``, such as ``round(precio)``, in its place.

    Refused if a value does not fit the new type or would lose digits in it, or if the values that ``using`` makes
    break one of the column's rules.
    """

    table: str
    column: str
    sql_type: str
    using: str | None = None

    def propose(self, spark: SparkSession, draft: TableDraft) -> ChangeProposal:
        cast_df = draft.rows.withColumn("_offered", F.expr(self.using or self.column))
        cast_df = cast_df.withColumn(
            self.column, F.col("_offered").try_cast(self.sql_type)
        )
        source_type, target_type = (
            cast_df.schema[name].dataType for name in ("_offered", self.column)
        )
        if not isinstance(source_type, StringType):
            lossless_expr = (
                f"try_cast({self.column} AS {source_type.simpleString()}) <=> _offered"
            )
        elif isinstance(target_type, NumericType):
            lossless_expr = (
                f"try_cast(_offered AS double) <=> double(string({self.column}))"
            )
        else:
            lossless_expr = "true"
        cast_rule = check(
            self.column,
            f"_offered IS NULL OR {self.column} IS NOT NULL AND {lossless_expr}",
        )
        column_rules = (
            rule
            for rule in draft.declared.rules
            if self.using and _references_column(rule, self.column)
        )
        new_table = replace(
            draft.declared,
            columns={**draft.declared.columns, self.column: self.sql_type},
        )
        return ChangeProposal(
            TableDraft(new_table, cast_df.drop("_offered")),
            (cast_rule, *column_rules),
            cast_df,
        )


@dataclass(frozen=True)
class DropColumn:
    """Drop a column along with its default and constraints. Skipped if it does not exist."""

    table: str
    column: str

    def propose(self, spark: SparkSession, draft: TableDraft) -> ChangeProposal | None:
        old_table = draft.declared
        if self.column not in old_table.columns:
            return None
        new_table = Table(
            {
                name: sql_type
                for name, sql_type in old_table.columns.items()
                if name != self.column
            },
            tuple(
                rule
                for rule in old_table.rules
                if not _references_column(rule, self.column)
            ),
            {
                name: default
                for name, default in old_table.defaults.items()
                if name != self.column
            },
        )
        return ChangeProposal(TableDraft(new_table, draft.rows.drop(self.column)))


@dataclass(frozen=True)
class AddRule:
    """Add a constraint. Rejected if existing rows violate it."""

    table: str
    rule: Rule

    @property
    def column(self) -> str:
        return self.rule.column

    def propose(self, spark: SparkSession, draft: TableDraft) -> ChangeProposal | None:
        if self.rule in draft.declared.rules:
            return None
        new_table = replace(draft.declared, rules=(*draft.declared.rules, self.rule))
        return ChangeProposal(
            TableDraft(new_table, draft.rows), (self.rule,), draft.rows
        )


@dataclass(frozen=True)
class DropRule:
    """Drop a constraint. Skipped if it does not exist."""

    table: str
    rule: Rule

    @property
    def column(self) -> str:
        return self.rule.column

    def propose(self, spark: SparkSession, draft: TableDraft) -> ChangeProposal | None:
        if self.rule not in draft.declared.rules:
            return None
        remaining_rules = tuple(
            rule for rule in draft.declared.rules if rule != self.rule
        )
        return ChangeProposal(
            TableDraft(replace(draft.declared, rules=remaining_rules), draft.rows)
        )


@dataclass(frozen=True)
class CreateTable:
    """Create an empty table. Skipped if it exists."""

    table: str
    declared: Table

    @property
    def column(self) -> str:
        return self.declared.id_column

    def propose(
        self, spark: SparkSession, draft: TableDraft | None
    ) -> ChangeProposal | None:
        return (
            None
            if draft
            else ChangeProposal(TableDraft(self.declared, self.declared.empty(spark)))
        )


@dataclass(frozen=True)
class DropTable:
    """Drop a table from subsequent revisions. Skipped if it does not exist.

    Rejected if constraints on other tables reference it, unless ``with_references`` is set to drop those too.
    """

    table: str
    with_references: bool = False
    column = None

    def propose(
        self, spark: SparkSession, draft: TableDraft | None
    ) -> ChangeProposal | None:
        return ChangeProposal(None) if draft else None


SchemaChange = (
    AddColumn | ChangeType | DropColumn | AddRule | DropRule | CreateTable | DropTable
)
