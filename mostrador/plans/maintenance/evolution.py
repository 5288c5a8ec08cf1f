"""Apply schema migrations to stored tables without losing rows or adding constraints that existing rows violate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators.dml import filter_new_rows
from mostrador.operators.joins import union_all
from mostrador.operators.schema_changes import (
    AddColumn,
    AddRule,
    SchemaChange,
    CreateTable,
    TableDraft,
    DropColumn,
    DropRule,
    DropTable,
)
from mostrador.operators.validation import count_violations
from mostrador.plans.maintenance.loading import insert_rows
from mostrador.session import checkpoint, resolve_output_dir
from mostrador.sources.schemas import TABLES
from mostrador.sources.shop import Shop, revise_output
from mostrador.sources.tables import check, max_length, unique

PLANNED_CHANGES = (
    AddColumn(
        "productos",
        "descuento",
        "decimal(5,2)",
        "0",
        (check("descuento", "descuento BETWEEN 0 AND 100"),),
    ),
    AddColumn("pedidos", "notas", "string"),
    AddRule("clientes", max_length("telefono", 30)),
    AddRule("productos", unique("nombre")),
    AddColumn("productos", "ram_gb", "int"),
    CreateTable("cupones", TABLES["cupones"]),
    DropColumn("productos", "descuento"),
)

LOAD_REVIEWS_STEP = "load the submitted reviews"
DROP_TRIAL_STEPS = (
    LOAD_REVIEWS_STEP,
    DropRule("resenas", unique("producto_id", "cliente_id")),
    LOAD_REVIEWS_STEP,
    DropTable("productos"),
    DropTable("productos", with_references=True),
    LOAD_REVIEWS_STEP,
    DropTable("resenas"),
    DropTable("resenas"),
)


def evolve_store_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    changes: Sequence[SchemaChange] = PLANNED_CHANGES,
) -> DataFrame:
    """Apply schema changes in order and report the outcome and resulting table state for each.

    A refused or skipped change does not block later changes. Each modified table is written once, at the end.
    """
    steps = zip(changes, apply_schema_changes(Shop(spark, data_dir), changes, out_dir))
    return union_all(
        _describe_change(spark, step, change, *result)
        for step, (change, result) in enumerate(steps, start=1)
    )


def drop_schema_objects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop constraints and tables in a sandbox, interleaved with loads, and report row counts after each step.

    The sandbox is created in ``out_dir`` with copies of the products and customers and an empty ``resenas``. Each load
    tries to insert the submitted reviews that are not yet stored, under the constraints in effect at that step.
    Every applied step commits a new version.
    """
    shop = Shop(spark, data_dir)
    sandbox_dir = resolve_output_dir(spark, out_dir)
    if set(Shop(spark, sandbox_dir)) - {
        "productos",
        "clientes",
        "resenas",
        "resenas_cuarentena",
    }:
        raise ValueError(
            f"The trial drops tables, so it needs a folder of its own, but {sandbox_dir} holds others."
        )
    with revise_output(spark, sandbox_dir) as sandbox:
        for name in ("productos", "clientes"):
            sandbox.replace(name, shop[name], declared=shop.declared(name))
        sandbox.replace(
            "resenas", TABLES["resenas"].empty(spark), declared=TABLES["resenas"]
        )
        sandbox.drop("resenas_cuarentena")

    submitted_df = checkpoint(shop["resenas_recibidas"].distinct())
    step_reports = []
    for step, change in enumerate(DROP_TRIAL_STEPS, start=1):
        if change is LOAD_REVIEWS_STEP:
            new_reviews_df = filter_new_rows(
                sandbox["resenas"], submitted_df, ["resena_id"]
            )
            insert_rows(
                sandbox,
                {"resenas": new_reviews_df},
                sandbox_dir,
                on_violation="quarantine",
            )
            outcome = "applied"
        else:
            outcome = apply_schema_changes(sandbox, [change], sandbox_dir)[0].outcome
        sandbox = Shop(spark, sandbox_dir)
        count_cols = (
            (
                sandbox[name].agg(F.count("*")).scalar()
                if name in sandbox
                else F.lit(None).cast("bigint")
            ).alias(metric)
            for name, metric in (
                ("resenas", "review_count"),
                ("productos", "product_count"),
            )
        )
        step_reports.append(
            spark.sql(f"SELECT {step} AS step, '{outcome}' AS outcome").select(
                "*", *count_cols
            )
        )
    return union_all(step_reports)


class SchemaChangeResult(NamedTuple):
    """The outcome of a schema change, the number of rows or tables that blocked it, and the resulting table."""

    outcome: str
    violations: int
    table: TableDraft | None


def apply_schema_changes(
    shop: Shop, changes: Sequence[SchemaChange], out_dir: str | None = None
) -> list[SchemaChangeResult]:
    """Validate changes in order and commit the applied ones as one version. Constraint changes rewrite no data."""
    originals = {name: TableDraft(shop.declared(name), shop[name]) for name in shop}
    drafts, results = dict(originals), []
    for change in changes:
        if not drafts.get(change.table) and not isinstance(
            change, CreateTable | DropTable
        ):
            raise KeyError(f"{change} changes a table that does not exist.")
        proposal = change.propose(shop.spark, drafts.get(change.table))
        num_violations = (
            sum(
                count_violations(proposal.tested, rule, shop) for rule in proposal.rules
            )
            if proposal
            else 0
        )
        child_drafts = {}
        if proposal and isinstance(change, DropTable):
            child_drafts = _drop_foreign_keys_to(drafts, change.table)
            num_violations = 0 if change.with_references else len(child_drafts)
        outcome = (
            "skipped"
            if proposal is None
            else "refused" if num_violations else "applied"
        )
        if outcome == "applied":
            drafts |= child_drafts | {change.table: proposal.result}
        results.append(
            SchemaChangeResult(outcome, num_violations, drafts.get(change.table))
        )

    if changed_drafts := {
        name: draft
        for name, draft in drafts.items()
        if draft is not originals.get(name)
    }:
        with shop.revise(out_dir) as revision:
            for name, draft in changed_drafts.items():
                if not draft:
                    revision.drop(name)
                elif name in originals and draft.rows is originals[name].rows:
                    revision.adopt(name, draft.declared, shop.paths(name))
                else:
                    revision.replace(name, draft.rows, declared=draft.declared)
    return results


def _drop_foreign_keys_to(
    drafts: Mapping[str, TableDraft | None], parent: str
) -> dict[str, TableDraft]:
    """Return drafts of the other tables that reference ``parent``, with those foreign keys removed."""
    child_drafts = {}
    for name, draft in drafts.items():
        if (
            draft
            and name != parent
            and any(rule.parent == parent for rule in draft.declared.rules)
        ):
            remaining_rules = tuple(
                rule for rule in draft.declared.rules if rule.parent != parent
            )
            child_drafts[name] = TableDraft(
                replace(draft.declared, rules=remaining_rules), draft.rows
            )
    return child_drafts


def _describe_change(
    spark: SparkSession,
    step: int,
    change: SchemaChange,
    outcome: str,
    num_violations: int,
    draft: TableDraft | None,
) -> DataFrame:
    df = draft.rows if draft else spark.range(0)
    return df.agg(
        F.lit(step).alias("step"),
        F.lit(change.table).alias("table_name"),
        F.lit(change.column).cast("string").alias("column_name"),
        F.lit(outcome).alias("outcome"),
        F.lit(num_violations).cast("bigint").alias("violations"),
        F.count("*").alias("row_count"),
        F.count(change.column if change.column in df.columns else F.lit(None)).alias(
            "filled"
        ),
    )
