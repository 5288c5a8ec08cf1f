"""Load the document catalogue and publish new versions of it."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions import specs
from mostrador.functions.logic import first_matching_name, is_true, coalesce_zero
from mostrador.operators.dml import update_where
from mostrador.operators.documents import (
    SPEC,
    has_spec,
    matches_product_type,
    spec,
    with_specs,
)
from mostrador.operators.edits import Edit, make_delete_keys_edit, edit_table
from mostrador.operators.joins import (
    broadcast_if_small,
    with_exists_flag,
    skew_join,
    union_all,
)
from mostrador.operators.layout import ensure_parallelism
from mostrador.operators.sequences import with_preceding_aggregates
from mostrador.operators.sieves import prefilter_by_keys
from mostrador.plans.catalog.export import build_product_documents
from mostrador.session import checkpoint
from mostrador.sources import feed
from mostrador.sources.feed import REQUEST_SORT_COLUMNS
from mostrador.sources.json_documents import read_documents, write_documents
from mostrador.sources.shop import Revision, Shop

INSERT = "doc_insertar"
UPDATE = "doc_actualizar"
DELETE = "doc_borrar"
DOCUMENT_REQUEST_TYPES = (INSERT, UPDATE, DELETE)

# Maps each field of an inserted document to its source column in the request. Unmapped fields are null.
INSERT_COLUMN_MAPPING = dict(
    nombre="nombre",
    precio="importe",
    stock="cantidad",
    categoria="categoria",
    specs="specs",
)

SYNCED_FIELDS = ("nombre", "descripcion", "precio", "stock", "activo", "categoria")


def catalog_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the raw catalogue dump, quarantining documents whose specs are malformed or not a JSON object.

    Valid documents are written as nested JSON (the path is recorded in the revision note ``catalogo_json``) and
    read back into ``catalogo``. Rejected documents keep their raw text in ``catalogo_rechazado``.
    """
    shop = Shop(spark, data_dir)
    raw_specs = F.col("specs")
    outcome = first_matching_name(
        "malformed",
        no_specs=raw_specs.isNull(),
        loaded=F.col(SPEC).isNotNull(),
        not_object=specs.is_valid_json(raw_specs),
    )
    validated_df = checkpoint(
        with_specs(ensure_parallelism(shop["catalogo"]), specs.parse_object)
        .withColumn("outcome", outcome)
        .drop(SPEC)
    )
    is_valid = F.col("outcome").isin("loaded", "no_specs")
    with shop.revise(out_dir) as revision:
        revision.replace("catalogo_rechazado", validated_df.filter(~is_valid))
        path = revision.notes["catalogo_json"] = revision.new_path("catalogo_json")
        write_documents(validated_df.filter(is_valid).drop("outcome"), path)
        revision.replace(
            "catalogo", read_documents(spark, path, shop.declared("catalogo"))
        )
    loaded_df = with_specs(revision["catalogo"], specs.parse_object).select(
        "_id",
        first_matching_name("loaded", no_specs=raw_specs.isNull()).alias("outcome"),
        F.array_size(F.map_keys(SPEC)).alias("key_count"),
        specs.format_sorted_keys(F.col(SPEC)).alias("spec_keys"),
    )
    return union_all(
        [loaded_df, revision["catalogo_rechazado"].select("_id", "outcome")]
    )


def catalog_set_backlit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Set the ``backlit`` spec to true on every keyboard, leaving all other documents and specs unchanged."""
    return set_specs(
        spark,
        data_dir,
        out_dir,
        category="Periféricos",
        marker="switch_type",
        values='{"backlit":true}',
    )


def set_specs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    category: str,
    marker: str,
    values: str,
) -> DataFrame:
    """Merge the JSON object ``values`` into the specs of the documents in ``category`` that have the key ``marker``.

    Returns the matched documents with a ``modified`` flag. Only the specs in that category are parsed.
    """
    if not isinstance(json.loads(values), dict):
        raise ValueError(f"The specs to set must be a JSON object, not {values}.")
    shop = Shop(spark, data_dir)
    documents = shop["catalogo"]
    spec_updates = specs.parse(F.lit(values))
    changed_specs = F.map_filter(
        spec_updates, lambda key, token: ~(has_spec(key) & spec(key).eqNullSafe(token))
    )
    new_specs = specs.merge_specs(F.col(SPEC), spec_updates)
    has_marker = has_spec(marker)
    is_modified = F.size(changed_specs) > 0

    def parse_category_specs(df: DataFrame) -> DataFrame:
        return with_specs(
            df, lambda text: F.when(matches_product_type(category), specs.parse(text))
        )

    edit = Edit(
        reached=lambda df: parse_category_specs(df).filter(
            matches_product_type(category) & has_marker & is_modified
        ),
        apply=lambda df: update_where(
            parse_category_specs(df),
            has_marker & is_modified,
            specs=specs.to_json(new_specs),
        ).drop(SPEC),
    )
    with shop.revise(out_dir) as revision:
        edit_table(revision, "catalogo", edit)
    return (
        parse_category_specs(documents)
        .filter(matches_product_type(category) & has_marker)
        .select(
            "_id",
            is_modified.alias("modified"),
            specs.format_sorted_keys(new_specs).alias("spec_keys"),
            specs.to_json(new_specs).alias("specs"),
        )
    )


def catalog_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync the catalogue with the relational products and return the applied changes.

    Existing documents keep their specs; new ones start with empty specs. Prices within half a cent count as equal.
    """
    shop = Shop(spark, data_dir)
    documents = shop["catalogo"]
    source_df = build_product_documents(shop).select(
        "_id", F.struct(*SYNCED_FIELDS).alias("product")
    )
    joined_df = documents.withColumn("stored", F.lit(True)).join(
        source_df, "_id", "full"
    )
    product = F.col("product")

    def has_changed(field: str) -> Column:
        if field == "precio":
            return ~is_true(F.abs(F.col(field) - product[field]) < 0.005)
        return ~F.col(field).eqNullSafe(product[field])

    changed_fields = F.concat_ws(
        ",", *(F.when(has_changed(field), field) for field in SYNCED_FIELDS)
    )
    change_kind = first_matching_name(
        insert=F.col("stored").isNull(),
        delete=product.isNull(),
        update=changed_fields != "",
    )
    change_columns = {
        "change_kind": change_kind,
        "changed_fields": F.when(change_kind == "update", changed_fields),
        "present": product.isNotNull(),
    }
    new_values = {field: product[field] for field in SYNCED_FIELDS}
    new_values["specs"] = F.when(F.col("stored"), F.col("specs")).otherwise("{}")
    changes_df = checkpoint(
        joined_df.filter(change_kind.isNotNull())
        .withColumns(change_columns | new_values)
        .drop("product")
    )
    with shop.revise(out_dir) as revision:
        store_documents(revision, changes_df)
    return changes_df.select("_id", "change_kind", "changed_fields")


def catalog_apply_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply pending document inserts, partial updates and deletes in order, and return each document's final state.

    Inserts require that the document does not exist; updates and deletes require that it does. The final state
    depends only on the last applied insert or delete and on later updates, which are merged by aggregation.
    """
    shop = Shop(spark, data_dir)
    outcomes_df, final_df = decide_documents(
        shop["catalogo"], checkpoint(feed.pending(shop, *DOCUMENT_REQUEST_TYPES))
    )
    with shop.revise(out_dir) as revision:
        store_documents(revision, final_df)
        feed.record_outcomes(revision, outcomes_df, "applied")
    return with_specs(final_df).select(
        "_id",
        "applied",
        "present",
        "nombre",
        "categoria",
        "precio",
        "stock",
        F.when(F.col("present"), specs.format_sorted_keys(F.col(SPEC))).alias(
            "spec_keys"
        ),
        F.when(F.col("present"), specs.to_json(F.col(SPEC))).alias("specs"),
    )


def decide_documents(
    documents: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``requests`` with their outcomes, and the final state of the documents they reference."""
    documents = prefilter_by_keys(
        documents, requests.selectExpr("producto_id AS _id"), "_id"
    )
    outcomes_df = checkpoint(_evaluate_changes(requests, documents))
    return outcomes_df, checkpoint(
        _build_final_documents(outcomes_df.dropna(subset="_id"), documents)
    )


def store_documents(revision: Revision, final_df: DataFrame) -> None:
    """Upsert the documents in ``final_df`` that are flagged ``present``, and delete those that are not."""
    edit_table(
        revision,
        "catalogo",
        make_delete_keys_edit(broadcast_if_small(final_df.select("_id")), "_id"),
    )
    revision.append("catalogo", final_df.filter("present"))


def _evaluate_changes(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each request's ``outcome``.

    A document always exists after an insert and never after a delete, whether or not that request was applied.
    """
    request_type = F.col("tipo")
    flagged_df = with_exists_flag(
        requests.withColumn("_id", F.col("producto_id")), documents, "_id", "stored"
    )
    prior_state_df = with_preceding_aggregates(
        flagged_df,
        "_id",
        REQUEST_SORT_COLUMNS,
        last={"left_present": F.when(request_type != UPDATE, request_type == INSERT)},
    )
    is_present = F.coalesce("left_present", "stored")
    outcome = first_matching_name(
        "applied",
        no_id=F.col("_id").isNull(),
        already_exists=(request_type == INSERT) & is_present,
        not_found=(request_type != INSERT) & ~is_present,
    )
    return prior_state_df.withColumn("outcome", outcome)


def _build_final_documents(outcomes_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the ``applied`` request count, ``present`` flag and final document columns for each requested id."""
    field_types = dict(documents.drop("_id").dtypes)
    resets_df = _get_latest_resets(outcomes_df, field_types)
    stored_df = documents.select("_id", F.struct(*field_types).alias("document"))
    base_document = F.when(F.col("reset").isNull(), F.col("document")).otherwise(
        F.col("reset.document")
    )
    base_df = resets_df.join(stored_df, "_id", "left").withColumn(
        "document", base_document
    )
    base_df = base_df.select(
        "_id", "applied", F.col("document").isNotNull().alias("present"), "document.*"
    )

    patched_specs = specs.to_json(
        specs.merge_specs(specs.parse(F.col("specs")), F.col("patch"))
    )
    updated_df = base_df.join(
        _merge_updates(outcomes_df, resets_df), "_id", "left"
    ).withColumns(
        {
            "precio": F.coalesce(F.col("new_price").cast("double"), "precio"),
            "stock": F.coalesce(
                coalesce_zero("stock") + F.col("stock_change"), "stock"
            ),
            "specs": F.when(F.col("patch").isNotNull(), patched_specs).otherwise(
                F.col("specs")
            ),
        }
    )
    return updated_df.select(*base_df.columns)


def _get_latest_resets(
    outcomes_df: DataFrame, field_types: dict[str, str]
) -> DataFrame:
    """Return each id's ``applied`` request count and its last applied insert or delete, if any, as ``reset``."""
    request_type = F.col("tipo")
    is_applied = F.col("outcome") == "applied"
    position = F.struct(*REQUEST_SORT_COLUMNS)
    insert_values = (
        F.expr(INSERT_COLUMN_MAPPING.get(name, "NULL")).cast(sql_type).alias(name)
        for name, sql_type in field_types.items()
    )
    reset = F.struct(
        position.alias("position"),
        F.when(request_type == INSERT, F.struct(*insert_values)).alias("document"),
    )
    return outcomes_df.groupBy("_id").agg(
        F.count_if(is_applied).alias("applied"),
        F.max_by(reset, F.when(is_applied & (request_type != UPDATE), position)).alias(
            "reset"
        ),
    )


def _merge_updates(outcomes_df: DataFrame, resets_df: DataFrame) -> DataFrame:
    """Merge each id's applied updates since its last reset into ``new_price``, ``stock_change`` and a spec ``patch``."""
    position = F.struct(*REQUEST_SORT_COLUMNS)
    updates_df = outcomes_df.filter(
        (F.col("outcome") == "applied") & (F.col("tipo") == UPDATE)
    )
    updates_df = skew_join(updates_df, resets_df.select("_id", "reset.position"), "_id")
    updates_df = updates_df.filter(~is_true(position < F.col("position")))
    price_stock_df = updates_df.groupBy("_id").agg(
        F.max_by("importe", F.when(F.col("importe").isNotNull(), position)).alias(
            "new_price"
        ),
        F.sum("cantidad").alias("stock_change"),
    )
    patches_df = (
        updates_df.select(
            "_id", *REQUEST_SORT_COLUMNS, F.explode(specs.parse(F.col("specs")))
        )
        .groupBy("_id", "key")
        .agg(F.max_by("value", position).alias("value"))
        .groupBy("_id")
        .agg(
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct("key", "value")))
            ).alias("patch")
        )
    )
    return price_stock_df.join(patches_df, "_id", "left")
