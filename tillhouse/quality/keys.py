"""Audit source business keys for duplicates, orphan references and shared customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
)

from tillhouse.catalog import SOURCES, TEXT, content_columns
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.operators.keys import (
    ForeignKeyRelation,
    find_orphan_keys,
    find_duplicate_keys,
)
from tillhouse.plans.layers import open_tables
from tillhouse.plans.silver import has_required_ids
from tillhouse.session import materialize
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.warehouse import TableProvider

BUSINESS_KEYS = {
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "payments": ("order_id", "payment_sequential"),
    "customers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "category_translation": ("product_category_name",),
}

# Foreign key relations, as (child source, parent source, join key).
RELATIONS = {
    "item_order": ("order_items", "orders", "order_id"),
    "item_product": ("order_items", "products", "product_id"),
    "item_seller": ("order_items", "sellers", "seller_id"),
    "payment_order": ("payments", "orders", "order_id"),
    "order_customer": ("orders", "customers", "customer_id"),
    "product_category": ("products", "category_translation", "product_category_name"),
}


def find_duplicate_business_keys(bronze: TableProvider) -> DataFrame:
    """Return duplicate business keys per source. A `version_count` of 1 means exact duplicates.

    Keys are counted first so that row contents are compared only for duplicate keys.
    """
    records_df = union_all(
        bronze.read(f"bronze_{source}")
        .dropna(subset=key_columns)
        .select(
            lit(f"raw_{source}").alias("source_table"),
            concat_ws("#", *key_columns).alias("key_text"),
            array(*(col(name).cast(TEXT) for name in content_columns(source))).alias(
                "content"
            ),
        )
        for source, key_columns in BUSINESS_KEYS.items()
    )
    group_keys = ["source_table", "key_text"]
    return (
        lookup_join(
            records_df,
            materialize(find_duplicate_keys(records_df, group_keys)),
            group_keys,
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("line_count"),
            count_distinct("content").alias("version_count"),
        )
    )


def find_orphan_references(bronze: TableProvider) -> DataFrame:
    """Return each relation's non-null foreign keys that have no parent, with child row counts."""
    source_dfs = {source: bronze.read(f"bronze_{source}") for source in SOURCES}
    return find_orphan_keys(
        ForeignKeyRelation(
            name, source_dfs[child], join_key, source_dfs[parent], join_key
        )
        for name, (child, parent, join_key) in RELATIONS.items()
    ).filter("missing_key IS NOT NULL")


def resolve_identities(customers_df: DataFrame) -> DataFrame:
    """Group unique customers that are linked, directly or transitively, by a shared customer id."""
    id_pairs_df = (
        customers_df.filter(has_required_ids("customers"))
        .selectExpr("customer_id", "customer_unique_id AS node")
        .distinct()
    )
    # Link each node only to the smallest node sharing its customer id, avoiding all-pairs edges.
    min_nodes_df = id_pairs_df.groupBy("customer_id").agg(
        F.min("node").alias("first_holder")
    )
    edges_df = materialize(
        lookup_join(id_pairs_df, min_nodes_df, "customer_id").select(
            "node", "first_holder"
        )
    )
    identities_df = (
        edges_df.groupBy("node")
        .agg(expr("count_if(node = first_holder) AS accounts"))
        .join(find_connected_components(edges_df), "node", "left")
        .selectExpr(
            "node AS customer_unique_id", "coalesce(root, node) AS group_id", "accounts"
        )
    )
    group_sizes_df = identities_df.groupBy("group_id").agg(
        count("*").alias("group_persons"), F.sum("accounts").alias("group_accounts")
    )
    return lookup_join(identities_df, group_sizes_df, "group_id").select(
        "customer_unique_id", "group_id", "group_persons", "group_accounts"
    )


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate business keys, distinguishing exact duplicates from conflicting versions."""
    return find_duplicate_business_keys(open_tables(spark, folder))


def orphan_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report foreign keys in the sources that have no matching parent row."""
    return find_orphan_references(open_tables(spark, folder))


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the unique customers in the extracts and their revisions by shared customer ids."""
    extracts = Extracts(spark, folder)
    return resolve_identities(
        extracts.lines("customers").unionByName(extracts.revised_lines("customers"))
    )
