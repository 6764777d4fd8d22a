"""Customer identity: pseudonymised exports and linking of duplicate customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions import normalize_email, normalize_phone
from dimforge.operators.components import connected_components
from dimforge.sources import tables
from dimforge.sources.tables import checkpoint_dir


def mask_customer_pii(docs: DataFrame) -> DataFrame:
    """Customers with contact and identity data replaced by stable pseudonyms.

    The e-mail becomes the SHA-256 of its normalised form, the phone its last
    four digits, and the national id a presence flag; names, tax number and
    raw values are never output.
    """
    email = normalize_email("customerEmail")
    digits = F.regexp_replace(F.col("invoiceAddress.phone"), r"[^0-9]", "")
    rows = docs.select(
        "customerId",
        F.sha2(email, 256).alias("email_key"),
        F.when(F.length(digits) >= 4, F.substring(digits, -4, 4)).alias("phone_last4"),
        (F.col("tcIdentityNumber").isNotNull() & (F.col("tcIdentityNumber") != F.lit(""))).alias(
            "has_national_id"
        ),
    )
    return rows.groupBy("customerId", "email_key", "phone_last4", "has_national_id").agg(
        F.count(F.lit(1)).alias("documents")
    )


def identity_links(docs: DataFrame) -> DataFrame:
    """Distinct (customerId, token) pairs, a token being a normalised e-mail or phone."""
    email = docs.select("customerId", F.concat(F.lit("e:"), normalize_email("customerEmail")).alias("token"))
    phone = docs.select("customerId", F.concat(F.lit("p:"), normalize_phone("invoiceAddress.phone")).alias("token"))
    return email.unionByName(phone).where(F.col("token").isNotNull()).distinct()


def customer_identity_clusters(docs: DataFrame) -> DataFrame:
    """Customer ids linked by a shared normalised e-mail or phone, closed transitively.

    All customers of a token are linked to its smallest one, so a token that
    very many share gives one link for each.
    """
    checkpoint_dir(docs.sparkSession)
    nodes = docs.select("customerId").where(F.col("customerId").isNotNull()).distinct()
    tokens = identity_links(docs).where(F.col("customerId").isNotNull()).checkpoint()
    smallest = tokens.groupBy("token").agg(F.min("customerId").alias("dst"))
    roots = connected_components(tokens.join(smallest, "token").select(F.col("customerId").alias("src"), "dst"))
    labels = nodes.join(roots, F.col("customerId") == F.col("node"), "left").select(
        "customerId", F.coalesce("component", "customerId").alias("cluster_id")
    )
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("customerId", "cluster_id", "cluster_size")


def mask_customer_pii_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mask_customer_pii(tables.order_docs(spark, tables_dir))


def customer_identity_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_identity_clusters(tables.order_docs(spark, tables_dir))
