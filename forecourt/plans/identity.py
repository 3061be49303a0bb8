"""Buyer identity clusters: records linked by a shared mobile or by ids equal ignoring case.

Connected components are found by min-label propagation over a bipartite
graph of buyer ids and link keys, with pointer jumping to shorten chains.
Each round is two aggregations and two equi-joins; the label table is
checkpointed every round so lineage stays short, and rounds continue until no
label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.tables import read_table

# Mobiles linking two records must have at least this many digits.
MIN_MOBILE_DIGITS = 8


def link_keys(buyers: DataFrame) -> DataFrame:
    """``(customer_id, key)``: each distinct id with the keys that link it to others."""
    b = buyers.filter(F.col("customer_id").isNotNull()).select("customer_id", "mobile").distinct()
    digits = F.regexp_replace(F.col("mobile"), "[^0-9]", "")
    by_mobile = (b.filter(F.length(digits) >= MIN_MOBILE_DIGITS)
                 .select("customer_id", F.concat(F.lit("m:"), digits).alias("key")))
    by_id = b.select("customer_id", F.concat(F.lit("i:"), F.lower("customer_id")).alias("key"))
    return by_mobile.unionByName(by_id).distinct()


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def connected_labels(edges: DataFrame, node: str = "customer_id", key: str = "key") -> DataFrame:
    """``(node, label)`` where label is the smallest node reachable through shared keys."""
    edges = _cut(edges.select(node, key))
    labels = _cut(edges.select(node).distinct().withColumn("label", F.col(node)))
    while True:
        key_min = (edges.join(labels, node).groupBy(key).agg(F.min("label").alias("klabel")))
        proposed = (edges.join(key_min, key).groupBy(node).agg(F.min("klabel").alias("p")))
        step = (labels.join(proposed, node, "left")
                .select(node, F.least("label", F.coalesce("p", "label")).alias("label")))
        # Pointer jumping: adopt the label of one's label when it is smaller.
        hop = step.select(F.col(node).alias("_via"), F.col("label").alias("_hop"))
        jumped = (step.join(hop, step["label"] == hop["_via"], "left")
                  .select(node, F.least("label", F.coalesce("_hop", "label")).alias("label")))
        jumped = _cut(jumped)
        changed = (jumped.join(labels.withColumnRenamed("label", "_old"), node)
                   .filter(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def buyer_identity_clusters(buyers: DataFrame) -> DataFrame:
    """``customer_id, cluster_id, size`` for every distinct buyer id."""
    labels = connected_labels(link_keys(buyers))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label")
            .select("customer_id", F.col("label").alias("cluster_id"), F.col("size").cast("bigint")))


def buyer_identity_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    from forecourt.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    return buyer_identity_clusters(read_table(spark, folder, "buyers"))


def cluster_purchases(buyers: DataFrame, cars: DataFrame) -> DataFrame:
    """Purchases per likely customer: buyer records of one identity cluster counted together.

    ``cluster_id, buyer_ids, cars_bought, total_spent, last_purchase_at`` for every
    cluster; a sold car counts for the cluster of its exact ``buyer_id``.  Sales
    are aggregated per buyer id before they meet the (much smaller) cluster
    table, so a fleet buyer with many cars is combined map-side.
    """
    clusters = buyer_identity_clusters(buyers)
    per_buyer = (cars.filter(F.col("is_sold") & F.col("buyer_id").isNotNull()).distinct()
                 .groupBy(F.col("buyer_id").alias("customer_id"))
                 .agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("spent"),
                      F.max("sale_date").alias("last_date")))
    return (clusters.join(per_buyer, "customer_id", "left")
            .groupBy("cluster_id")
            .agg(F.count(F.lit(1)).alias("buyer_ids"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("cars_bought"),
                 F.coalesce(F.sum("spent").cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))
                 .alias("total_spent"),
                 F.max("last_date").alias("last_purchase_at")))


def cluster_purchases_job(spark: SparkSession, folder: str) -> DataFrame:
    from forecourt.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    return cluster_purchases(read_table(spark, folder, "buyers"), read_table(spark, folder, "car_sales"))
