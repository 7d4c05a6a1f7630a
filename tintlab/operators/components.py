"""Connected components, and the groups of complaint and inspection cases linked through product lots.

Labels start as the nodes themselves and fall to the smallest node of the
component. In each round a node takes the smallest label among its neighbours and
passes it on to the node that its old label names, then takes its label's label.
Lowering the old label moves whole finished groups at once, so the rounds grow
with the logarithm of the longest chain, not with its length.

Every step is a join plus a grouped ``min`` (partially aggregated before the
shuffle). Every round is written to the checkpoint folder, so a lost executor
recomputes one round, not the whole iteration history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tintlab.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (columns a and b, either way round); label is the component's smallest node."""
    both = stage(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "components")
    labels = stage(both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")), "components")
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
            .join(labels, "node")
            .select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        )
        lowered = (
            near.select("node", "label")
            .union(near.filter(F.col("label") < F.col("old")).select(F.col("old").alias("node"), "label"))
            .groupBy("node")
            .agg(F.min("label").alias("label"))
        )
        lowered = stage(lowered, "components")
        hop = lowered.select(F.col("node").alias("_via"), F.col("label").alias("_hop"))
        new = stage(
            lowered.join(hop, F.col("label") == F.col("_via"))
            .select("node", F.least("label", "_hop").alias("label"))
            .join(labels.withColumnRenamed("label", "_old"), "node")
            .select("node", "label", (F.col("label") < F.col("_old")).alias("_changed")),
            "components",
        )
        labels = new.select("node", "label")
        if new.filter("_changed").limit(1).count() == 0:
            return labels


def case_links(qa: DataFrame, qc: DataFrame) -> DataFrame:
    """Edges (a, b) that join all cases of every lot that both a complaint case and an inspection case name.

    Each case is linked with its lot's smallest one. This keeps the edges linear in the
    data; pairing every complaint case with every inspection case of a busy lot would not.
    """

    def side(df: DataFrame, kind: str) -> DataFrame:
        return (
            df.filter(F.col("case_id").isNotNull() & F.col("product_code").isNotNull() & F.col("lot").isNotNull())
            .select(F.concat(F.lit(f"{kind}:"), F.col("case_id")).alias("a"), "product_code", "lot")
        )

    cases = side(qa, "qa").unionByName(side(qc, "qc"))
    # The smallest case of a shared lot is a complaint, the greatest an inspection.
    shared = cases.groupBy("product_code", "lot").agg(F.min("a").alias("b"), F.max("a").alias("_last")).filter(F.col("b").startswith("qa:") & F.col("_last").startswith("qc:"))
    return cases.join(shared, ["product_code", "lot"]).filter("a <> b").select("a", "b").distinct()


def linked_case_groups(qa: DataFrame, qc: DataFrame) -> DataFrame:
    """One row per case with at least one link: case_id, kind, group_id, group_size."""
    labels = connected_components(case_links(qa, qc))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.expr("substring(node, 4)").alias("case_id"),
        F.substring("node", 1, 2).alias("kind"),
        F.col("label").alias("group_id"),
        "group_size",
    )
