"""Connected components of an edge list, by iterated minimum-label propagation.

Every node starts with its own id as label. In each round a node takes the
smallest label among itself and its neighbours and then the label of that
label (pointer jumping), which roughly halves path lengths. It ends when no
label changes. Labels are written to the shared checkpoint folder after each
round, if the session names one, so the plan does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (smallest node id in the component) for every node
    that has at least one edge. ``edges`` has columns ``src, dst``; an edge from
    a node to itself is ignored."""
    edges = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    ends = F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.col("dst").alias("other")),
        F.struct(F.col("dst").alias("node"), F.col("src").alias("other")),
        F.struct(F.col("src").alias("node"), F.col("src").alias("other")),
        F.struct(F.col("dst").alias("node"), F.col("dst").alias("other")),
    ))
    reach = cut_lineage(edges.select(ends.alias("end")).select("end.*").distinct())
    labels = cut_lineage(reach.groupBy("node").agg(F.min("other").alias("component")))
    while True:
        near = cut_lineage(
            reach.join(labels.withColumnRenamed("node", "other"), "other")
            .groupBy("node")
            .agg(F.min("component").alias("component"),
                 F.max(F.when(F.col("node") == F.col("other"), F.col("component"))).alias("old"))
        )
        jumped = near.join(
            near.select(F.col("node").alias("component"), F.col("component").alias("next")), "component"
        ).select("node", F.col("next").alias("component"), (F.col("next") != F.col("old")).alias("changed"))
        jumped = cut_lineage(jumped)
        labels = jumped.select("node", "component")
        if jumped.where("changed").isEmpty():
            return labels
