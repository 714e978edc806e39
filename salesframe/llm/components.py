"""Connected components of a link table, as a distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, root) for each node of ``links`` (a, b: long); nodes are connected if their roots are equal.

    Every round each node joins its neighbour of the smallest rank, if that rank is below
    its own; ranks are hashes drawn anew each round, so chains and stars alike shrink by a
    constant share. Links between joined nodes vanish, and the rounds end when no link is
    left. A hub's links spread over many tasks: its smallest neighbour is found by partial
    aggregation, and the joins read stored tables, whose large partitions are split.
    Links with a null end and links of a node to itself say nothing and are ignored; an
    empty table gives an empty result.
    """
    edges = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ranks = F.xxhash64("b", F.lit(turn)), F.xxhash64("a", F.lit(turn))
        joined = stored(
            both.groupBy("a").agg(F.min(F.struct(ranks[0].alias("rank"), F.col("b"))).alias("best"))
            .where(F.col("best.rank") < ranks[1]).select("a", F.col("best.b").alias("to")),
            "joined",
        )
        labels = stored(
            labels.join(joined.withColumnRenamed("a", "root"), "root", "left")
            .select("node", F.coalesce("to", "root").alias("root")),
            "labels",
        )
        left = joined.withColumnRenamed("to", "a_to")
        right = joined.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        moved = edges.join(left, "a", "left").join(right, "b", "left").select(
            F.coalesce("a_to", "a").alias("a"), F.coalesce("b_to", "b").alias("b"))
        edges = stored(
            moved.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
            "links",
        )
    return labels
