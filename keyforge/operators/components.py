"""Connected components as iterated joins and aggregates.

The links are rewritten round by round until every component is a star around
its smallest node.  A round has two steps:

* *large star*: every node passes its smallest neighbour (or itself) on to its
  larger neighbours;
* *small star*: every node passes its smallest neighbour on to its other
  smaller neighbours.

Neither step adds links beyond a constant factor or disconnects anything, and
the number of rounds grows with the logarithm of the longest chain.  Minima are
aggregated map-side and the joins that hand them out are plain equi-joins, so
adaptive execution can split a node that holds a large share of all links.
Each round is written to the shared work folder and the one before is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyforge.session import delete_path, scratch_path


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, label)`` for every node of ``links``; ``label`` is the smallest node it can reach.

    ``links`` holds undirected ``(left, right)`` pairs of one orderable type.
    Repeats and either direction are fine; a node linked only to itself keeps
    its own label, and links with a null end are ignored.
    """
    spark = links.sparkSession
    pairs = links.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    start = scratch_path(spark, "links")
    pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().write.parquet(start)
    given = spark.read.parquet(start)
    # From here on u > v in every link.
    current, path = given.where("u > v"), None
    while not _is_star_forest(current):
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        passed = large.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        following = scratch_path(spark, "links")
        passed.unionByName(lowest.withColumnRenamed("m", "v")).distinct().write.parquet(following)
        if path:
            delete_path(spark, path)
        current, path = spark.read.parquet(following), following
    labels = current.select(F.col("u").alias("node"), F.col("v").alias("label"))
    roots = given.select(F.col("v").alias("node")).distinct().join(labels, "node", "left_anti")
    return labels.unionByName(roots.withColumn("label", F.col("node")))


def _is_star_forest(links: DataFrame) -> bool:
    """Whether every linked node points at one node only, and that one points nowhere."""
    several = links.groupBy("u").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("u")
    chained = links.select("u").join(links.select(F.col("v").alias("u")).distinct(), "u", "left_semi")
    return several.limit(1).unionByName(chained.limit(1)).isEmpty()


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(left, label)`` where label is the smallest left node in the node's component.

    ``edges`` holds ``(left, right)`` pairs; left nodes are linked when they
    share a right node.  Each is linked to the smallest left node of that right
    node, so a right node shared by many adds one link per neighbour, not one
    per pair.
    """
    smallest = edges.groupBy(right).agg(F.min(left).alias("_first"))
    links = edges.join(smallest, right).select(left, "_first")
    return connected_components(links, left, "_first").withColumnRenamed("node", left)
