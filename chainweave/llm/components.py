"""Connected components of a link table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainweave.llm.tables import Workspace


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def components(links: DataFrame, work: Workspace) -> DataFrame:
    """For every node of ``links`` (a, b: long) the least node it is connected with: node, component.

    Each round first ties a node's larger neighbours to its least one, then its
    smaller neighbours, until every component is a star around its least node.
    Rounds grow with the logarithm of a component's diameter; each is two joins
    whose rows never outnumber the links, and is written to the shared folder.
    """
    # Links point from the larger node to the smaller.
    links = work.keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = large.join(_least_neighbour(large), "a")
        small = small.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        links = work.keep(small.filter("a > b").distinct())
        # Stars only: every node points to one other, which points nowhere.
        smaller = links.select("b").distinct()
        tangled = links.join(smaller.withColumnRenamed("b", "a"), "a", "left_semi").limit(1).count()
        if not tangled and links.groupBy("a").count().filter("count > 1").limit(1).count() == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                smaller.select(F.col("b").alias("node"), F.col("b").alias("component"))
            )
