"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.session import work_dir


def _neighbours(links: DataFrame) -> DataFrame:
    return links.union(links.select("b", "a")).toDF("a", "b")


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    around = _neighbours(links)
    least = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return (down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least).where("a <> b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node but the smallest of each component.

    ``links`` has the long columns a and b; a component is named by its smallest
    node. Alternating star contraction needs few passes even for long chains;
    each pass is written to the checkpoint folder.
    """
    work_dir(links.sparkSession)
    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.toDF("node", "component")
        before = state
        links = _small_star(_large_star(links)).checkpoint()
