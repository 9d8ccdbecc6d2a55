"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotflow.llm.store import staged


def _renamed(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """``df`` with ``column`` replaced by its parent, where it has one."""
    to = parents.select(F.col("id").alias("_id"), F.col("parent").alias("_parent"))
    return df.join(to, F.col(column) == F.col("_id"), "left").withColumn(column, F.coalesce("_parent", column)).drop("_id", "_parent")


def components(links: DataFrame) -> DataFrame:
    """(id, parent) for every id of ``links`` (a, b) that is not the smallest of its component; ``parent`` is that smallest.

    Each round hangs every id under its smallest neighbour, shortens the paths
    to one step by doubling, and links the tops that are left. Links that are
    null on a side, or join an id to itself, are ignored.
    """
    spark = links.sparkSession
    found = spark.createDataFrame([], "id long, parent long")
    low, high = F.least("a", "b").cast("long").alias("b"), F.greatest("a", "b").cast("long").alias("a")
    rest = staged(links.filter("a <> b").select(high, low).distinct(), "links")
    while not rest.isEmpty():
        up = staged(rest.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("parent")), "parents")
        while True:
            shorter = staged(_renamed(up.withColumn("old", F.col("parent")), "parent", up), "parents")
            up = shorter.select("id", "parent")
            if shorter.filter("old <> parent").isEmpty():
                break
        found = staged(_renamed(found, "parent", up).union(up), "components")
        both = _renamed(_renamed(rest, "a", up), "b", up).filter("a <> b")
        rest = staged(both.select(high, low).distinct(), "links")
    return found
