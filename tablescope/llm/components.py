"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.text_jobs import saved


def connected_components(links: DataFrame) -> DataFrame:
    """For each id in ``links`` (a, b) the smallest id it is linked with,
    directly or over others: id, component.

    Every round maps each id to its smallest neighbour and shrinks the graph to
    what the ids became, so each component at least halves and the rounds grow
    with the logarithm of its size. The smallest id of a component never maps
    away and remains. Nulls and links of an id with itself are passed over.
    """
    left = saved(links.select("a", "b").where("a <> b").distinct(), "links")
    found = None
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        step = saved(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("to")), "component-step")
        if found is None:
            found = step.withColumnRenamed("to", "component")
        else:
            moved = step.select(F.col("id").alias("component"), "to")
            found = saved(found.join(moved, "component", "left").select("id", F.coalesce("to", "component").alias("component")), "components")
        a, b = step.select(F.col("id").alias("a"), F.col("to").alias("to_a")), step.select(F.col("id").alias("b"), F.col("to").alias("to_b"))
        left = saved(left.join(a, "a").join(b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a <> b").distinct(), "links")
    return found if found is not None else left.select(F.col("a").alias("id"), F.col("b").alias("component"))
