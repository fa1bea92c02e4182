"""Connected components of a link table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) is connected with: node, root.

    Alternates two steps that hang each node's neighbours on its smallest one, first the larger neighbours,
    then the others.  The links end as stars around the roots, after few steps even in long chains.
    A node with very many links only adds to minima, which are combined before the shuffle.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    before = None
    while True:
        both = links.select(F.expr("inline(array(struct(a, b), struct(b AS a, a AS b)))"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("root"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        smallest = larger.groupBy("a").agg(F.min("b").alias("root"))
        hung = larger.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        links = stored(hung.where("a <> b").distinct(), "stars")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("root")).distinct()
