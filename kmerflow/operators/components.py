"""Connected components, and families of targets linked through shared minimizer hashes.

Components come from alternating star steps over the edges: every vertex
hands the smallest vertex it knows to its larger neighbours, then to its
smaller ones. Paths shorten by a factor in each round, so the rounds grow
with the logarithm of the longest path; they end when the edges stay the same.

Two targets are linked when at least ``min_shared`` distinct hashes occur in
both. Pairs are counted from the repeat-filtered index, where every hash has
at most ``max_occ`` rows, so a hash contributes at most ``max_occ`` choose 2
pairs and only hashes seen in two or more targets contribute at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kmerflow.config import materialize


def shared_hash_links(index: DataFrame, min_shared: int = 20) -> DataFrame:
    """Edges ``(src, dst)`` with ``src < dst`` between linked target ids."""
    pairs_of = index.select("hash", "tid").distinct()
    multi = (pairs_of.groupBy("hash").agg(F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") >= 2).select("hash"))
    hv = pairs_of.join(multi, "hash", "left_semi")
    a = hv.select("hash", F.col("tid").alias("src"))
    b = hv.select("hash", F.col("tid").alias("dst"))
    return (a.join(b, "hash").filter(F.col("src") < F.col("dst"))
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_shared"))
            .filter(F.col("n_shared") >= min_shared).select("src", "dst"))


def _linked_to_smallest(edges: DataFrame) -> DataFrame:
    """One round over edges ``(v, u)`` with ``v > u``: both star steps."""
    both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
    least = both.groupBy("v").agg(F.least("v", F.min("u")).alias("m"))
    larger = (both.filter("u > v").join(least, "v")
              .select(F.col("u").alias("v"), F.col("m").alias("u")).distinct())
    least = larger.groupBy("v").agg(F.min("u").alias("m"))
    smaller = larger.join(least, "v").filter("u <> m").select(F.col("u").alias("v"), F.col("m").alias("u"))
    return smaller.unionByName(least.select("v", F.col("m").alias("u"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(tid, component)`` for every vertex of ``edges (src, dst)``, component
    being the smallest vertex id reachable from it."""
    edges = materialize(edges.select("src", "dst"))
    links = materialize(edges.filter("src <> dst").select(
        F.greatest("src", "dst").alias("v"), F.least("src", "dst").alias("u")).distinct())
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("v", "u")), F.sum("u")).first()
        if seen == state:
            break
        state = seen
        links = materialize(_linked_to_smallest(links))
    alone = edges.filter("src = dst").select(F.col("src").alias("tid"), F.col("src").alias("component"))
    return (links.select(F.col("v").alias("tid"), F.col("u").alias("component"))
            .unionByName(links.select(F.col("u").alias("tid"), F.col("u").alias("component")))
            .unionByName(alone).groupBy("tid").agg(F.min("component").alias("component")))


def linked_families(index: DataFrame, min_shared: int = 20) -> DataFrame:
    """``(tid, component, component_size)`` for targets in families of two or more."""
    comp = connected_components(shared_hash_links(index, min_shared))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").filter(F.col("component_size") >= 2)
