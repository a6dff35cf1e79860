"""Group members into connected components based on shared links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.operators.skew import skew_join
from tenderlake.operators.snapshot import materialize


def assign_components(
    members: DataFrame, links: DataFrame, **sums: Column
) -> DataFrame:
    """Add the component ``root`` (its smallest member) and component sums to each ``member``.

    ``links`` has (``member``, ``link``) rows. Members of a link are connected to its smallest
    member rather than pairwise, so the edge count never exceeds the row count. Isolated members,
    usually the majority, skip both the iteration and the aggregation.
    """
    links = materialize(links)
    link_bounds = links.groupBy("link").agg(
        F.min("member").alias("low"), F.max("member").alias("top")
    )
    shared_links = materialize(
        link_bounds.where(F.col("low") < F.col("top")).drop("top")
    )
    roots = connected_components(
        skew_join(links, shared_links, ["link"]).select("member", "low")
    )
    roots = materialize(roots.union(roots.select("root", "root").distinct()))

    with_roots = materialize(members.join(roots, "member", "left"))
    connected = with_roots.where(F.col("root").isNotNull())
    totals = connected.groupBy("root").agg(
        *[F.sum(value).alias(name) for name, value in sums.items()]
    )
    isolated = with_roots.where(F.col("root").isNull()).withColumns(
        {"root": F.col("member"), **sums}
    )
    return skew_join(connected, materialize(totals), ["root"]).unionByName(isolated)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``member``, ``root``) for every non-root node in a two-column edge list.

    Each iteration attaches every node to its smallest neighbour and contracts the resulting trees
    into their roots. Two iterations at least halve the node count, and converged components drop out.
    """
    edges = _normalize_edges(edges)
    roots = edges.toDF("member", "root").limit(0)
    while not edges.isEmpty():
        new_roots = _find_roots(
            edges.groupBy("high").agg(F.min("low")).toDF("member", "root")
        )
        roots = materialize(
            _replace_with_roots(roots, "root", new_roots).union(new_roots)
        )
        edges = _normalize_edges(
            _replace_with_roots(
                _replace_with_roots(edges, "high", new_roots), "low", new_roots
            )
        )
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    high = F.greatest(*edges.columns)
    low = F.least(*edges.columns)
    ordered = edges.where(high > low).select(high.alias("high"), low.alias("low"))
    return materialize(ordered.distinct())


def _find_roots(parents: DataFrame) -> DataFrame:
    """Find each node's root by pointer jumping, doubling the distance covered per iteration."""
    pointers = materialize(parents.withColumn("at_top", F.lit(False)))
    while not (unresolved := pointers.where(~F.col("at_top"))).isEmpty():
        joined = skew_join(
            unresolved, pointers.toDF("root", "next", "next_at_top"), ["root"], "left"
        )
        updated = joined.select(
            "member", F.coalesce("next", "root"), F.coalesce("next_at_top", F.lit(True))
        )
        pointers = materialize(pointers.where("at_top").union(updated))
    return pointers.drop("at_top")


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = skew_join(df, roots.toDF(column, "target"), [column], "left")
    return joined.withColumn(column, F.coalesce("target", column)).drop("target")
