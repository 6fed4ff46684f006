"""Exact set-similarity self-join of routes, using prefix filtering on their address sets.

Routes are first deduplicated by address set, and each set is sorted by ascending address
frequency. Two sets that meet the threshold must share two addresses in their prefixes, so only
sets with such a pair in common are compared. The home gateway and backbone addresses, which
appear on most routes, sort last and generate no candidates.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routehealth.functions.text import digest
from routehealth.operators.joins import many_to_many_join, skew_join
from routehealth.scratch import materialize


def find_similar_routes(
    routes: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return every pair of distinct routes with a Jaccard similarity of at least ``threshold``."""
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError("the threshold must be above 1/2 and at most 1")
    addresses = F.sort_array(F.array_distinct("hops"))
    route_sets = routes.select("topology", addresses.alias("addresses")).withColumn(
        "set_id", digest(F.array_join("addresses", "|"))
    )
    distinct_sets = route_sets.groupBy("set_id", "addresses").agg(
        F.count("*").alias("copies")
    )
    sets = materialize(_sort_addresses_by_frequency(distinct_sets))
    similar_pairs = _verify_candidate_pairs(
        _generate_candidate_pairs(sets, threshold), sets.drop("copies"), threshold
    )
    identical_pairs = sets.filter("copies > 1").selectExpr("set_id", "set_id", "1d")

    def select_join_side(side: str) -> DataFrame:
        return route_sets.selectExpr(
            f"set_id as set_id_{side}", f"topology as topology_{side}"
        )

    pairs = skew_join(
        similar_pairs.union(identical_pairs), select_join_side("a"), "set_id_a"
    )
    return (
        many_to_many_join(pairs, select_join_side("b"), ["set_id_b"])
        .filter("set_id_a != set_id_b or topology_a < topology_b")
        .selectExpr(
            "least(topology_a, topology_b) as topology_a",
            "greatest(topology_a, topology_b) as topology_b",
            "similarity",
        )
    )


def _sort_addresses_by_frequency(sets: DataFrame) -> DataFrame:
    exploded = sets.select("set_id", "copies", F.explode("addresses").alias("ip"))
    with_frequency = skew_join(exploded, exploded.groupBy("ip").count(), "ip")
    sorted_addresses = F.sort_array(F.collect_list(F.struct("count", "ip")))["ip"]
    return with_frequency.groupBy("set_id", "copies").agg(
        sorted_addresses.alias("addresses")
    )


def _generate_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair the sets that share a prefix signature and whose overlap bound meets the threshold.

    Set ``a`` is the smaller one. It can have fewer unmatched addresses, so its prefix is shorter.
    """
    smaller_signatures = _build_prefix_signatures(
        sets, (1 - threshold) / (1 + threshold), "a"
    )
    larger_signatures = _build_prefix_signatures(sets, 1 - threshold, "b")
    max_overlap = F.least("best_overlap_a", "best_overlap_b")
    return (
        many_to_many_join(larger_signatures, smaller_signatures, ["signature"])
        .filter("size_a < size_b or size_a = size_b and set_id_a < set_id_b")
        .filter(
            _meets_threshold(max_overlap, F.col("size_a") + F.col("size_b"), threshold)
        )
        .select("set_id_a", "set_id_b")
        .distinct()
    )


def _build_prefix_signatures(
    sets: DataFrame, max_unmatched: Fraction, side: str
) -> DataFrame:
    """Hash each prefix pair that could be a set's first two shared addresses.

    ``max_unmatched`` is the largest fraction of the set that may be absent from the other set.
    """
    prefix_sql = f"slice(addresses, 1, size * {max_unmatched.numerator} div {max_unmatched.denominator} + 2)"
    return (
        sets.withColumn("size", F.size("addresses"))
        .selectExpr("*", f"posexplode({prefix_sql}) as (place, second)")
        .selectExpr("*", "explode(slice(addresses, 1, place)) as first")
        .selectExpr(
            "xxhash64(first, second) as signature",
            f"set_id as set_id_{side}",
            f"size as size_{side}",
            f"size - place + 1 as best_overlap_{side}",
        )
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    for side in "ab":
        pairs = skew_join(
            pairs, sets.toDF(f"set_id_{side}", f"addresses_{side}"), f"set_id_{side}"
        )
    overlap = F.size(F.array_intersect("addresses_a", "addresses_b"))
    total_size = F.size("addresses_a") + F.size("addresses_b")
    return pairs.filter(_meets_threshold(overlap, total_size, threshold)).select(
        "set_id_a", "set_id_b", (overlap / (total_size - overlap)).alias("similarity")
    )


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )
