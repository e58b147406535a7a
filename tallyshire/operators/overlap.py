"""Find pairs of sets that have at least two items in common."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshire.operators.lookup import prepare_lookup
from tallyshire.runtime import materialise


def find_overlapping_pairs(memberships: DataFrame) -> DataFrame:
    """Return every ordered pair of owners with two or more distinct items in common.

    ``memberships`` has the columns ``owner`` and ``item``; the result has ``owner``, ``partner``
    and the number of ``shared`` items.

    A self-join on item would pair up all owners of a popular item. To avoid that, an item is
    treated as hot for an owner if it has more owners than that owner has items, and the cheaper
    side is expanded (Chiba and Nishizeki, 1985). The owner with the larger set is matched to the
    other through any one non-hot item, or else through two hot items they share. Hot items are
    counted only afterwards, for the candidate pairs already found.
    """
    memberships = materialise(memberships.distinct())
    item_counts = memberships.groupBy("item").count().filter("count > 1")
    shared_items = materialise(memberships.join(prepare_lookup(item_counts), "item"))
    set_sizes = shared_items.groupBy("owner").agg(F.count("*").alias("size"))
    with_sizes = shared_items.join(prepare_lookup(set_sizes), "owner")
    hot_items = with_sizes.filter("count > size").select("owner", "size", "item")

    direct_pairs = _join_owner_pairs(
        with_sizes.filter("count <= size"), with_sizes, "item"
    ).withColumn("shared", F.lit(1))
    owner_leaders = _assign_leaders(hot_items)
    indirect_pairs = _join_owner_pairs(
        owner_leaders, owner_leaders, "leader"
    ).withColumn("shared", F.lit(0))
    candidates = materialise(_sum_shared_counts(direct_pairs.union(indirect_pairs)))

    partner_items = shared_items.selectExpr("item", "owner AS partner")
    hot_matches = candidates.join(hot_items, "owner").join(
        partner_items, ["item", "partner"]
    )
    pairs = _sum_shared_counts(
        candidates.union(hot_matches.selectExpr("owner", "partner", "1"))
    ).filter("shared >= 2")
    symmetric_expr = "inline(array(struct(owner, partner), struct(partner AS owner, owner AS partner)))"
    return pairs.selectExpr(symmetric_expr, "shared")


def _assign_leaders(hot_items: DataFrame) -> DataFrame:
    """Return one row per owner and ``leader``, the minimum owner of a shared pair of hot items."""
    other_items = hot_items.selectExpr("owner", "item AS other")
    item_pairs = hot_items.join(other_items, "owner").filter("item < other")
    leaders = item_pairs.groupBy("item", "other").agg(
        F.when(F.count("*") > 1, F.min("owner")).alias("leader")
    )
    with_leaders = item_pairs.join(
        prepare_lookup(leaders.filter("leader IS NOT NULL")), ["item", "other"]
    )
    return materialise(with_leaders.select("leader", "owner", "size").distinct())


def _join_owner_pairs(
    owners: DataFrame, partners: DataFrame, join_key: str
) -> DataFrame:
    """Return the pairs that match on ``join_key``, where ``owner`` has the larger set."""
    partners = partners.selectExpr(join_key, "owner AS partner", "size AS partner_size")
    owner_is_larger = "size > partner_size OR size = partner_size AND owner > partner"
    return (
        owners.join(partners, join_key)
        .filter(owner_is_larger)
        .select("owner", "partner")
    )


def _sum_shared_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("owner", "partner").agg(F.sum("shared").alias("shared"))
