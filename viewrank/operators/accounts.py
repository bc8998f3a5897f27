"""Group accounts that belong to the same person by finding connected components.

Each account links to at most one other, so following the links from any account in a group leads to the same
root: an account with no outgoing link, or a cycle. Pointer jumping doubles the distance covered in each
iteration, so a chain of a million accounts takes about twenty iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode

from viewrank.operators.lookup import lookup_join
from viewrank.storage import materialize


def account_groups(accounts: DataFrame) -> DataFrame:
    """Return every account id with its group's minimum id (``person_id``) and size (``accounts``).

    :param accounts: one row per ``userid``, with the id of the linked account, if any, in ``names``.
    """
    accounts = materialize(accounts)
    roots = _find_root_accounts(accounts.where("names != userid"))
    linked = roots.select(
        explode(array("userid", "chain_end")).alias("userid"), "chain_end"
    ).distinct()
    groups = linked.groupBy("chain_end").agg(
        F.min("userid").alias("person_id"), count("*").alias("accounts")
    )
    unlinked = accounts.join(linked, "userid", "left_anti").selectExpr(
        "userid", "userid AS person_id", "1L AS accounts"
    )
    return unlinked.unionByName(
        lookup_join(linked, groups, ["chain_end"]).drop("chain_end")
    )


def _find_root_accounts(links: DataFrame) -> DataFrame:
    """Find each linked ``userid``'s root (``chain_end``): the last account in its chain, or its cycle's minimum id."""
    paths = links.selectExpr(
        "userid", "names AS reached", "names AS least_seen", "string(NULL) AS chain_end"
    )
    # A cycle is detected when two consecutive segments of a path have the same minimum id.
    root_expr = """
        CASE WHEN next_reached IS NULL THEN reached
             WHEN least_seen = next_least_seen THEN least_seen
             ELSE next_chain_end END AS chain_end"""
    while not (unresolved := paths.where("chain_end IS NULL")).isEmpty():
        next_hops = paths.toDF(
            "reached", "next_reached", "next_least_seen", "next_chain_end"
        )
        extended_paths = lookup_join(
            unresolved, next_hops, ["reached"], "left"
        ).selectExpr(
            "userid",
            "coalesce(next_reached, reached) AS reached",
            "least(least_seen, next_least_seen) AS least_seen",
            root_expr,
        )
        paths = materialize(
            extended_paths.unionByName(paths.where("chain_end IS NOT NULL")).hint(
                "rebalance"
            )
        )
    return paths.select("userid", "chain_end")
