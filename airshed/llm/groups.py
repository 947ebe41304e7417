"""Skew-aware join of group-level columns onto group members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from airshed.session import materialize

MAX_LARGE_GROUPS = 1 << 14


def join_members_to_groups(
    members: DataFrame, groups: DataFrame, key: str
) -> DataFrame:
    """Join members to ``groups``, which has one narrow row per group, including ``group_size``.

    Groups holding more than ``1 / MAX_LARGE_GROUPS`` of all members are bounded in number, so they
    are broadcast and their members are never shuffled. The rest use a sort-merge join. ``members``
    is scanned twice, and its join key must not be null.
    """
    groups = materialize(groups)
    total_members = groups.agg(F.sum("group_size")).first()[0] or 0
    is_large = col("group_size") > max(total_members // MAX_LARGE_GROUPS, 1)
    large_groups = groups.filter(is_large)
    small_group_members = members.join(
        broadcast(large_groups.select(key)), key, "left_anti"
    )
    return members.join(broadcast(large_groups), key).unionByName(
        small_group_members.join(groups.filter(~is_large).hint("merge"), key)
    )
