"""All pairs of members within groups, spread over many tasks when a group is hot.

A plain self-join on the group key sends every member of a group to one task, which
then makes all n² pairs alone; with one phone number or one rental holding a large
share of the rows, that task is the whole job. Here a group of n members is cut into
``B = ceil(n / block_size)`` blocks by a hash of the member, and the pairs of block
``i`` with block ``j`` are made under their own join key ``(group, i, j)``. Each member
is copied ``B`` times on each side, so a hot group's n² comparisons are shared by B²
tasks; groups of at most ``block_size`` members (B = 1) are not copied at all.

Group sizes come from a grouped count (partial aggregation before the shuffle). Only
groups larger than ``block_size`` are joined back, and their number is at most
rows / block_size; adaptive execution broadcasts that table when its measured size
is small and shuffles it otherwise. The copied members are never broadcast: copying, here
or by the caller, makes them larger than the sizes measured before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 4096


def pairs_within_groups(members: DataFrame, group: str, member: str, left: str, right: str,
                        block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """(group, left, right) for every pair of distinct members of a group, left < right.

    ``members`` must hold distinct (group, member) rows with non-null values; each
    unordered pair within a group is returned exactly once.
    """
    if block_size < 1:
        raise ValueError("block_size must be at least 1")
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    hot = (sizes.filter(F.col("_n") > block_size)
           .select(group, F.ceil(F.col("_n") / F.lit(block_size)).cast("int").alias("_blocks")))
    tagged = (members.join(hot, group, "left")
              .select(group, member, F.coalesce(F.col("_blocks"), F.lit(1)).alias("_blocks")))
    block = F.pmod(F.xxhash64(F.col(member)), F.col("_blocks").cast("long")).cast("int")
    every_block = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    a = tagged.select(group, F.col(member).alias(left), block.alias("_x"), every_block.alias("_y"))
    b = tagged.select(group, F.col(member).alias(right), every_block.alias("_x"), block.alias("_y"))
    return (a.join(b.hint("merge"), [group, "_x", "_y"])
            .filter(F.col(left) < F.col(right))
            .select(group, left, right))
