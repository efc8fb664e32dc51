"""Generate pairs of members within groups, for results that are inherently pairwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantape.session import get_task_count

TILE_SIZE = 500


def tiled_join(
    left: DataFrame, right: DataFrame, group: Sequence[str], member: str, size: str
) -> DataFrame:
    """Join on a group key that may be skewed on both sides.

    `member` identifies a group's rows on the left, and `other_<member>` on the right. Both sides
    need `size` and `other_<size>`, the group's left and right row counts. Each group is salted into
    tiles, and each pair of tiles is a separate join key. The partition count is fixed, because a
    small input can still produce a large output.
    """

    def assign_tiles(df: DataFrame, prefix: str, other_prefix: str) -> DataFrame:
        num_tiles, num_other_tiles = (
            F.ceil(F.col(p + size) / TILE_SIZE) for p in (prefix, other_prefix)
        )
        return df.select(
            "*",
            F.pmod(F.xxhash64(prefix + member), num_tiles).alias(f"_{prefix}tile"),
            F.explode(F.sequence(F.lit(0), num_other_tiles - 1)).alias(
                f"_{other_prefix}tile"
            ),
        ).repartition(get_task_count(df.sparkSession), *join_key)

    join_key = [*group, "_tile", "_other_tile"]
    joined = assign_tiles(left, "", "other_").join(
        assign_tiles(right, "other_", "").hint("merge"), join_key
    )
    return joined.drop("_tile", "_other_tile", size, f"other_{size}")


def generate_member_pairs(
    members: DataFrame, group: str, member: str, size: str
) -> DataFrame:
    """Pair each member with every greater member of its group, as `other_<member>`.

    The `size` column must hold the number of members in the row's group, and is dropped.
    """
    other_member = f"other_{member}"
    left = members.withColumn(f"other_{size}", F.col(size))
    right = left.select(group, F.col(member).alias(other_member), size, f"other_{size}")
    return tiled_join(left, right, [group], member, size).filter(
        F.col(member) < F.col(other_member)
    )
