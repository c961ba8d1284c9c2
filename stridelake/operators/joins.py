"""Join strategies that Spark does not provide natively."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from stridelake.functions.times import epoch_seconds
from stridelake.operators.ordered import ChunkedWindow, latest_before
from stridelake.scratch import materialize


def broadcast_if_small(
    df: DataFrame, row_count: int | None = None, max_values: int = 1_000_000
) -> DataFrame:
    """Add a broadcast hint if an integer-only DataFrame holds at most ``max_values`` values.

    Broadcasting avoids shuffling the other side of a join, which matters when it has wide rows.
    Above the limit, ``df`` is returned unchanged and the join shuffles both sides. Triggers a count
    unless ``row_count`` is given.
    """
    if not all(isinstance(field.dataType, IntegralType) for field in df.schema):
        raise TypeError("only a count of whole numbers bounds their size")
    num_values = len(df.columns) * (df.count() if row_count is None else row_count)
    return broadcast(df) if num_values <= max_values else df


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], rows_per_salt: int = 100
) -> DataFrame:
    """Inner join with salting, to distribute the output even if a key is skewed on both sides.

    Adaptive query execution splits and coalesces partitions by input size, so it misses small
    inputs with a large fan-out. For each skewed key, left rows are hashed into salt buckets and
    right rows are replicated to every bucket.
    """
    left = materialize(left)
    num_salts = ceil(count("*") / rows_per_salt).alias("_salts")
    skewed_keys = materialize(left.groupBy(*on).agg(num_salts).where(col("_salts") > 1))
    if skewed_keys.isEmpty():
        return left.join(right, list(on))
    num_salts = coalesce("_salts", lit(1))
    left_salt = pmod(xxhash64(*left.columns), num_salts)
    right_salt = explode(sequence(lit(0), num_salts - 1))
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        side.join(skewed_keys, list(on), "left")
        .select(*side.columns, salt.alias("_salt"))
        .repartition(num_partitions, *on, "_salt")
        for side, salt in ((left, left_salt), (right, right_salt))
    )
    return left.hint("merge").join(right, [*on, "_salt"]).drop("_salt")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    chunk_sec: int = 900,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    All right columns come from that single row, regardless of its age, and are null if there is no
    match. Null timestamps never match. Each side must be unique by key and time, and the sides must
    share no other column names. They are unioned into one sequence, so cost is linear in their size.
    """
    right_cols = [name for name in right.columns if name not in keys]
    probes = left.withColumns({"_time": col(left_time), "_is_probe": lit(True)})
    targets = right.withColumns({"_time": col(right_time), "_is_probe": lit(False)})
    merged = probes.unionByName(
        targets.dropna(subset=[*keys, "_time"]), allowMissingColumns=True
    )
    chunked = merged.withColumn(
        "_chunk", floor(epoch_seconds(col("_time")) / chunk_sec)
    )
    window = ChunkedWindow(keys, ["_time", "_is_probe"], "_chunk")
    matched = window.scan(
        chunked, _match=latest_before(~col("_is_probe"), right_cols, "_time")
    )
    return matched.where("_is_probe").select(*left.columns, "_match.*")


def join_across_owners(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_owner: str,
    right_owner: str,
) -> DataFrame:
    """Equi-join on ``on``, keeping only pairs where ``left_owner < right_owner``.

    Filtering after a plain join would first generate every same-owner pair. Instead, left rows are
    joined to the distinct owners for their key, then to the rows of the qualifying owners.
    """
    right = materialize(right)
    owners = right.select(*on, right_owner).distinct()
    candidates = salted_join(left, owners, on).where(col(left_owner) < col(right_owner))
    return candidates.join(right, [*on, right_owner])
