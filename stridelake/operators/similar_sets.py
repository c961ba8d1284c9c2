"""Exact Jaccard similarity search over sets of integers.

Identical sets are deduplicated first. The rest are matched by prefix filtering (Xiao et al.,
"Efficient similarity joins for near duplicate detection", 2008): with items ordered by ascending
frequency, two sets can be similar only if their prefixes overlap, so frequent items generate no
candidates. Sets are always stored in shards of at most 2**16 items.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from stridelake.operators.components import connected_components, label_components
from stridelake.operators.joins import salted_join
from stridelake.operators.ordered import ChunkedWindow, sum_before
from stridelake.scratch import materialize

_SHARD_BITS = 16
_ROWS_PER_WINDOW = 10_000
_SETS_PER_SALT = 200


@dataclass(frozen=True)
class SetIndex:
    """An index for set similarity search at a fixed threshold.

    ``sets`` has each ``id`` with its ``size`` and its canonical id ``twin``, the lowest id among
    identical sets. Only canonical sets appear in ``shards``, which holds their items, and in
    ``prefixes``, which lists their rarest shared items. There, ``remaining`` counts the set's
    items from that item onward.
    """

    threshold: Fraction
    sets: DataFrame
    shards: DataFrame
    prefixes: DataFrame

    @classmethod
    def build(
        cls, members: DataFrame, threshold: Fraction, min_size: int = 1
    ) -> "SetIndex":
        """Index sets of at least ``min_size`` items from ``(id, item)`` rows, which may repeat."""
        shards = materialize(_to_shards(members))
        sets = materialize(_find_identical_sets(shards, min_size))
        canonical_sets = sets.where(col("id") == col("twin")).select("id", "size")
        shards = shards.join(canonical_sets, "id")
        return cls(
            threshold,
            sets,
            shards,
            materialize(_select_prefix_items(shards, threshold)),
        )

    def pairs(self) -> DataFrame:
        """Return all pairs ``a < b`` meeting the threshold, with ``shared`` and ``similarity``."""
        similar_pairs = self._verify(self._sharing_a_prefix_item(), self.shards)
        self_pairs = self.sets.where(col("id") == col("twin")).select(
            "id", "id", "size", "size", "size"
        )
        pairs = similar_pairs.union(self_pairs).toDF(
            "twin_a", "twin_b", "size_a", "size_b", "shared"
        )
        for side in "ab":
            id_map = self.sets.select(
                col("id").alias(side), col("twin").alias(f"twin_{side}")
            )
            pairs = salted_join(id_map, pairs, [f"twin_{side}"])
        union_size = col("size_a") + col("size_b") - col("shared")
        return pairs.where(
            (col("twin_a") != col("twin_b")) | (col("a") < col("b"))
        ).select(
            least("a", "b").alias("a"),
            greatest("a", "b").alias("b"),
            "shared",
            (col("shared") / union_size).alias("similarity"),
        )

    def groups(self) -> DataFrame:
        """Return each set's ``size`` and its connected component's ``group_id`` and ``group_size``.

        A cluster of similar sets has quadratically many pairs but needs only a spanning tree. Each
        set is therefore first compared with one neighbour per prefix item, which connects most of
        each cluster. The exact search then runs only between the resulting clusters.
        """
        neighbours = self._verify(self._next_in_size(), self.shards)
        clusters = materialize(connected_components(neighbours)).toDF("id", "cluster")
        edges = (
            self._links_between(clusters).select("a", "b").union(clusters).distinct()
        )
        nodes = self.sets.groupBy(col("twin").alias("node")).agg(
            count("*").alias("weight")
        )
        labelled = label_components(nodes, edges).withColumnRenamed("node", "twin")
        return self.sets.join(labelled, "twin").select(
            "id", "size", "group_id", "group_size"
        )

    def _reaches(self, overlap: Column) -> Column:
        union_size = col("size_a") + col("size_b") - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def _may_match(self) -> Column:
        """Check whether two sets could meet the threshold if this is their first shared item."""
        return self._reaches(least("remaining_a", "remaining_b"))

    def _verify(self, candidates: DataFrame, shards_b: DataFrame) -> DataFrame:
        """Keep the candidates ``(a, b, size_a, size_b)`` that meet the threshold.

        Their intersection size is added as ``shared``.
        """
        pair_cols = ["a", "b", "size_a", "size_b"]
        overlap = F.sum(size(array_intersect("items_a", "items_b")))
        return (
            candidates.select(*pair_cols)
            .distinct()
            .join(_side(self.shards.drop("size"), "a"), "a")
            .join(_side(shards_b.drop("size"), "b"), ["b", "shard"])
            .groupBy(*pair_cols)
            .agg(overlap.alias("shared"))
            .where(self._reaches(col("shared")))
        )

    def _sharing_a_prefix_item(self) -> DataFrame:
        """Generate candidate pairs with ``a`` as the smaller set, salting frequent items."""
        numerator, denominator = self.threshold.as_integer_ratio()
        # A shorter prefix suffices when matching against sets of equal or greater size.
        in_short_prefix = (
            col("remaining") * (numerator + denominator) >= col("size") * 2 * numerator
        )
        num_salts = ceil(col("holders") / _SETS_PER_SALT)
        smaller = self.prefixes.where(in_short_prefix).withColumn(
            "salt", pmod(xxhash64("id"), num_salts)
        )
        larger = self.prefixes.withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        )
        size_a, size_b = col("size_a"), col("size_b")
        is_ordered = (size_a < size_b) | ((size_a == size_b) & (col("a") < col("b")))
        candidates = (
            _side(smaller, "a").hint("merge").join(_side(larger, "b"), ["item", "salt"])
        )
        return candidates.where(is_ordered & self._may_match())

    def _next_in_size(self) -> DataFrame:
        """For each prefix item, pair every set with the preceding set in size order."""
        salt = pmod(xxhash64("id", "item"), ceil(col("holders") / _ROWS_PER_WINDOW))
        by_size = Window.partitionBy("item", salt).orderBy(
            "size", xxhash64("id", "item")
        )
        return self.prefixes.select(
            lag("id").over(by_size).alias("a"),
            col("id").alias("b"),
            lag("size").over(by_size).alias("size_a"),
            col("size").alias("size_b"),
        ).dropna()

    def _links_between(self, clusters: DataFrame) -> DataFrame:
        """Find all similar pairs whose sets belong to different clusters.

        Each set is first compared with a whole cluster, using the union of the cluster's items and
        the size of its smallest member. This upper bound on similarity prunes most candidates.
        """

        def with_cluster(df: DataFrame) -> DataFrame:
            joined = df.join(clusters, "id", "left")
            return joined.withColumn("cluster", coalesce("cluster", "id"))

        prefixes = materialize(with_cluster(self.prefixes))
        cluster_bounds = prefixes.groupBy("item", col("cluster").alias("id")).agg(
            F.min("size").alias("size"), F.max("remaining").alias("remaining")
        )
        cluster_shards = _to_shards(
            with_cluster(self.shards).select(
                col("cluster").alias("id"), explode("items").alias("item")
            )
        )
        set_cluster_pairs = (
            salted_join(_side(prefixes, "a"), _side(cluster_bounds, "b"), ["item"])
            .where((col("cluster_a") < col("b")) & self._may_match())
            .groupBy("a", "b", "size_a")
            .agg(F.min("size_b").alias("size_b"))
        )
        cluster_matches = self._verify(set_cluster_pairs, cluster_shards).select(
            "a", col("b").alias("cluster_b")
        )
        probe_prefixes = cluster_matches.join(_side(prefixes, "a"), "a")
        candidates = salted_join(
            _side(prefixes, "b"), probe_prefixes, ["item", "cluster_b"]
        )
        return self._verify(candidates.where(self._may_match()), self.shards)


def _side(df: DataFrame, side: str) -> DataFrame:
    """Rename the columns for one side of a self-join."""
    overrides = {"id": side, "item": "item", "salt": "salt", "shard": "shard"}
    return df.toDF(*(overrides.get(name, f"{name}_{side}") for name in df.columns))


def _to_shards(members: DataFrame) -> DataFrame:
    shard = shiftright("item", _SHARD_BITS).alias("shard")
    items = sort_array(collect_list("item")).alias("items")
    return members.select("id", "item").distinct().groupBy("id", shard).agg(items)


def _find_identical_sets(shards: DataFrame, min_size: int) -> DataFrame:
    hashes = [
        bit_xor(xxhash64(lit(seed), "items")).alias(f"half_{seed}") for seed in (1, 2)
    ]
    sets = (
        shards.groupBy("id")
        .agg(F.sum(size("items")).alias("size"), struct(*hashes).alias("fingerprint"))
        .where(col("size") >= min_size)
    )
    canonical_ids = sets.groupBy("size", "fingerprint").agg(F.min("id").alias("twin"))
    return sets.join(canonical_ids, ["size", "fingerprint"]).select(
        "id", "size", "twin"
    )


def _select_prefix_items(shards: DataFrame, threshold: Fraction) -> DataFrame:
    items = shards.select("id", "size", explode("items").alias("item"))
    item_frequencies = items.groupBy("item").agg(count("*").alias("holders"))
    by_frequency = ChunkedWindow(["id"], ["holders", "item"])
    chunked = by_frequency.in_even_chunks(items.join(item_frequencies, "item"))
    ranked = by_frequency.scan(chunked, rarer=sum_before(lit(1)))
    remaining = col("size") - col("rarer")
    in_prefix = remaining * threshold.denominator >= col("size") * threshold.numerator
    return ranked.where(in_prefix & (col("holders") > 1)).select(
        "item", "holders", "id", "size", remaining.alias("remaining")
    )
