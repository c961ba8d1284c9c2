"""Detect near-duplicate documents with an inverted-index join on MinHash signatures.

Each distinct shingle set is indexed under every (coordinate, value) of its signature. Two sets are
candidates if they collide in at least ``min_matches`` of these posting lists.

* **Prefix filtering.** With posting lists ordered by length, a candidate pair must share a list
  outside the ``min_matches - 1`` longest lists of either document. Only these short lists are
  merged. Most documents have no collisions in them and are pruned immediately.
* **List skipping.** Long posting lists, caused by boilerplate, are never scanned. Their collisions
  are counted by probing the other document's signature, as in the DivideSkip algorithm of Li, Lu
  and Lu (2008).
* **Size filtering.** Shingles that no other candidate has bound the size of any set a document can
  match. This prunes the many heavily edited copies of a text without comparing them pairwise.
* **Hub clustering.** The first pass verifies each document only against the most central documents
  in its posting lists, which connects even very large duplicate groups in linear time. The second
  pass is exhaustive, but compares only pairs from different clusters. Neither pass emits all pairs
  in a group.

Every match is verified against the full shingle sets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from stridelake.llm import minhash
from stridelake.llm.corpus import (
    materialize_ids,
    deduplicate_by_id,
    select_texts,
    exclude_ids,
)
from stridelake.operators.components import connected_components
from stridelake.scratch import ScratchDirectory, materialize

_POSTING_LIST_KEYS = ["coordinate", "value"]
# When sizing exhaustive tiles, a set takes one extra slot for each multiple of this many shingles.
_SHINGLES_PER_PLACE = 1000


@dataclass(frozen=True)
class NearDedupConfig:
    """Settings for matching documents with a shingle Jaccard similarity of at least ``min_percent``.

    With the defaults, a pair exactly at the threshold is missed with probability 1 in 20 million,
    and more similar pairs far less often. ``tile_sets`` affects only the execution plan.
    """

    shingle_words: int = 5
    min_percent: int = 75
    coordinates: int = 96
    min_matches: int = 48
    tile_sets: int = 1024


def near_duplicate_groups(
    docs_df: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Words
    are compared after ASCII lowercasing. A text with too few words for a full shingle is treated as
    a single shingle, and null or blank texts never match. See :mod:`stridelake.llm.corpus` for
    other edge cases.
    """
    texts_df = select_texts(docs_df)
    shingle_size = config.shingle_words
    with ScratchDirectory(docs_df.sparkSession, "near-duplicates") as scratch:
        signatures_df = scratch.materialize(
            minhash.compute_signatures(texts_df, shingle_size, config.coordinates)
        )
        nonempty_df = signatures_df.where(col("n_shingles") > 0)
        exact_edges_df = _identical_set_edges(nonempty_df, scratch)
        prefixes_df = _build_prefixes(
            exclude_ids(nonempty_df, materialize_ids(exact_edges_df, "b")),
            config,
            scratch,
        )
        candidate_texts_df = texts_df.join(
            materialize_ids(prefixes_df), "doc_id", "left_semi"
        )
        shingles_df = scratch.materialize(
            minhash.shingle_sets(candidate_texts_df, shingle_size)
        )
        prefixes_df = _with_hubs(
            _with_size_bound(prefixes_df, shingles_df, config, scratch), scratch
        )

        tiles_df = _hub_tiles(prefixes_df)
        clusters_df = connected_components(
            minhash.verify_candidates(tiles_df, shingles_df, config.min_percent)
        )
        tiles_df = _exhaustive_tiles(prefixes_df, clusters_df, config, scratch)
        edges_df = minhash.verify_candidates(tiles_df, shingles_df, config.min_percent)
        components_df = connected_components(
            edges_df.union(clusters_df).union(exact_edges_df)
        )

        min_ids_df = scratch.materialize(
            components_df.groupBy("leader").agg(F.min("node").alias("lowest"))
        )
        membership_df = components_df.join(min_ids_df, "leader").select(
            col("node").alias("doc_id"), "lowest"
        )
        component_id = coalesce("lowest", "doc_id")
        return materialize(
            signatures_df.join(membership_df, "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs_df: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the documents kept by :func:`near_duplicate_groups`, with all their columns."""
    duplicates_df = near_duplicate_groups(docs_df, config).where(~col("kept"))
    return exclude_ids(deduplicate_by_id(docs_df), materialize_ids(duplicates_df))


def _identical_set_edges(
    signatures_df: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return edges from the smallest id ``a`` to every other id ``b`` with the same shingle set."""
    counts_df = signatures_df.groupBy("digest").agg(
        F.min("doc_id").alias("a"), count("*").alias("n")
    )
    duplicates_df = signatures_df.join(
        scratch.materialize(counts_df.where(col("n") > 1)), "digest"
    )
    return scratch.materialize(
        duplicates_df.selectExpr("a", "doc_id AS b").where("a != b")
    )


def _postings(signatures_df: DataFrame) -> DataFrame:
    return signatures_df.select(
        "doc_id", posexplode("signature").alias(*_POSTING_LIST_KEYS)
    )


def _build_prefixes(
    signatures_df: DataFrame, config: NearDedupConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Return the documents with at least one collision in their prefix posting lists.

    ``prefix`` holds the lengths and coordinates of those lists, and ``popularity`` counts a
    document's collisions with all others.
    """
    list_lengths_df = (
        _postings(signatures_df)
        .groupBy(*_POSTING_LIST_KEYS)
        .agg(count("*").alias("length"), F.min("doc_id").alias("doc_id"))
    )
    # Store the shared posting lists and each document's count of singleton lists in one table.
    shared_keys = [
        when(col("length") > 1, col(name)).alias(name) for name in _POSTING_LIST_KEYS
    ]
    counts_df = scratch.materialize(
        list_lengths_df.groupBy("doc_id", *shared_keys).agg(
            F.sum("length").alias("length")
        )
    )
    max_mismatches = config.coordinates - config.min_matches
    pruned_df = counts_df.where(
        col("value").isNull() & (col("length") > max_mismatches)
    )
    candidate_ids_df = materialize_ids(
        signatures_df.join(pruned_df, "doc_id", "left_anti")
    )
    candidates_df = signatures_df.join(candidate_ids_df, "doc_id", "left_semi")

    shared_lists_df = counts_df.where(col("value").isNotNull()).drop("doc_id")
    longest_first = sort_array(collect_list(struct("length", "coordinate")), asc=False)
    prefixes_df = (
        _postings(candidates_df)
        .join(shared_lists_df, _POSTING_LIST_KEYS)
        .groupBy("doc_id")
        .agg(
            F.slice(longest_first, config.min_matches, max_mismatches + 1).alias(
                "prefix"
            ),
            F.sum("length").alias("popularity"),
        )
        .where(F.size("prefix") > 0)
    )
    return scratch.materialize(candidates_df.drop("digest").join(prefixes_df, "doc_id"))


def _with_size_bound(
    prefixes_df: DataFrame,
    shingles_df: DataFrame,
    config: NearDedupConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Add ``reach``, the maximum size of a matching set, and drop documents that cannot match."""
    unshared_counts_df = (
        shingles_df.select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .where(col("holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("unshared"))
    )
    size = col("n_shingles")
    min_percent = config.min_percent
    max_match_size = (
        floor((size - zeroifnull("unshared")) * (100 + min_percent) / min_percent)
        - size
    )
    bounded_df = prefixes_df.join(unshared_counts_df, "doc_id", "left").withColumn(
        "reach", max_match_size
    )
    return scratch.materialize(
        bounded_df.where(100 * col("reach") >= min_percent * size)
    )


def _with_hubs(prefixes_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Keep posting lists with a set no larger than ``reach``, and select two ``hubs`` per document.

    A list's hub is its document with the highest ``popularity``. Each document is assigned the most
    popular hub among its lists and the hub of the largest number of its lists.
    """
    entries_df = _entries(prefixes_df, "n_shingles", "reach", "popularity")
    hub = F.max(struct("popularity", "doc_id")).alias("hub")
    list_stats_df = entries_df.groupBy("list").agg(
        F.min("n_shingles").alias("smallest"), hub
    )
    hubs = array(F.max("hub").doc_id, F.max(struct(F.size("prefix"), "hub")).hub.doc_id)
    filtered_df = (
        entries_df.join(scratch.materialize(list_stats_df), "list")
        .where(col("smallest") <= col("reach"))
        .groupBy("doc_id", "hub")
        .agg(collect_list(struct("length", "coordinate")).alias("prefix"))
        .groupBy("doc_id")
        .agg(flatten(collect_list("prefix")).alias("prefix"), hubs.alias("hubs"))
    )
    return scratch.materialize(prefixes_df.drop("prefix").join(filtered_df, "doc_id"))


def _block(n_blocks: Column) -> Column:
    """Hash-partition documents into blocks, salting the hash with the posting list id."""
    return pmod(xxhash64("list", "doc_id"), n_blocks)


def _entries(prefixes_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode to one row per document and prefix ``list``, evaluating ``columns`` once per document."""
    return (
        prefixes_df.select("doc_id", "signature", "prefix", *columns)
        .select("*", inline("prefix"))
        .withColumn("list", xxhash64("coordinate", get("signature", "coordinate")))
        .drop("signature", "prefix")
    )


def _hub_tiles(prefixes_df: DataFrame) -> DataFrame:
    """Build tiles that each pair a document with one of its hubs."""
    hubs = array_except("hubs", array("doc_id"))
    pairs_df = prefixes_df.select(col("doc_id").alias("a"), explode(hubs).alias("b"))
    members = explode(array("a", "b")).alias("doc_id")
    return pairs_df.select(xxhash64("a", "b").alias("tile"), members)


def _exhaustive_tiles(
    prefixes_df: DataFrame,
    clusters_df: DataFrame,
    config: NearDedupConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Build tiles that together cover every cross-cluster candidate pair.

    Each posting list is partitioned into blocks, with those of its largest cluster numbered last.
    A tile pairs two blocks, at most one of which belongs to that cluster.
    """
    clustered_df = prefixes_df.join(
        clusters_df.toDF("doc_id", "leader"), "doc_id", "left"
    )
    in_prefix = transform(
        "signature", lambda _, i: array_contains("prefix.coordinate", i)
    )
    size_columns = "n_shingles", "reach"
    entries_df = _entries(
        clustered_df,
        coalesce("leader", "doc_id").alias("cluster"),
        expr(f"1 + n_shingles div {_SHINGLES_PER_PLACE} AS places"),
        in_prefix.alias("merged"),
        # Comparing only the low bits of each hash can overcount collisions, but never misses one.
        transform("signature", lambda value: (value % (1 << 31)).cast("int")).alias(
            "sketch"
        ),
        *size_columns,
    )
    slots_per_block = config.tile_sets / 2
    multi_cluster_lists_df = scratch.materialize(
        entries_df.groupBy("list", "cluster")
        .agg(F.sum("places").alias("places"))
        .groupBy("list")
        .agg(
            max_by("cluster", "places").alias("main"),
            ceil(F.max("places") / slots_per_block).alias("main_blocks"),
            ceil((F.sum("places") - F.max("places")) / slots_per_block).alias(
                "other_blocks"
            ),
        )
        .where(col("other_blocks") > 0)
    )
    in_main_cluster = col("cluster") == col("main")
    main_blocks = col("main_blocks")
    other_blocks = col("other_blocks")
    block_id = when(in_main_cluster, other_blocks + _block(main_blocks)).otherwise(
        _block(other_blocks)
    )
    n_paired_blocks = when(in_main_cluster, other_blocks).otherwise(
        other_blocks + main_blocks
    )
    tile_id = xxhash64("list", least("own", "facing"), greatest("own", "facing"))
    tiles_df = (
        entries_df.join(multi_cluster_lists_df, "list")
        .withColumns(
            {"own": block_id, "facing": explode(sequence(lit(0), n_paired_blocks - 1))}
        )
        .where(col("own") != col("facing"))
        .select(
            tile_id.alias("tile"),
            "doc_id",
            "cluster",
            "coordinate",
            "sketch",
            "merged",
            *size_columns,
        )
    )
    return minhash.find_candidates(tiles_df, config.min_matches)
