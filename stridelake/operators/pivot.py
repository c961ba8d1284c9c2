"""Pivot positional arrays into named columns using each document's descriptors."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, posexplode, reverse


def pivot_by_descriptor(documents: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return one wide row per sample, with a 0-based ``sample_no``.

    ``documents`` has ``descriptors``, a list of ``(key, index)``, and ``samples``, a list of value
    lists; its other columns pass through. ``columns`` maps the known keys to column names. Known
    descriptors are deduplicated by index and then by key, keeping the last occurrence each time.
    A column without a descriptor, or with an out-of-range index, is null.

    Indexes are resolved once per document, before the samples are exploded. No shuffle is needed.
    """
    return explode_samples(resolve_descriptors(documents, columns), columns.values())


def resolve_descriptors(documents: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Replace ``descriptors`` with one column per known key, holding that key's index."""
    passthrough_cols = [
        name for name in documents.columns if name not in ("descriptors", "samples")
    ]
    descriptors = col("descriptors")
    latest_first = reverse(
        F.filter(descriptors, lambda entry: entry["key"].isin(*columns))
    )
    deduped_by_index = F.filter(
        descriptors,
        lambda entry, i: array_position(descriptors["index"], entry["index"]) == i + 1,
    )
    index_exprs = [
        f"try_cast(get(_indexes, int(array_position(_keys, {key!r})) - 1) AS int) AS `{name}`"
        for key, name in columns.items()
    ]
    return (
        documents.withColumn("descriptors", latest_first)
        .withColumn("descriptors", deduped_by_index)
        .withColumns({"_keys": descriptors["key"], "_indexes": descriptors["index"]})
        .selectExpr(*passthrough_cols, *index_exprs, "samples")
    )


def explode_samples(resolved: DataFrame, index_cols: Collection[str]) -> DataFrame:
    """Explode to one row per sample, replacing each index column with the value at that index."""
    passthrough_cols = resolved.drop(*index_cols, "samples").columns
    value_exprs = [f"get(_values, `{name}`) AS `{name}`" for name in index_cols]
    samples = resolved.select("*", posexplode("samples").alias("sample_no", "_values"))
    return samples.selectExpr(*passthrough_cols, "sample_no", *value_exprs)
