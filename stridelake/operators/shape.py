"""Operators that align DataFrames to a common schema."""

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import StringType, StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` in order, filling missing ones with typed nulls."""
    quoted_cols = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_cols.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can recognize as empty."""
    return conform_to_schema(spark.range(0).limit(0).drop("id"), schema)


def report_frame(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    if not records:
        return empty_frame(spark, schema)
    return spark.createDataFrame(pa.Table.from_pylist(records), schema)


def union_relaxed(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union by column name, filling missing columns with nulls and widening numeric types.

    A column that is a string in any input is cast to string in all of them.
    """
    dfs = list(dfs)
    string_cols = {
        f.name for df in dfs for f in df.schema if f.dataType == StringType()
    }
    aligned = [
        df.withColumns(
            {name: col(name).cast("string") for name in string_cols & set(df.columns)}
        )
        for df in dfs
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), aligned
    )


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    The optimizer inlines a projected expression into every downstream filter that references it.
    Wrapping the expression in a single-value generator prevents this.
    """
    return df.withColumn(name, explode(array(expr)))
