"""Apply array functions to blocks of rows, for inherently sequential computations.

``applyInArrow`` makes a separate Python round trip per group, which dominates the runtime for
millions of short recordings. These operators send many complete blocks per batch instead. Each
block is held in memory, so the caller must bound its size. Block key columns must not be null.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_block_batches(
    df: DataFrame,
    block_keys: Sequence[str],
    order_by: str,
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Call ``func(table, bounds)`` on tables of complete blocks, each sorted by ``order_by``.

    Block ``i`` spans the rows from ``bounds[i]`` up to ``bounds[i + 1]`` (exclusive).
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, bounds in _iter_complete_blocks(batches, block_keys):
            yield from func(table, bounds).to_batches()

    return (
        df.repartition(*block_keys)
        .sortWithinPartitions(*block_keys, order_by)
        .mapInArrow(process_partition, schema)
    )


def apply_to_blocks(
    df: DataFrame,
    block_keys: Sequence[str],
    order_by: str,
    func: Callable[..., Mapping[str, Sequence]],
    result_schema: StructType,
) -> DataFrame:
    """Call ``func`` once per block and return its output rows with the block key columns.

    ``func`` receives each non-key column as a keyword argument holding a NumPy array sorted by
    ``order_by``. It must return a mapping from the column names in ``result_schema`` to values.
    """
    arrow_schema = to_arrow_schema(result_schema)
    value_cols = [name for name in df.columns if name not in block_keys]

    def process_blocks(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        arrays = {name: table[name].to_numpy() for name in value_cols}
        results = [
            func(**{name: array[start:end] for name, array in arrays.items()})
            for start, end in pairwise(bounds)
        ]
        lengths = [len(result[arrow_schema.names[0]]) for result in results]
        output = table.select(block_keys).take(np.repeat(bounds[:-1], lengths))
        for field in arrow_schema:
            chunks = [pa.array(result[field.name], field.type) for result in results]
            output = output.append_column(field, pa.concat_arrays(chunks))
        return output

    schema = StructType([*df.select(*block_keys).schema, *result_schema])
    return map_block_batches(df, block_keys, order_by, process_blocks, schema)


def _iter_complete_blocks(
    batches: Iterator[pa.RecordBatch], block_keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        key_changes = [
            pc.not_equal(table[name][1:], table[name][:-1]) for name in block_keys
        ]
        bounds = np.append(
            0, np.flatnonzero(reduce(pc.or_, key_changes).to_numpy()) + 1
        )
        if len(bounds) > 1:
            yield table.slice(0, bounds[-1]), bounds
        pending = table.slice(bounds[-1]).to_batches()
    if pending:
        table = pa.Table.from_batches(pending)
        yield table, np.array([0, len(table)])
