"""A minimal acyclic finite-state transducer from words to token ids, stored as a flat array.

Each id is emitted on the earliest arc where it is common to all words using that arc, and
equivalent states are deduplicated. Words therefore share both prefixes and suffixes; see Mihov and
Maurel, "Direct construction of minimal acyclic subsequential transducers" (2000). The array needs
no deserialisation, so all workers on a machine can memory-map the same copy.
"""

import uuid
from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from stridelake.filesystem import hadoop_path
from stridelake.llm.arrays import as_lists, lengths_to_bounds, concat_ranges, utf8_bytes
from stridelake.scratch import ScratchDirectory

# Words never contain spaces, so a space can label the end-of-word arc.
_END = " "
_CELL_DTYPE = np.dtype("<i8")

_Entry = tuple[bytes, tuple[int, ...]]
_Arc = tuple[int, tuple[int, ...], int]


class Lexicon:
    """A view over a compiled transducer array.

    The array stores, in order: the start state, the arc count, the sorted arc keys (state and
    byte), the target states, the output bounds and the outputs.
    """

    def __init__(self, cells: np.ndarray):
        self.cells = cells
        self._start, self.arc_count = cells[:2]
        section_offsets = np.cumsum(
            [self.arc_count, self.arc_count, self.arc_count + 1]
        )
        self._keys, self._targets, self._bounds, self._outputs = np.split(
            cells[2:], section_offsets
        )

    @classmethod
    def compile(cls, ids_by_word: Mapping[str, Sequence[int]]) -> "Lexicon":
        """Build the transducer. Recursion depth grows with the byte length of the longest word."""
        states: dict[tuple[_Arc, ...], int] = {(): 0}

        def build_state(entries: list[_Entry], depth: int, n_emitted: int) -> int:
            arcs = []
            for byte, group in groupby(entries, key=lambda entry: entry[0][depth]):
                subtree = list(group)
                common_ids = (
                    commonprefix([ids for _, ids in subtree])
                    if subtree[1:]
                    else subtree[0][1]
                )
                target = (
                    0
                    if byte == ord(_END)
                    else build_state(subtree, depth + 1, len(common_ids))
                )
                arcs.append((byte, common_ids[n_emitted:], target))
            return states.setdefault(tuple(arcs), len(states))

        entries = sorted(
            ((word + _END).encode(), tuple(ids)) for word, ids in ids_by_word.items()
        )
        start_state = build_state(entries, 0, 0)
        keys = [
            state << 8 | byte for arcs, state in states.items() for byte, _, _ in arcs
        ]
        targets = [target for _, _, target in chain.from_iterable(states)]
        outputs = [ids for _, ids, _ in chain.from_iterable(states)]
        bounds = lengths_to_bounds(np.fromiter(map(len, outputs), np.int64))
        cells = chain(
            [start_state, len(keys)],
            keys,
            targets,
            bounds,
            chain.from_iterable(outputs),
        )
        return cls(np.fromiter(cells, _CELL_DTYPE))

    @classmethod
    def mapped(cls, filename: str) -> "Lexicon":
        """Memory-map the local copy of a lexicon shipped by :func:`distribute_lexicon`."""
        return cls(
            np.asarray(np.memmap(SparkFiles.get(filename), _CELL_DTYPE, mode="r"))
        )

    def look_up(self, words: pa.StringArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of known words and their token ids, advancing all words one byte per step."""
        data, bounds = utf8_bytes(pc.binary_join_element_wise(words, _END, ""))
        matched_arcs = np.full(len(data), -1)
        positions = bounds[:-1] if self.arc_count else bounds[:0]
        state = np.full(len(positions), self._start)
        while len(positions):
            key = state << 8 | data[positions]
            arc = np.minimum(np.searchsorted(self._keys, key), self.arc_count - 1)
            has_arc = self._keys[arc] == key
            matched_arcs[positions[has_arc]] = arc[has_arc]
            is_active = has_arc & (data[positions] != ord(_END))
            positions = positions[is_active] + 1
            state = self._targets[arc[is_active]]

        is_known = matched_arcs[bounds[1:] - 1] >= 0
        arcs = matched_arcs[np.repeat(is_known, np.diff(bounds))]
        n_emitted = self._bounds[arcs + 1] - self._bounds[arcs]
        ids = self._outputs[concat_ranges(self._bounds[arcs], n_emitted)].astype(
            np.int32
        )
        return is_known, as_lists(
            ids,
            lengths_to_bounds(n_emitted)[lengths_to_bounds(np.diff(bounds)[is_known])],
        )


def distribute_lexicon(lexicon: Lexicon, spark: SparkSession) -> str:
    """Distribute a lexicon to all current and future executors and return its ``SparkFiles`` name."""
    filename = f"lexicon-{uuid.uuid4().hex}.bin"
    filesystem, path = hadoop_path(
        spark, f"{ScratchDirectory(spark, 'lexicon').path}/{filename}"
    )
    stream = filesystem.create(path)
    try:
        stream.write(lexicon.cells.tobytes())
    finally:
        stream.close()
    spark.sparkContext.addFile(path.toString())
    return filename
