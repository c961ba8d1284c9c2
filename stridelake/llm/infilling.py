"""Apply and reverse the fill-in-the-middle (FIM) transformation on training texts.

Each text is split into a prefix, a middle and a suffix, and the middle is moved to the end; see
Bavarian et al., "Efficient training of language models to fill in the middle" (2022).

Each batch is processed as a single byte array, with one scan to find all valid split points. Every
byte in a segment shifts by the same amount, so output indices are the cumulative sum of a
difference array with one entry per segment. A single scatter writes the output, and a gather with
the same indices restores the original texts. No text data is shuffled.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, conv, lit, sha2, struct, substring, when
from pyspark.sql.types import StructType

from stridelake.llm.arrays import (
    as_strings,
    lengths_to_bounds,
    split_batches,
    utf8_bytes,
)
from stridelake.llm.corpus import text_or_empty, select_texts
from stridelake.schemas import STRING, struct_of

UNITS = ("word", "line", "character")

_SAMPLES_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Sentinels:
    """Start markers for the three segments. No marker may overlap itself or another marker."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        if any(
            marker.startswith(other) for marker, other in permutations(markers, 2)
        ) or any(marker[0] in other[1:] for marker in markers for other in markers):
            raise ValueError(f"the markers {markers} could be mistaken for one another")


def fill_in_middle(
    docs_df: DataFrame,
    seed: int = 42,
    percent: int = 50,
    spm_percent: int = 80,
    markers: Sentinels = Sentinels(),
    unit: str = "word",
) -> DataFrame:
    """Return all documents, with FIM applied to approximately ``percent`` percent of them.

    The output columns are ``doc_id``, ``n`` (the number of units in the text), ``form``,
    ``prefix_chars`` and ``middle_chars`` (in code points, null for plain texts), and the
    transformed ``text``. The ``psm`` form orders the segments as prefix, suffix, middle, each
    preceded by its marker. The ``spm`` form starts with the suffix and is used for ``spm_percent``
    percent of the transformed texts. The ``plain`` form leaves the text unchanged.

    Texts are split at unit boundaries. A ``word`` includes its leading whitespace, and trailing
    whitespace counts as a separate word. A ``line`` ends after a line feed or at the end of the
    text, and suits source code. A ``character`` is a code point, and trains the model to complete
    partially typed words.

    Split points and form are derived from the SHA-256 of ``seed`` and ``doc_id``, so the output is
    deterministic. Equal split points produce an empty middle. Null or empty texts are returned as
    plain empty strings, and texts that already contain a marker stay plain. See
    :mod:`stridelake.llm.corpus` for other edge cases.
    """
    if unit not in UNITS:
        raise ValueError(f"unknown unit {unit!r}; choose from {UNITS}")
    digest = sha2(concat(lit(f"{seed}:"), "doc_id"), 256)
    draws = [
        conv(substring(digest, pos, 8), 16, 10).cast("long") for pos in (1, 9, 17, 25)
    ]
    text = col("text")
    is_plain = (text == "") | (draws[2] % 100 >= percent)
    for marker in astuple(markers):
        is_plain |= text.contains(marker)
    form = (
        when(is_plain, "plain")
        .when(draws[3] % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    prepared_df = select_texts(docs_df).withColumns(
        {"form": form, "one": draws[0], "other": draws[1]}
    )
    return prepared_df.mapInArrow(
        partial(_apply_fim_batches, markers, unit), _SAMPLES_SCHEMA
    )


def restore_texts(samples_df: DataFrame, markers: Sentinels = Sentinels()) -> DataFrame:
    """Restore each row's original ``text`` using only its transformed text and ``form``.

    All rows, including duplicates, are returned with their other columns unchanged. The text is
    null if the form is unknown or its markers are missing or out of order.
    """
    other_columns = struct("*").dropFields("text").alias("rest")
    packed_df = samples_df.select(text_or_empty(), text_or_empty("form"), other_columns)
    schema = StructType([*struct_of(text=STRING), packed_df.schema["rest"]])
    restored_df = packed_df.mapInArrow(partial(_restore_batches, markers), schema)
    return restored_df.select(
        [
            name if name == "text" else col("rest")[name].alias(name)
            for name in samples_df.columns
        ]
    )


def _apply_fim_batches(markers: Sentinels, unit: str, batches: Batches) -> Batches:
    marker_bytes = [
        np.frombuffer(marker.encode(), np.uint8) for marker in astuple(markers)
    ]
    for batch in split_batches(batches):
        data, bounds = utf8_bytes(batch["text"].cast(pa.string()))
        is_plain = _has_form(batch, "plain")
        is_spm = _has_form(batch, "spm")
        unit_bounds = _unit_boundaries(data, bounds, unit)
        first_units = np.searchsorted(unit_bounds, bounds)
        n_units = np.diff(first_units)
        split_units = np.sort(
            [batch[name].to_numpy() % (n_units + 1) for name in ("one", "other")],
            axis=0,
        )
        split_offsets = unit_bounds[
            first_units[:-1] + np.where(is_plain, n_units, split_units)
        ]
        segment_bounds = np.vstack([bounds[:-1], split_offsets, bounds[1:]])

        marker_lengths = np.outer([len(marker) for marker in marker_bytes], ~is_plain)
        prefix, middle, suffix = np.diff(segment_bounds, axis=0) + marker_lengths
        new_bounds = lengths_to_bounds(prefix + middle + suffix)
        target_starts = (
            new_bounds[:-1]
            + [suffix * is_spm, prefix + suffix, prefix * ~is_spm]
            + marker_lengths
        )
        output = np.empty(new_bounds[-1], np.uint8)
        output[_places(segment_bounds[:-1], target_starts, len(data))] = data
        for marker, marker_ends in zip(marker_bytes, target_starts[:, ~is_plain]):
            output[marker_ends[:, None] + np.arange(-len(marker), 0)] = marker

        char_counts = np.diff(
            lengths_to_bounds(data >> 6 != 0b10)[segment_bounds[:-1]], axis=0
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n": n_units,
            "form": batch["form"],
            "prefix_chars": pa.array(char_counts[0], mask=is_plain),
            "middle_chars": pa.array(char_counts[1], mask=is_plain),
            "text": as_strings(output, new_bounds).cast(batch["text"].type),
        }
        yield pa.record_batch(columns)


def _restore_batches(markers: Sentinels, batches: Batches) -> Batches:
    marker_lengths = np.array([[len(marker.encode())] for marker in astuple(markers)])
    for batch in split_batches(batches):
        fim_bytes, bounds = utf8_bytes(batch["text"].cast(pa.string()))
        is_plain, is_spm, is_psm = (
            _has_form(batch, form) for form in ("plain", "spm", "psm")
        )
        marker_offsets = np.array(
            [pc.find_substring(batch["text"], marker) for marker in astuple(markers)]
        )
        (prefix, middle, suffix), text_lengths = marker_offsets, np.diff(bounds)
        first, second = np.where(is_spm, [suffix, prefix], [prefix, suffix])
        is_valid_fim = (
            (is_spm | is_psm) & (first == 0) & (second > 0) & (middle > second)
        )

        ends = np.where(
            is_spm, [middle, text_lengths, prefix], [suffix, text_lengths, middle]
        )
        starts = (marker_offsets + marker_lengths) * is_valid_fim
        lengths = ends * is_valid_fim - starts
        lengths[0] += text_lengths * is_plain
        segment_bounds = lengths_to_bounds(lengths.T.ravel())
        data = fim_bytes[
            _places(
                segment_bounds[:-1].reshape(-1, 3).T,
                bounds[:-1] + starts,
                segment_bounds[-1],
            )
        ]
        texts = pc.if_else(
            is_plain | is_valid_fim, as_strings(data, segment_bounds[::3]), None
        )
        yield pa.record_batch(
            {"text": texts.cast(batch["text"].type), "rest": batch["rest"]}
        )


def _has_form(batch: pa.RecordBatch, form: str) -> np.ndarray:
    return pc.equal(batch["form"], form).to_numpy(zero_copy_only=False)


def _unit_boundaries(data: np.ndarray, bounds: np.ndarray, unit: str) -> np.ndarray:
    """Return the byte offsets of all unit boundaries, including the boundaries between texts."""
    is_boundary = np.zeros(len(data) + 1, bool)
    if unit == "word":
        is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        is_boundary[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    elif unit == "line":
        is_boundary[1:] = data == 0x0A
    else:
        is_boundary[:-1] = data >> 6 != 0b10
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def _places(
    source_starts: np.ndarray, target_starts: np.ndarray, size: int
) -> np.ndarray:
    """Return each original byte's output index, given the starts of each text's three segments."""
    deltas = np.zeros(size + 1, np.int64)
    np.add.at(
        deltas,
        source_starts.T.ravel(),
        np.diff((target_starts - source_starts).T.ravel(), prepend=0),
    )
    return np.arange(size) + np.cumsum(deltas[:-1])
