"""Time-ordered device samples, partitioned into fixed-duration chunks.

``fit_records`` has one row per activity and whole second, so a chunk's row count is bounded by its
duration in seconds, and an activity's chunk count is bounded by its time span. Results do not
depend on the chunk duration.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, zeroifnull

from stridelake.functions.times import epoch_seconds
from stridelake.operators.ordered import ChunkedWindow, with_margins

CHUNK_SEC = 2 * 3600

# A gap between consecutive samples longer than this counts as a pause in the recording.
PAUSE_SEC = 30

TIME_ORDER = ChunkedWindow(keys=["activity_id"], order=["second"])


@dataclass(frozen=True)
class Timeline:
    """The timestamped rows of a sample table, with epoch ``second`` and ``chunk`` columns."""

    samples: DataFrame
    chunk_sec: int = CHUNK_SEC

    def where(self, condition: Column) -> "Timeline":
        """Filter samples by a condition."""
        return Timeline(self.samples.where(condition), self.chunk_sec)

    def having(self, *columns: str) -> "Timeline":
        """Drop samples with a null in any of the given columns."""
        samples = self.samples
        for name in columns:
            samples = samples.where(col(name).isNotNull())
        return Timeline(samples, self.chunk_sec)

    def chunked(self) -> DataFrame:
        """Assign each sample to exactly one chunk, for use with ``TIME_ORDER``."""
        return self._timed().withColumn("chunk", floor(col("second") / self.chunk_sec))

    def with_margins(self, margin_sec: int) -> DataFrame:
        """Chunk the samples, adding ``is_margin`` copies to other chunks within ``margin_sec``."""
        return with_margins(self._timed(), "second", self.chunk_sec, margin_sec)

    def _timed(self) -> DataFrame:
        timestamp = col("timestamp")
        return self.samples.where(timestamp.isNotNull()).withColumn(
            "second", epoch_seconds(timestamp)
        )


def trailing_sum(value: Column, window_sec: int) -> Column:
    """Sum ``value`` over the trailing ``window_sec`` seconds, including the current second.

    Requires chunk margins of at least ``window_sec``. Subtracting two cumulative sums has the same
    per-row cost for any window size, whereas a sliding frame is recomputed for every row.
    """

    def cumulative_sum(offset: int) -> Column:
        frame = TIME_ORDER.within_chunk().rangeBetween(
            Window.unboundedPreceding, offset
        )
        return zeroifnull(F.sum(value).over(frame))

    return cumulative_sum(Window.currentRow) - cumulative_sum(-window_sec)
