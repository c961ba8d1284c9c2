"""Replay historical data through a streaming job, e.g. for an initial backfill."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from stridelake.functions.times import epoch_seconds
from stridelake.streaming.job import StreamJob


def replay(
    job: StreamJob, *tables: DataFrame, arrival: str, num_batches: int = 3
) -> DataFrame:
    """Replay entire tables through a job's input directories and return its result.

    Rows are split into roughly equal batches by the ``arrival`` timestamp column. Like a scheduled
    job, the stream resumes from its checkpoint for each batch and stops when it has caught up.
    """
    spark = job.lake.spark
    arrival_sec = zeroifnull(epoch_seconds(col(arrival)))
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        tables[0]
        .select(arrival_sec.alias("second"))
        .approxQuantile("second", probabilities, 0.01)
    )
    batch_index_col = sum(
        ((arrival_sec > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    for batch_index in range(num_batches):
        streams = []
        for table_index, table in enumerate(tables):
            input_dir = f"{job.folder}/inbox-{table_index}"
            table.where(batch_index_col == batch_index).write.mode("append").parquet(
                input_dir
            )
            streams.append(spark.readStream.schema(table.schema).parquet(input_dir))
        job.start(*streams).awaitTermination()
    return job.result()
