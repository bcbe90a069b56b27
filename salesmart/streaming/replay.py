"""Replay stored data through a streaming job in batches of files (deliveries), for backfills and recovery testing."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from salesmart.sources.csv_files import stream_csv, unpack_archive
from salesmart.sources.files import Location
from salesmart.sources.schemas import Source
from salesmart.sources.scratch import create_work_folder

NUM_DELIVERIES = 3

StreamingJob = Callable[[DataFrame], DataStreamWriter]


def replay_table(
    df: DataFrame, job: StreamingJob, num_deliveries: int = NUM_DELIVERIES
) -> None:
    """Stream all rows of a persisted table through a job in storage order, restarting the job for each delivery."""
    spark = df.sparkSession
    num_files = num_deliveries * spark.sparkContext.defaultParallelism
    with create_work_folder(spark, "replay") as folder:
        df.write.option("maxRecordsPerFile", ceil(df.count() / num_files)).parquet(
            (folder / "waiting").uri
        )
        _replay_deliveries(
            folder,
            lambda input_folder: job(
                spark.readStream.schema(df.schema).parquet(input_folder.uri)
            ),
            num_deliveries,
        )


def replay_archive(
    lines_df: DataFrame,
    source: Source,
    job: StreamingJob,
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Stream a source's archived CSV files through a job in filename order, restarting the job for each delivery."""
    with create_work_folder(lines_df.sparkSession, "replay") as folder:
        unpack_archive(lines_df, source, folder / "waiting")
        _replay_deliveries(
            folder,
            lambda input_folder: job(stream_csv(input_folder, source, unpacked=True)),
            num_deliveries,
        )


def _replay_deliveries(
    folder: Location,
    build_writer: Callable[[Location], DataStreamWriter],
    num_deliveries: int,
) -> None:
    pending_folder = folder / "waiting"
    input_folder = folder / "inbox"
    input_folder.make_folder()
    file_names = pending_folder.data_names()
    files_per_delivery = max(1, ceil(len(file_names) / num_deliveries))
    for offset in range(0, len(file_names), files_per_delivery):
        for name in file_names[offset : offset + files_per_delivery]:
            (pending_folder / name).move_to(input_folder / name)
        build_writer(input_folder).trigger(availableNow=True).start().awaitTermination()
