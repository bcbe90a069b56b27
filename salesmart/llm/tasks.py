"""Helpers for running Arrow and NumPy code inside Spark tasks on bounded chunks of data."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import salesmart
from salesmart.llm.arrays import changes, lengths_to_offsets
from salesmart.llm.relational import TEXT, get_shuffle_partitions, flatten_struct
from salesmart.sources.scratch import create_unscoped_folder

# Intermediate arrays take up to 50 times as much memory as the input text.
CHUNK_BYTES = 2 * 2**20

Columns = Mapping[str, Any]


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `mapInArrow`, but `transform` yields arrays or lists keyed by column name. Missing columns are null."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(cols, arrow_schema) for cols in transform(batches)
        ),
        schema,
    )


def map_chunks(
    df: DataFrame, transform: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a function to chunks of rows holding about `CHUNK_BYTES` of `text` each. Texts are never split."""
    return map_batches(
        df, lambda batches: map(transform, iter_text_chunks(batches)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    order: Sequence[str] = (),
    turn: Column | None = None,
) -> DataFrame:
    """Apply a function to each group of non-null integer `keys`, sorted by `order`. Groups must be of bounded size.

    Unlike `applyInArrow`, this transfers many small groups per batch to and from Python. Groups are hash partitioned
    by default. If `turn` (an expression derived from the keys) is given, they are assigned round-robin by its value,
    so groups with consecutive values never share a partition.
    """
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, size = [], 0
        for group in _iter_groups(batches, keys):
            results.append(_to_record_batch(transform(group), arrow_schema))
            size += 1 + len(results[-1])
            if size >= 10_000:
                yield pa.concat_batches(results)
                results, size = [], 0
        if results:
            yield pa.concat_batches(results)

    n_partitions = get_shuffle_partitions(df)
    partitioned = (
        df.repartition(*keys)
        if turn is None
        else df.repartitionById(n_partitions, F.pmod(turn, n_partitions).cast("int"))
    )
    return partitioned.sortWithinPartitions(*keys, *order).mapInArrow(
        process_partition, schema
    )


def annotate(
    documents: DataFrame,
    transform: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that `transform` derives from `text`, overwriting any with the same names. Does not shuffle."""
    _ship_package(documents.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def annotate_udf(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(transform(texts[span]), arrow_schema)
            for span in _iter_slices(texts, chunk_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so that Spark does not inline it into a later filter and evaluate it twice.
    return flatten_struct(
        documents, annotate_udf.asNondeterministic()(F.expr(TEXT)), spark_schema.names
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `CHUNK_BYTES` of `text`. Individual texts are never split."""
    return (
        batch[span]
        for batch in batches
        for span in _iter_slices(batch["text"], CHUNK_BYTES)
    )


def _iter_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    for span in _runs(starts // chunk_bytes):
        yield span
        # Arrow's allocator would otherwise retain the chunk's freed memory, which is a third of a worker's memory.
        pa.default_memory_pool().release_unused()


def _runs(*columns: np.ndarray) -> list[slice]:
    bounds = [*np.flatnonzero(changes(*columns)).tolist(), len(columns[0])]
    return list(map(slice, bounds, bounds[1:]))


def _iter_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    parts, current_key = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for run in _runs(*columns):
            key = [column[run.start] for column in columns]
            if parts and key != current_key:
                yield pa.concat_batches(parts)
                parts = []
            parts.append(batch[run])
            current_key = key
    if parts:
        yield pa.concat_batches(parts)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    nulls = pa.nulls(len(next(iter(columns.values()))))
    return pa.record_batch(
        [
            _to_arrow_array(columns.get(field.name, nulls), field.type)
            for field in schema
        ],
        schema,
    )


def _to_arrow_array(values: Any, dtype: pa.DataType) -> pa.Array:
    if not isinstance(values, pa.Array):
        return pa.array(values, dtype)
    return values if values.type == dtype else values.cast(dtype)


@cache
def _ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    package = Path(salesmart.__file__).parent
    name = f"{package.name}-code.zip"
    # If the package is not a directory, it was loaded from an archive that Spark already distributes.
    if not package.is_dir() or any(
        path.endswith(name) for path in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    # Use an unscoped folder because a replacement executor may fetch the archive at any later time.
    archive_path = create_unscoped_folder(spark, "code") / name
    archive_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.uri)
