"""Read and write a corpus as a single stream of bit-packed token ids, in shard files ordered by a manifest."""

from collections.abc import Callable, Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import binaries
from salesmart.llm.encoding import TextEncoder
from salesmart.llm.relational import select_id_and_text, get_shuffle_partitions
from salesmart.llm.tasks import Columns, map_batches, iter_text_chunks
from salesmart.llm.token_shards import MANIFEST, ShardReader, ShardWriter
from salesmart.operators.sequences import with_running_columns_by_value, running_sum
from salesmart.sources.files import Location
from salesmart.sources.scratch import materialized
from salesmart.sources.tables import TableExistsError

_SHARDS_PER_TASK = 2**12


def write_token_files(
    documents: DataFrame,
    folder: Location,
    encoder: TextEncoder,
    block_ids: int = 8192,
    shard_ids: int = 2**29,
) -> None:
    """Tokenize each `text` in full and write the token ids in ascending `doc_id` order, at the minimum bit width.

    The texts are sorted with a single range shuffle. Each task streams its partition into shards, rolling over to a
    new one after reaching `shard_ids` tokens. File names are unique per task attempt, and Spark commits the Parquet
    manifest (shard, file, n_documents, n_tokens, start) last, so orphan files from a lost executor are never read.

    A null or empty text is stored as just the end token. Rows are not deduplicated. Rows with the same `doc_id` are
    ordered by text, and null ids sort last. Invalid UTF-8 is replaced with U+FFFD. Other columns are ignored.
    Empty input produces an empty manifest. Raises `TableExistsError` if the folder already has a manifest.
    """
    if (folder / MANIFEST).data_names():
        raise TableExistsError(f"{folder.uri} already holds token files")
    folder.make_folder()
    root = folder.qualified_uri()
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = iter_text_chunks(batches)
        for shard_index, first_chunk in enumerate(chunks):
            if shard_index == _SHARDS_PER_TASK:
                raise ValueError(
                    "too many shards for one task; raise shard_ids or the number of shuffle partitions"
                )
            shard = TaskContext.get().partitionId() * _SHARDS_PER_TASK + shard_index
            name = f"shard-{shard:012d}-{uuid4().hex[:12]}.ids"
            writer = ShardWriter(
                f"{root}/{name}", broadcast_encoder.value.bits, block_ids
            )
            for chunk in chain([first_chunk], chunks):
                writer.append(
                    chunk["doc_id"], *broadcast_encoder.value.encode(chunk["text"])
                )
                if writer.n_tokens >= shard_ids:
                    break
            writer.close()
            yield {
                "shard": [shard],
                "file": [name],
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_tokens],
            }

    by_id = F.asc_nulls_last("doc_id")
    # Also partition by text prefix to avoid skew from a hot or null id.
    partitioned = select_id_and_text(documents).repartitionByRange(
        by_id, F.substring("text", 1, 32)
    )
    ordered = partitioned.sortWithinPartitions(by_id, "text")
    sanitized = ordered.withColumn("text", F.make_valid_utf8("text"))
    shard_metadata = map_batches(
        sanitized,
        write_partition,
        "shard long, file string, n_documents long, n_tokens long",
    )
    with materialized(shard_metadata) as shards:
        end_offsets = with_running_columns_by_value(
            shards, [], "shard", end=running_sum(F.col("n_tokens"))
        )
        manifest = end_offsets.select(
            *shards.columns, (F.col("end") - F.col("n_tokens")).alias("start")
        )
        manifest.write.mode("append").parquet((folder / MANIFEST).uri)


def read_token_files(folder: Location) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the corpus, `n_tokens`, and array of token `ids`."""
    return _read_token_shards(
        folder,
        "array<int>",
        lambda ids, offsets: pa.ListArray.from_arrays(offsets, ids),
    )


def read_token_bytes(folder: Location) -> DataFrame:
    """Read the same rows as `read_token_files`, with `ids` as binary (little-endian unsigned 32-bit integers)."""
    return _read_token_shards(folder, "binary", binaries)


def _read_token_shards(
    folder: Location, id_type: str, split: Callable[[np.ndarray, np.ndarray], pa.Array]
) -> DataFrame:
    root = folder.qualified_uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with ShardReader(f"{root}/{entry['file']}") as reader:
                for doc_ids, offsets, ids in reader.scan():
                    yield {
                        "doc_id": doc_ids,
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": split(ids, offsets - offsets[0]),
                    }

    manifest = folder.spark.read.parquet((folder / MANIFEST).uri)
    repartitioned = manifest.repartition(get_shuffle_partitions(manifest))
    return map_batches(
        repartitioned,
        read_shards,
        f"doc_id long, start long, n_tokens long, ids {id_type}",
    )
