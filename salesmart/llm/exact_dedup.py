"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage, entirely in Spark SQL.

The key is a hash of the normalized text. The directory maps a key's leading bits to a bucket, so each bucket covers a
key range. Buckets dominated by a single text cannot be reduced by splitting and get overflow pages instead. Each page
is processed by one task, which resolves hash collisions by chaining and compares texts by their bytes, never by hash.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.relational import (
    WHITESPACE_PATTERN,
    compute_weight_per_partition,
    select_id_and_text,
    salted_hash,
    get_shuffle_partitions,
)
from salesmart.sources.files import Location
from salesmart.sources.scratch import materialize, create_work_folder

_KEY_BITS = 63
# The directory is broadcast, so limit it to about a million slots. At this depth, overfull buckets get more pages.
_MAX_DEPTH = 20
_ROW_BYTES = 64
# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<! ))"


@dataclass(frozen=True)
class HashIndex:
    """An extendible hash index stored as three Parquet tables in a folder.

    `directory` maps each slot to its bucket, local depth and page count. `entries` holds each document's page, key
    and `link` (position in the key's collision chain). `overflow` merges entries for the same text across pages.
    """

    folder: Location

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: Location,
        bucket_bytes: int = 128 * 2**20,
        key_bits: int = _KEY_BITS,
    ) -> HashIndex:
        """Index `doc_id` and `text` in a new folder. Texts are scanned twice and shuffled once.

        Buckets hold at most about `bucket_bytes`, or less if tasks would otherwise be idle. Lowering `key_bits`
        lengthens the collision chains. Neither setting affects the result.
        """
        index = cls(folder)
        keyed = _normalize_and_hash(documents, key_bits)
        with create_work_folder(folder.spark, "directory") as scratch:
            global_depth, directory = _grow_directory(keyed, bucket_bytes, scratch)
            index._store("directory", directory)
        index._store(
            "entries",
            _build_page_entries(keyed, index.table("directory"), global_depth),
        )
        index._store("overflow", _merge_overflow_pages(index.table("entries")))
        return index

    def table(self, name: str) -> DataFrame:
        """Read one of the three index tables."""
        return self.folder.spark.read.parquet((self.folder / name).uri)

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and the normalized text's `text_sha256` for each indexed row."""
        entries = self.table("entries")
        overflow_entries = entries.filter("overflows").drop("keep_id", "group_size")
        merged = overflow_entries.join(self.table("overflow"), ["key", "page", "link"])
        is_kept = F.col("leads") & (F.col("page") == F.col("keep_page"))
        rows = (
            entries.filter(~F.col("overflows"))
            .withColumn("keep_page", F.col("page"))
            .unionByName(merged)
        )
        return rows.select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
        )

    def _store(self, name: str, df: DataFrame) -> None:
        df.write.parquet((self.folder / name).uri)


def find_exact_duplicates(documents: DataFrame, **index_options: int) -> DataFrame:
    """Flag which rows to keep after exact deduplication, using an index in scratch space; see `HashIndex.decisions`.

    Texts are compared byte for byte after collapsing each run of ASCII whitespace to one space. Null is treated as
    empty, and there is no length limit. Exactly one row with the smallest id is kept per duplicate group, even if rows
    are identical. Null ids sort last, so `keep_id` is null only if every id in the group is. Other columns are
    ignored, and empty input returns an empty result.
    """
    folder = create_work_folder(documents.sparkSession, "hash-index")
    return HashIndex.build(documents, folder, **index_options).decisions()


def _normalize_and_hash(documents: DataFrame, key_bits: int) -> DataFrame:
    normalized = F.regexp_replace(
        F.coalesce("text", F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )
    key = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64("text"), 64 - key_bits), _KEY_BITS - key_bits
    )
    return (
        select_id_and_text(documents)
        .withColumn("text", normalized.cast("binary"))
        .withColumn("key", key)
    )


def _key_prefix(n_bits: int) -> Column:
    return F.shiftright("key", _KEY_BITS - n_bits)


def _grow_directory(
    keyed: DataFrame, bucket_bytes: int, scratch: Location
) -> tuple[int, DataFrame]:
    """Split overfull buckets until none remain, doubling the directory when one is already at the global depth."""
    size_bytes = F.sum(F.length("text") + _ROW_BYTES).alias("load")
    prefix_sizes = materialize(
        keyed.groupBy(_key_prefix(_MAX_DEPTH).alias("cell")).agg(size_bytes), scratch
    )
    partition_bytes = compute_weight_per_partition(prefix_sizes, "load")
    capacity = min(bucket_bytes, partition_bytes // 4 + 1)
    # At any smaller depth even the average bucket would be overfull.
    global_depth = min(
        (
            partition_bytes * get_shuffle_partitions(prefix_sizes) // capacity
        ).bit_length(),
        _MAX_DEPTH,
    )
    directory = keyed.sparkSession.range(2**global_depth).select(
        F.col("id").alias("slot"), F.lit(global_depth).alias("depth")
    )

    while True:
        directory = materialize(
            _add_bucket_stats(directory, global_depth, prefix_sizes, capacity), scratch
        )
        max_split_depth = directory.filter("overfull").agg(F.max("depth")).first()[0]
        if max_split_depth is None:
            return global_depth, directory.drop("overfull")
        directory = directory.select(
            "slot", (F.col("depth") + F.col("overfull").cast("int")).alias("depth")
        )
        if max_split_depth == global_depth:
            directory = directory.withColumn(
                "slot", F.explode(F.array(2 * F.col("slot"), 2 * F.col("slot") + 1))
            )
            global_depth += 1


def _add_bucket_stats(
    directory: DataFrame, global_depth: int, prefix_sizes: DataFrame, capacity: int
) -> DataFrame:
    """Add each slot's bucket id (the first key in its range), page count and whether the bucket needs splitting."""
    # A cell (maximum-depth key prefix) cannot be split, so cells over half a bucket do not count towards a split.
    splittable_bytes = F.when(F.col("load") <= capacity // 2, F.col("load"))
    slot_sizes = prefix_sizes.groupBy(
        F.shiftright("cell", _MAX_DEPTH - global_depth).alias("slot")
    ).agg(F.sum("load").alias("load"), F.sum(splittable_bytes).alias("divisible"))
    first_key = F.expr(
        f"shiftleft(shiftright(slot, {global_depth} - depth), {_KEY_BITS} - depth)"
    )
    slots = (
        directory.join(slot_sizes, "slot", "left")
        .fillna(0)
        .withColumn("bucket", first_key)
    )
    bucket_window = Window.partitionBy("bucket")
    n_pages = F.greatest(F.ceil(F.sum("load").over(bucket_window) / capacity), F.lit(1))
    needs_split = (F.sum("divisible").over(bucket_window) > capacity) & (
        F.col("depth") < _MAX_DEPTH
    )
    return slots.select(
        "slot", "bucket", "depth", n_pages.alias("pages"), needs_split.alias("overfull")
    )


def _build_page_entries(
    keyed: DataFrame, directory: DataFrame, global_depth: int
) -> DataFrame:
    """Repartition texts by bucket and page, then rank the distinct texts within each key."""
    with_buckets = keyed.withColumn("slot", _key_prefix(global_depth)).join(
        F.broadcast(directory), "slot", "left"
    )
    page = F.pmod(salted_hash("doc_id"), F.col("pages"))
    has_overflow = F.col("pages") > 1
    with_pages = with_buckets.select(
        "bucket",
        page.alias("page"),
        has_overflow.alias("overflows"),
        "key",
        "doc_id",
        "text",
    )

    chain_columns = ["key", "bucket", "page"]
    group_window = Window.partitionBy(*chain_columns, "link").orderBy(
        F.asc_nulls_last("doc_id")
    )
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        with_pages.repartition("bucket", "page")
        .withColumn(
            "link",
            F.dense_rank().over(Window.partitionBy(*chain_columns).orderBy("text")),
        )
        .withColumns(
            {
                "text_sha256": F.sha2("text", 256),
                "text": F.when(F.col("overflows"), F.col("text")),
            }
        )
        .withColumns(
            {
                "leads": F.row_number().over(group_window) == 1,
                "keep_id": F.min("doc_id").over(full_group_window),
                "group_size": F.count("*").over(full_group_window),
            }
        )
        .withColumn("text", F.when(F.col("leads"), F.col("text")))
    )


def _merge_overflow_pages(entries: DataFrame) -> DataFrame:
    """Merge duplicate groups across overflow pages by comparing the representative text stored for each group."""
    representatives = entries.filter(F.isnotnull("text"))
    groups = representatives.groupBy("key", "text").agg(
        F.min("keep_id").alias("keep_id"),
        F.min_by("page", F.struct(F.isnull("keep_id"), "keep_id", "page")).alias(
            "keep_page"
        ),
        F.sum("group_size").alias("group_size"),
    )
    return (
        representatives.select("key", "text", "page", "link")
        .join(groups, ["key", "text"])
        .drop("text")
    )
