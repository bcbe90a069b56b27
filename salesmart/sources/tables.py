"""Path-based table storage.

Overwrites are always fully staged first. Only then is the target cleared with a Spark overwrite and the staged files
renamed into place. A failed job therefore preserves the existing data, and no row is written twice. If a job is
killed between those steps, `recover` or the next write completes the commit.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.concurrency import run_concurrently
from salesmart.operators.edits import apply_edits, get_changed_rows
from salesmart.operators.sieve import candidates, without
from salesmart.operators.sizing import is_large
from salesmart.sources.files import Location, WorkFolder
from salesmart.sources.scratch import materialized

SAVE_MODES = ("overwrite", "append", "ignore", "error")
ROWS_PER_BUCKET = 500_000

# Self-describing file formats with no transaction log. Others, such as Delta Lake, handle write safety themselves.
_PLAIN_FORMATS = ("parquet", "orc")
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_SCHEMA_FILE = "_schema.json"
_EVOLVED_SCHEMA_PREFIX = "_columns-"
_PARQUET_SUMMARY_FILE = "_common_metadata"
_BUCKETS_PREFIX = "_buckets-"
_STAGING_PREFIX = "_staged"
_READY_MARKER = "_ready.json"
_CLEARED_MARKER = "_cleared"
_DONE_MARKER = "_done"
# Enough shuffle partitions to separate most table partitions. AQE then coalesces small ones and splits large ones.
_MIN_WRITE_GROUPS = 64
# Spark cannot split a single shuffle block. This many salt values keep blocks small, even for a full scan task.
_WRITE_SLICES = 16
# A partition with this many files is compacted instead of appended to.
_MOST_FILES = 16


class TableExistsError(Exception):
    """Raised when a non-overwriting write finds existing data at the target. The data is left unchanged."""


class SchemaConflictError(Exception):
    """Raised when an appended column's type differs from its type in the existing schema."""


class Table:
    """An unpartitioned table in any format the session can read and write. Concurrent writers are not supported."""

    def __init__(self, location: Location, file_format: str = "parquet"):
        self.location = location
        self.file_format = file_format

    def exists(self) -> bool:
        """Return whether the table has any data files."""
        return bool(self.location.data_names())

    def read(self, merge_schema: bool = False) -> DataFrame:
        """Read the table, including columns added by appends. Set `merge_schema` if external writers also append."""
        reader = self.location.spark.read.format(self.file_format).option(
            "mergeSchema", merge_schema
        )
        if schema_files := self.location.names(f"{_EVOLVED_SCHEMA_PREFIX}*.json"):
            reader = reader.schema(_read_schema(self.location / schema_files[-1]))
        return reader.load(self.location.uri)

    def write(self, df: DataFrame, mode: str = "overwrite") -> None:
        """Write a DataFrame using one of `SAVE_MODES`.

        An overwrite also replaces the schema, and `df` may be derived from this table. An append may add columns
        but cannot change their types.
        """
        if mode not in SAVE_MODES:
            raise ValueError(f"mode must be one of {SAVE_MODES}, not {mode!r}")
        self.recover()
        needs_safe_write = self.file_format in _PLAIN_FORMATS and self.exists()
        if needs_safe_write and mode == "overwrite":
            self._replace(df)
            return
        if needs_safe_write and mode == "append":
            self._widen(df.schema)
        try:
            self._save(df, self.location, mode)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_ALREADY_EXISTS", "DELTA_PATH_EXISTS"):
                raise TableExistsError(f"{self.location.uri} already exists") from error
            raise

    def merge(self, df: DataFrame, replaced: DataFrame) -> None:
        """Merge rows as in `PartitionedTable.merge`, but rewrite the whole table, which must already exist."""
        self.recover()
        existing_df = self.read()
        self.write(
            df.select(*existing_df.columns).unionByName(
                existing_df.join(replaced, replaced.columns, "left_anti")
            )
        )

    def update(self, edits: Mapping[str, DataFrame]) -> None:
        """Update rows as in `PartitionedTable.update`, but rewrite the whole table if any row changes."""
        self.recover()
        if not get_changed_rows(self.read(), edits).isEmpty():
            self.write(apply_edits(self.read(), edits))

    def recover(self) -> None:
        """Complete any overwrite that was interrupted during its commit."""
        for staging in filter(
            _is_pending, _list_sibling_staging_folders(self.location)
        ):
            self._publish(staging)

    def abandoned(self) -> list[Location]:
        """List orphaned folders from writes killed during staging. Their rows are not visible to readers."""
        return [
            staging
            for staging in _list_sibling_staging_folders(self.location)
            if not (staging / _READY_MARKER).exists()
        ]

    def _replace(self, df: DataFrame) -> None:
        staging = _write_staging_folder(
            self.location.parent(),
            _sibling_staging_label(self.location),
            lambda folder: self._save(df, folder, "append"),
        )
        (staging / _READY_MARKER).publish_text(df.schema.json())
        self._publish(staging)
        staging.discard()

    def _publish(self, staging: Location) -> None:
        """Commit staged files to the table. Every step is idempotent."""
        if not (staging / _CLEARED_MARKER).exists():
            self._save(
                _create_empty_df(
                    self.location.spark, _read_schema(staging / _READY_MARKER)
                ),
                self.location,
                "overwrite",
            )
            (staging / _CLEARED_MARKER).write_text("")
        _move_files(staging, self.location)
        (staging / _DONE_MARKER).write_text("")

    def _widen(self, incoming_schema: StructType) -> None:
        existing_schema = self.read().schema
        existing_types = {
            field.name.lower(): field.dataType.simpleString()
            for field in existing_schema
        }
        for field in incoming_schema:
            if (existing_type := existing_types.get(field.name.lower())) not in (
                None,
                field.dataType.simpleString(),
            ):
                raise SchemaConflictError(
                    f"{self.location.uri} stores {field.name} as {existing_type}"
                )
        if new_fields := [
            field
            for field in incoming_schema
            if field.name.lower() not in existing_types
        ]:
            evolved_schema = StructType([*existing_schema, *new_fields]).toNullable()
            if self.file_format == "parquet":
                self._summarize(evolved_schema)
            (
                self.location / f"{_EVOLVED_SCHEMA_PREFIX}{len(evolved_schema):05}.json"
            ).publish_text(evolved_schema.json())

    def _summarize(self, schema: StructType) -> None:
        """Write the summary file that a plain `spark.read.parquet` prefers over data files for schema inference."""
        with WorkFolder(self.location, "_summary") as folder:
            self._save(_create_empty_df(self.location.spark, schema), folder, "append")
            (self.location / _PARQUET_SUMMARY_FILE).write_bytes(
                (folder / folder.data_names()[0]).read_bytes()
            )

    def _save(self, df: DataFrame, target: Location, mode: str) -> None:
        # Plain file formats ignore these two options; Delta Lake needs them to accept a schema change.
        schema_options = {
            "overwriteSchema": mode == "overwrite",
            "mergeSchema": mode == "append",
        }
        # Default to zstd for Parquet unless the session sets a codec: files are about 25% smaller than with Snappy.
        codec = (
            df.sparkSession.conf.get(_CODEC_SETTING, "zstd")
            if self.file_format == "parquet"
            else None
        )
        writer = df.write.option("compression", codec) if codec else df.write
        writer.save(target.uri, format=self.file_format, mode=mode, **schema_options)


class PartitionedTable:
    """A Parquet table with one folder per partition. Changes rewrite only the affected partitions.

    The partition column is either a data column or is computed from `derived_from` and hidden from readers.
    Its values must be low-cardinality, non-null and valid as folder names, such as months, days or bucket numbers.
    For large partitions, `sliced_by` is a finer-grained salting expression that spreads large writes across tasks.

    If a merge fails before all new partitions are staged, the table is unchanged. After that, `recover` or the next
    merge completes the commit. Merging into a missing table creates it. Concurrent writers are not supported.
    """

    def __init__(
        self,
        location: Location,
        column: str,
        derived_from: Column | None = None,
        sliced_by: Column | None = None,
    ):
        self.location = location
        self.column = column
        self._derived_from = F.col(column) if derived_from is None else derived_from
        self._sliced_by = sliced_by

    def exists(self) -> bool:
        """Return whether the initial write has completed."""
        return (self.location / _SCHEMA_FILE).exists()

    def partition(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return self._derived_from.cast("string")

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of `df`."""
        return sorted(
            row[0] for row in df.select(self.partition()).distinct().collect()
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Files in other partitions are not listed."""
        return self._scan(partitions).select(*self._schema().names)

    def write(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema."""
        self._write(df, self.partition(), {})

    def merge(
        self,
        df: DataFrame,
        replaced: DataFrame,
        partitions: Sequence[str] | None = None,
    ) -> list[str]:
        """Delete existing rows that match `replaced` on all of its columns, then insert `df`.

        Returns the rewritten partitions. If all partitions with inserts or deletes are known, pass them as `partitions`
        to skip the lookup. Both inputs are read several times, so materialize them first.
        """
        if not self.exists():
            self._refuse_other_data()
            self.write(df)
            return self._stored_partitions()

        self.recover()
        partitions = sorted(
            self._touched(df, replaced) if partitions is None else partitions
        )
        if partitions:
            retained_df = without(self.read(partitions), replaced)
            self.replace(
                partitions, df.select(*self._schema().names).unionByName(retained_df)
            )
        return partitions

    def amend(
        self, df: DataFrame, replaced: DataFrame, partitions: Sequence[str]
    ) -> None:
        """Merge an insert-heavy batch, appending to partitions that have no deletes and need no compaction."""
        if not self.exists() or not partitions:
            self.merge(df, replaced, partitions)
            return

        self.recover()
        existing_df = self.read(partitions)
        keys = replaced.columns
        file_counts = Counter(uri.split("/")[-2] for uri in existing_df.inputFiles())
        partitions_to_compact = [
            value
            for value in partitions
            if file_counts[f"{self.column}={value}"] >= _MOST_FILES
        ]
        matched_df = candidates(existing_df, replaced).join(replaced, keys, "left_semi")
        with materialized(
            matched_df.select(self.partition().alias("_partition"), *keys)
        ) as deletes_df:
            partitions_to_rewrite = sorted(
                {
                    *partitions_to_compact,
                    *(
                        row[0]
                        for row in deletes_df.select("_partition").distinct().collect()
                    ),
                }
            )
            retained_df = without(
                self.read(partitions_to_rewrite), deletes_df.select(*keys)
            )
            self.replace(
                partitions_to_rewrite,
                df.select(*existing_df.columns).unionByName(retained_df),
            )

    def update(self, edits: Mapping[str, DataFrame]) -> list[str]:
        """Apply materialized `edits` to existing rows and return the changed partitions. See `apply_edits`.

        Changes are detected by comparing only the edited columns, so repeating an update writes nothing.
        """
        self.recover()
        partitions = self.partitions_of(
            get_changed_rows(self.read(self._within_reach(edits)), edits)
        )
        if partitions:
            self.replace(partitions, apply_edits(self.read(partitions), edits))
        return partitions

    def replace(
        self,
        partitions: Sequence[str],
        df: DataFrame,
        metadata_files: dict[str, str] | None = None,
    ) -> None:
        """Truncate the given partitions and insert `df`, writing hidden metadata files in the same commit."""
        if self.exists():
            self.recover()
            self._rewrite(df, self.partition(), partitions, metadata_files or {})
        else:
            self._refuse_other_data()
            self._write(df, self.partition(), metadata_files or {})

    def recover(self) -> None:
        """Complete any write that was interrupted while committing its partitions."""
        for staging in filter(_is_pending, self._stagings()):
            self._publish(staging)

    def abandoned(self) -> list[Location]:
        """List orphaned staging folders. See `Table.abandoned`."""
        orphaned_subfolders = [
            staging
            for staging in self._stagings()
            if not (staging / _READY_MARKER).exists()
        ]
        return [
            *orphaned_subfolders,
            *filter(Location.data_names, _list_sibling_staging_folders(self.location)),
        ]

    def _stagings(self) -> list[Location]:
        return [
            self.location / name for name in self.location.names(f"{_STAGING_PREFIX}*")
        ]

    def _within_reach(self, edits: Mapping[str, DataFrame]) -> list[str] | None:
        """Return the partitions that may contain edited rows, or None if partition pruning is not possible."""
        return None

    def _refuse_other_data(self) -> None:
        """Raise if the folder contains data other than partitions left by an earlier attempt to create the table."""
        if any(
            not name.startswith(f"{self.column}=")
            for name in self.location.data_names()
        ):
            raise TableExistsError(f"{self.location.uri} already holds other data")

    def _touched(self, df: DataFrame, replaced: DataFrame) -> list[str]:
        deletes_df = candidates(self.read(), replaced).join(
            replaced, replaced.columns, "left_semi"
        )
        return self.partitions_of(
            deletes_df.unionByName(df.select(*deletes_df.columns))
        )

    def _write(
        self, df: DataFrame, partition_expr: Column, metadata_files: dict[str, str]
    ) -> None:
        # Write the schema file last to mark the table as complete. It also keeps an empty table readable.
        metadata_files = {**metadata_files, _SCHEMA_FILE: df.schema.json()}
        if self.exists():
            self.recover()
            self._rewrite(df, partition_expr, self._stored_partitions(), metadata_files)
            return
        if self.location.data_names():
            self._convert(df, partition_expr)
        else:
            self._save(df, partition_expr, self.location)
        self._note(metadata_files)

    def _convert(self, df: DataFrame, partition_expr: Column) -> None:
        """Replace a table that has a different layout, leaving it readable if the staging write fails."""
        staging = _write_staging_folder(
            self.location.parent(),
            _sibling_staging_label(self.location),
            lambda folder: self._save(df, partition_expr, folder),
        )
        self._save(df.limit(0), partition_expr, self.location)
        _move_files(staging, self.location)
        staging.discard()

    def _rewrite(
        self,
        df: DataFrame,
        partition_expr: Column,
        partitions: Sequence[str],
        metadata_files: dict[str, str],
    ) -> None:
        staging = _write_staging_folder(
            self.location,
            _STAGING_PREFIX,
            lambda folder: self._save(df, partition_expr, folder / "rows"),
        )
        partitions_to_truncate = sorted(
            set(partitions) & set(self._stored_partitions())
        )
        (staging / _READY_MARKER).publish_text(
            json.dumps({"emptied": partitions_to_truncate, "notes": metadata_files})
        )
        self._publish(staging)
        staging.discard()

    def _publish(self, staging: Location) -> None:
        """Commit staged partitions to the table. Every step is idempotent."""
        manifest = json.loads((staging / _READY_MARKER).read_text())
        staged_folder = staging / "rows"
        if not (staging / _CLEARED_MARKER).exists():
            self._empty(manifest["emptied"])
            (staging / _CLEARED_MARKER).write_text("")
        existing_names = set(self.location.data_names())
        for name in staged_folder.data_names():
            move = _move_files if name in existing_names else Location.move_to
            move(staged_folder / name, self.location / name)
        self._note(manifest["notes"])
        (staging / _DONE_MARKER).write_text("")

    def _note(self, metadata_files: dict[str, str]) -> None:
        for name, text in metadata_files.items():
            file = self.location / name
            (file.write_text if file.exists() else file.publish_text)(text)

    def _save(self, df: DataFrame, partition_expr: Column, target: Location) -> None:
        # Rebalancing produces a few large files per partition and spreads skewed partitions across several tasks.
        num_shuffle_partitions = max(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            _MIN_WRITE_GROUPS,
        )
        with_partition_df = df.withColumn(self.column, partition_expr)
        if self._sliced_by is not None and is_large(df):
            salted_df = with_partition_df.withColumn(
                "_slice", F.pmod(F.xxhash64(self._sliced_by), F.lit(_WRITE_SLICES))
            )
            rebalanced_df = salted_df.hint(
                "rebalance", num_shuffle_partitions, self.column, "_slice"
            ).drop("_slice")
        else:
            rebalanced_df = with_partition_df.hint(
                "rebalance", num_shuffle_partitions, self.column
            )
        writer = rebalanced_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(self.column).parquet(target.uri)

    def _empty(self, partitions: Iterable[str]) -> None:
        spark = self.location.spark
        empty_df = _create_empty_df(spark, self._in_files())
        run_concurrently(
            spark,
            lambda value: empty_df.write.mode("overwrite").parquet(self._folder(value)),
            partitions,
        )

    def _scan(self, partitions: Iterable[str] | None) -> DataFrame:
        reader = self.location.spark.read.schema(
            self._in_files().add(self.column, "string")
        )
        if partitions is None:
            return reader.parquet(self.location.uri)
        partitions_to_read = sorted(set(partitions) & set(self._stored_partitions()))
        return reader.option("basePath", self.location.uri).parquet(
            *map(self._folder, partitions_to_read)
        )

    def _folder(self, partition: str) -> str:
        return (self.location / f"{self.column}={partition}").uri

    def _stored_partitions(self) -> list[str]:
        return [name.partition("=")[2] for name in self.location.data_names()]

    def _in_files(self) -> StructType:
        return StructType(
            [field for field in self._schema() if field.name != self.column]
        )

    def _schema(self) -> StructType:
        return _read_schema(self.location / _SCHEMA_FILE)


class BucketedTable(PartitionedTable):
    """A table hash-partitioned on `keys` into buckets of roughly `rows_per_bucket` rows.

    Changing one key rewrites a single bucket, regardless of table size. Merges rebucket the table when buckets have
    doubled in size. The `replaced` DataFrame of a merge must include the key columns.
    """

    def __init__(
        self,
        location: Location,
        keys: Sequence[str],
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ):
        super().__init__(location, "bucket")
        self.keys = keys
        self.rows_per_bucket = rows_per_bucket

    def buckets(self) -> int:
        """Return the current number of buckets, which never decreases."""
        counts = [
            name.removeprefix(_BUCKETS_PREFIX)
            for name in self.location.names(f"{_BUCKETS_PREFIX}*[0-9]")
        ]
        return max(map(int, counts), default=1)

    def partition(self) -> Column:
        """Return the expression that computes a row's bucket."""
        return self._bucket(self.buckets())

    def find(self, lookup_df: DataFrame) -> DataFrame:
        """Return rows that match `lookup_df` on all of its columns. It must be materialized and include the keys."""
        return self.read(self.partitions_of(lookup_df)).join(
            lookup_df, lookup_df.columns, "left_semi"
        )

    def write(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema."""
        with materialized(df) as materialized_df:
            self._write_sized(materialized_df)

    def merge(
        self,
        df: DataFrame,
        replaced: DataFrame,
        partitions: Sequence[str] | None = None,
    ) -> list[str]:
        """Merge rows as in `PartitionedTable.merge`, then rebucket if the buckets have grown too large."""
        rewritten_buckets = super().merge(df, replaced, partitions)
        # Row counts come from Parquet footers. The first check is cheap and almost always avoids the full count.
        if self.read(rewritten_buckets).count() > 2 * self.rows_per_bucket * len(
            rewritten_buckets
        ):
            if self.read().count() > 1.5 * self.rows_per_bucket * self.buckets():
                self._write_sized(self.read())
        return rewritten_buckets

    def _touched(self, df: DataFrame, replaced: DataFrame) -> list[str]:
        return self.partitions_of(
            df.select(*self.keys).union(replaced.select(*self.keys))
        )

    def _within_reach(self, edits: Mapping[str, DataFrame]) -> list[str] | None:
        return (
            self.partitions_of(*edits.values())
            if len(edits) == 1 and list(edits) == list(self.keys)
            else None
        )

    def _write_sized(self, df: DataFrame) -> None:
        num_buckets = max(-(-df.count() // self.rows_per_bucket), self.buckets())
        self._write(
            df, self._bucket(num_buckets), {f"{_BUCKETS_PREFIX}{num_buckets}": ""}
        )

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(num_buckets)).cast("string")


def _write_staging_folder(
    parent: Location, label: str, write_fn: Callable[[Location], None]
) -> WorkFolder:
    """Create a staging folder and populate it with `write_fn`. It is kept after later failures to allow recovery."""
    staging = WorkFolder(parent, label)
    try:
        write_fn(staging)
    except BaseException:
        staging.discard()
        raise
    return staging


def _sibling_staging_label(table_location: Location) -> str:
    """Return the label that distinguishes a table's staging folders from others in its parent folder."""
    return f"{_STAGING_PREFIX}-{table_location.name()}"


def _list_sibling_staging_folders(table_location: Location) -> list[Location]:
    parent = table_location.parent()
    label = _sibling_staging_label(table_location)
    return [
        parent / name
        for name in parent.names(f"{_STAGING_PREFIX}*")
        if name.rpartition("-")[0] == label
    ]


def _is_pending(staging: Location) -> bool:
    return (staging / _READY_MARKER).exists() and not (staging / _DONE_MARKER).exists()


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def _move_files(source: Location, target: Location) -> None:
    for name in source.data_names():
        (source / name).move_to(target / name)


def _read_schema(file: Location) -> StructType:
    return StructType.fromJson(json.loads(file.read_text()))
