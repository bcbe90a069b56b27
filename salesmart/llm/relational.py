"""Row keys, sampling and skew-resistant joins shared by the corpus operators, implemented in plain Spark SQL."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.dedup import deduplicate

DOC_ID_SQL = "CAST(doc_id AS BIGINT)"
TEXT = "CAST(text AS STRING)"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# A hash table of this many fixed-width keys takes less than 100 MB.
_MOST_BROADCAST_KEYS = 500_000


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, cast to their standard types, to avoid collisions with intermediate columns."""
    return documents.selectExpr(f"{DOC_ID_SQL} AS doc_id", f"{TEXT} AS text")


def row_key() -> Column:
    """Return a key that distinguishes documents even if ids are null or duplicated. It sorts by id, nulls last."""
    doc_id = F.expr(DOC_ID_SQL)
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(F.expr(TEXT)).alias("text_hash"),
    )


def join_on_row_key(documents: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join a lookup table that has one row per `row_key`, overwriting columns with the same names."""
    names = [name for name in lookup.columns if name != "row_key"]
    key_col = temp_column_name()
    struct_col = temp_column_name()
    packed = lookup.select(
        F.col("row_key").alias(key_col), F.struct(*names).alias(struct_col)
    )
    return flatten_struct(
        documents.join(packed, row_key() == F.col(key_col), "left"),
        F.col(struct_col),
        names,
    ).drop(key_col, struct_col)


def flatten_struct(rows: DataFrame, struct: Column, names: Sequence[str]) -> DataFrame:
    """Add the given struct fields as top-level columns, overwriting columns with the same names."""
    temp_col = temp_column_name()
    return (
        rows.withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in names})
        .drop(temp_col)
    )


def lot(salt: str, *columns: Column | str) -> Column:
    """Hash the columns to a deterministic uniform value in [0, 1). Different salts give independent values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), *columns), 11) / 2.0**53


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Deterministically sample up to `max_rows` labels and join each to one document, without shuffling the corpus."""
    sample_key = lot("sample", *labels.columns)
    # Filter first to keep the input to the limit small, regardless of the number of tasks.
    sampled = (
        labels.filter(sample_key < 2 * max_rows / max(labels.count(), 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )
    labelled = documents.join(F.broadcast(sampled), "doc_id")
    return deduplicate(labelled, ["doc_id"], labelled.columns)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width keys if its row count is small enough."""
    return F.broadcast(keys) if keys.count() <= _MOST_BROADCAST_KEYS else keys


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_weight_per_partition(table: DataFrame, weight_col: str) -> int:
    """Return the total weight per shuffle partition, assuming an even distribution. The result is at least 1."""
    return (table.agg(F.sum(weight_col)).first()[0] or 0) // get_shuffle_partitions(
        table
    ) + 1


def salted_hash(column: str) -> Column:
    """Hash a column with the partition id to spread skewed values. The result is stable across task retries."""
    return F.xxhash64(column, F.spark_partition_id())


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    count_col: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to a materialized table with one row per `key` and that key's row count in `count_col`.

    Hot keys, those exceeding a quarter of an average partition, are salted by `salt_by` and their table rows are
    replicated. There are at most four hot keys per partition, which bounds the broadcast. Null keys are spread over
    all partitions. The table must contain every hot key, so filter out unwanted ones after the join.
    """
    n_salts = F.greatest(
        F.ceil(
            F.col(count_col)
            / max(compute_weight_per_partition(table, count_col) / 4, 16)
        ),
        F.lit(1),
    )
    hot_keys = table.select(key, n_salts.alias("_pieces")).filter(F.col("_pieces") > 1)
    row_hash = salted_hash(salt_by)
    salt = F.when(F.isnull(key), row_hash).otherwise(
        F.pmod(row_hash, F.coalesce("_pieces", F.lit(1)))
    )
    salted = (
        rows.join(F.broadcast(hot_keys), key, "left")
        .withColumn("_salt", salt)
        .drop("_pieces")
    )
    replicated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with existing columns."""
    return f"_{uuid4().hex}"
