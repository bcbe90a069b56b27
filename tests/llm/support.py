"""Helpers for building small test corpora. All texts here and in this directory's tests are synthetic."""

from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import values

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """row_key key node line position site bucket page slot link score spans mentions licenses rate copy copies
start ids n_tokens first count word tokens kept n_removed_lines _salt with.dot""".split()


def generate_text(seed, n_words):
    """Generate a text of random words with no repeated 5-grams."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("bdfgklmnprstvaeiou", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with `n_edits` randomly chosen words replaced."""
    words, rng = text.split(" "), Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


VERY_LONG_TEXT = generate_text("very long", 400_000)
# Nulls in every column, empty and blank texts, a duplicate row, an id with two texts, and a very long text.
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\n", "en", None, 3),
    (4, "the same short text", None, "a", 19),
    (4, "the same short text", None, "a", 19),
    (None, "the  same short\ttext", "en", "b", None),
    (None, "no id and no copy at all", "en", "b", 24),
    (5, "one of two texts under one id", "en", "c", 29),
    (5, "Ünïcödé 文字 🙂 \x00 under one id", "de", "c", 27),
    (6, VERY_LONG_TEXT, "en", "d", len(VERY_LONG_TEXT)),
]


def make_arrow_table(schema, rows):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_documents_df(spark, rows):
    """Create a multi-partition DataFrame from tuples in `DOCUMENTS_SCHEMA` order. Trailing fields may be omitted."""
    return spark.createDataFrame(make_arrow_table(DOCUMENTS_SCHEMA, rows)).coalesce(3)


def texts(spark, contents):
    return make_documents_df(spark, list(enumerate(contents)))


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_edge_case_documents_df(spark):
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


def assert_preserves_extra_columns(result_df, *overwritten_columns):
    extra_columns = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name not in overwritten_columns
    ]
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert set(values(result_df, *extra_columns)) == {("extra",) * len(extra_columns)}


def write_corpus(data_dir, rows, labels=()):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), data_dir / "documents.parquet"
    )
    pq.write_table(make_arrow_table(LABELS_SCHEMA, labels), data_dir / "labels.parquet")
    return str(data_dir)


def read_pandas_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def assert_equals_sql(result_df, data_dir, sql):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
    )
    expected = connection.execute(sql)
    assert result_df.columns == [column[0] for column in expected.description]
    assert values(result_df) == sorted(expected.fetchall(), key=lambda row: row[0])


def brute_force_components(n_rows, are_linked):
    """Return each row's index, its link count and the smallest index in its connected component."""
    neighbors = [
        [other for other in range(n_rows) if other != row and are_linked(row, other)]
        for row in range(n_rows)
    ]
    component_ids = {}
    for start in range(n_rows):
        stack = [start]
        while stack:
            if (row := stack.pop()) not in component_ids:
                component_ids[row] = start
                stack.extend(neighbors[row])
    return [(row, len(neighbors[row]), component_ids[row]) for row in range(n_rows)]
