"""Helpers for building small test inputs and comparing results."""

import math
from collections import Counter
from itertools import takewhile
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from salesmart.plans.dataset import TABLE_SCHEMAS
from salesmart.plans.silver import clean_transactions

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}
# Unrounded ratios and fitted values may differ in their last digits between engines. All other numbers must match exactly.
_APPROX_COLUMNS = {"score", "elasticity", "lift"}


class SimulatedCrash(Exception):
    """Raised to simulate a crash at a specific point in a job."""


def stop(*arguments):
    raise SimulatedCrash


def sale(transaction_id="T1", **changes):
    """Return a valid raw transaction with the given column overrides."""
    return {
        "transaction_id": transaction_id,
        "transaction_ts": "2024-03-05 10:00:00",
        "customer_id": "C1",
        "store_id": "S1",
        "product_id": "P1",
        "quantity": 1,
        "unit_price": 10.0,
        "discount_pct": 0.0,
        "total_amount": None,
        "payment_method": "cash",
        "sales_channel": "shop",
        **changes,
    }


def create_arrow_table(schema, rows):
    """Create an Arrow table from dicts or tuples, filling missing columns with nulls."""
    fields = dict(
        field.split() for field in TABLE_SCHEMAS.get(schema, schema).split(", ")
    )
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}),
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from rows, where `schema` is a DDL string or the name of a raw table."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def create_clean_transactions(spark, sales):
    return clean_transactions(create_df(spark, "raw_transactions", sales))


def write_dataset(data_dir, **tables):
    """Write all raw tables to a directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, query):
    """Run a DuckDB query against the raw tables in `data_dir` and return the cursor."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.execute(query)


def values(df, *columns):
    """Collect rows as sorted tuples, or as scalars for a single column. Nulls sort first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def assert_same_table(actual_df, expected_df):
    assert actual_df.dtypes == expected_df.dtypes
    _assert_same_rows(actual_df.columns, actual_df.collect(), expected_df.collect())


def assert_matches_sql(df, data_dir, query, ordered=False):
    cursor = run_sql(data_dir, query)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in cursor.description
    ]
    assert df.dtypes == expected_dtypes
    _assert_same_rows(df.columns, df.collect(), cursor.fetchall(), ordered)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_row_counts(spark, action):
    """Run an action and return the number of rows `read` from storage, `written` to storage and `shuffled`."""
    stages = collect_stage_metrics(spark, action)
    rows_read = sum(stage.inputRecords() for stage in stages)
    rows_written = sum(stage.outputRecords() for stage in stages)
    return SimpleNamespace(
        read=rows_read,
        written=rows_written,
        shuffled=sum(stage.shuffleWriteRecords() for stage in stages),
    )


def measure_shuffle_bytes(spark, df):
    """Return the total shuffle bytes written while computing the DataFrame."""
    return sum(
        stage.shuffleWriteBytes()
        for stage in collect_stage_metrics(
            spark, df.write.format("noop").mode("append").save
        )
    )


def collect_stage_metrics(spark, action):
    """Run an action and return Spark's metrics for each of its stages."""
    jvm_context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway

    def iter_stages():
        jvm_context.listenerBus().waitUntilEmpty()
        stage_list = jvm_context.statusStore().stageList(
            None, False, False, gateway.new_array(gateway.jvm.double, 0), None
        )
        return (stage_list.apply(index) for index in range(stage_list.size()))

    spark.range(1).collect()
    baseline_stage_id = next(iter_stages()).stageId()
    action()
    return list(
        takewhile(lambda stage: stage.stageId() > baseline_stage_id, iter_stages())
    )


def _assert_same_rows(columns, actual, expected, ordered=False):
    actual, expected = (
        [tuple(map(_normalize_value, columns, row)) for row in rows]
        for rows in (actual, expected)
    )
    unexpected = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows {sorted(unexpected, key=str)[:3]}, "
        f"{len(missing)} missing rows {sorted(missing, key=str)[:3]}"
    )
    assert actual == expected or not ordered


def _normalize_value(column, value):
    if not isinstance(value, float):
        return value
    if math.isnan(value):
        return "NaN"
    return round(value, 8) if column in _APPROX_COLUMNS else value
