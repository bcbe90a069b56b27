"""Tests that task sizes stay bounded when writing or merging large batches into a month-partitioned sales table."""

import pytest
from pyspark.sql import functions as F
from salesmart.jobs.lake import by_month
from tests.support import assert_same_table, values

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_month_in_single_input_partition_is_split_across_write_tasks(
    spark, configure, folder
):
    size_settings = [
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    ]
    configure({f"spark.sql.adaptive.{setting}": "16k" for setting in size_settings})
    sales_df = spark.range(20_000, numPartitions=1).selectExpr(
        "id", "timestamp_seconds(id * 100) AS transaction_ts", "'1970-01' AS year_month"
    )
    table = by_month(folder / "sales")
    table.write(sales_df)
    assert (
        max(values(table.read().groupBy(F.input_file_name()).count(), "count")) < 5_000
    )
    assert_same_table(table.read(), sales_df)
