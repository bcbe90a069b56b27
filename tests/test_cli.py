"""End-to-end CLI tests for the data lake. The CSV files, including malformed lines, are synthetic test data."""

import shutil
from datetime import datetime

import pytest

from salesmart.catalog import QUERIES
from salesmart.cli import main
from salesmart.jobs.lake import Lake
from salesmart.plans import gold
from salesmart.sources.files import Location
from salesmart.sources.schemas import CUSTOMERS, PRODUCTS, STORES, TRANSACTIONS
from tests.support import create_df, values

CSV_LINES = {
    PRODUCTS: ['P1,"kettle, 12\\" tall",kitchen,,6,20', "P2,mug,kitchen,,1,$4"],
    CUSTOMERS: ["C1,ada,example,f,40,leeds,wy,2020-01-01"],
    STORES: ["S1,high street,shop,leeds,wy,north,2019-05-01"],
    TRANSACTIONS: [
        "T1,2024-01-05 09:00:00,C1,S1,P1,2,20,0.1,,cash,shop",
        "T1,2024-01-05 09:00:00,C1,S1,P1,2,20,0.1,,cash,shop",
        "",
        "T2,2024-02-01,C1,S1,P2,2.0,4",
        "T3;2024-02-01;C1",
    ],
}


def write_csv(output_dir, source):
    output_dir.mkdir(exist_ok=True)
    (output_dir / f"{source.name}.csv").write_text(
        "\n".join([",".join(source.columns), *CSV_LINES[source]])
    )


def monthly_revenue(spark, root):
    return values(
        Lake.open(Location(spark, root)).gold(gold.MONTHLY).read(),
        "year_month",
        "monthly_revenue",
    )


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("delivery")
    for source in CSV_LINES:
        write_csv(input_dir, source)
    return str(input_dir)


@pytest.fixture(scope="module")
def refreshed(delivery, tmp_path_factory):
    root = tmp_path_factory.mktemp("lake")
    main(["refresh", str(root), delivery, "--mergeable"])
    return root


@pytest.fixture
def lake(refreshed, tmp_path):
    return str(shutil.copytree(refreshed, tmp_path / "lake"))


def test_second_refresh_overwrites_rows_and_layout(spark, lake, delivery):
    expected = [("2024-01", 36.0), ("2024-02", 4.0)]
    assert monthly_revenue(spark, lake) == expected
    main(["refresh", lake, delivery, "--format", "orc"])
    assert monthly_revenue(spark, lake) == expected


def test_refresh_with_missing_input_dir_leaves_lake_unchanged(lake, tmp_path, capsys):
    with pytest.raises(SystemExit, match="nothing named transactions"):
        main(["refresh", lake, str(tmp_path / "missing")])
    main(["report", lake, "top_products"])
    assert 'Kettle, 12" Tall' in capsys.readouterr().out


def test_edit_updates_reports_and_erase_keeps_active_accounts(
    spark, lake, tmp_path, capsys
):
    updates_path = str(tmp_path / "edits")
    name_update = {
        "customer_id": "C1",
        "first_name": "ada",
        "last_name": "sample",
        "changed_at": datetime(2025, 1, 1),
    }
    create_df(spark, "customer_updates", [name_update]).write.parquet(updates_path)
    main(["edit", lake, "--customers", updates_path])
    main(["erase", lake])
    assert "erased_rows" in capsys.readouterr().out
    main(["report", lake, "top_customers"])
    assert "Ada Sample" in capsys.readouterr().out


def test_check_fails_on_revenue_mismatch(spark, lake, capsys):
    stale_df = create_df(
        spark, "year_month string, monthly_revenue double", [("2024-01", 1.0)]
    )
    Lake.open(Location(spark, lake)).gold(gold.MONTHLY).write(stale_df)
    with pytest.raises(SystemExit, match="disagree on revenue"):
        main(["check", lake])
    assert "missing_reference" in capsys.readouterr().out


def test_sql_command_queries_gold_tables(lake, capsys):
    main(["sql", lake, "SELECT DISTINCT customer_name FROM sales_enriched"])
    assert "Ada Example" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="`nickname` cannot be resolved"):
        main(["sql", lake, "SELECT nickname FROM sales_enriched"])


def test_run_writes_query_output_and_rejects_overwrite(spark, lake, tmp_path):
    output_path = str(tmp_path / "margins")
    main(["run", "product_margin", lake, "--output", output_path])
    assert values(spark.read.parquet(output_path), "product_id", "margin") == [
        ("P1", 24.0),
        ("P2", None),
    ]
    with pytest.raises(SystemExit, match="already exists"):
        main(["run", "product_margin", lake, "--output", output_path])


def test_stream_ingests_each_file_exactly_once(spark, tmp_path):
    write_csv(tmp_path / "inbox", TRANSACTIONS)
    for _ in range(2):
        main(
            [
                "stream",
                "bronze",
                *(str(tmp_path / name) for name in ("inbox", "table", "state")),
            ]
        )
    assert (
        values(spark.read.parquet(str(tmp_path / "table")), "file_name")
        == ["transactions.csv"] * 4
    )


def test_queries_command_lists_all_names_and_descriptions(capsys):
    main(["queries"])
    listing = capsys.readouterr().out
    assert all(
        name in listing and query.__doc__ in listing for name, query in QUERIES.items()
    )
