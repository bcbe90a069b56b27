"""SQL reports for analysts, which query the gold tables as temporary views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

REPORTS = {
    "daily_sales": "SELECT * FROM daily_sales_summary ORDER BY transaction_date",
    "monthly_growth": "SELECT * FROM monthly_revenue_summary ORDER BY year_month",
    "top_products": "SELECT * FROM top_selling_products ORDER BY total_revenue DESC, product_id LIMIT 10",
    "top_customers": "SELECT * FROM customer_behavior_summary ORDER BY total_spent DESC, customer_id LIMIT 10",
    "category_trend": """
        SELECT year_month,
               category,
               CAST(sum(CAST(total_amount AS DECIMAL(34, 2))) AS DOUBLE) AS category_revenue,
               sum(quantity) AS units_sold
        FROM sales_enriched
        GROUP BY ALL
        ORDER BY year_month, category_revenue DESC, category NULLS LAST
    """,
    "store_performance": """
        SELECT * EXCEPT (store_type, store_city, store_state)
        FROM store_sales_summary
        ORDER BY total_sales DESC, store_id
    """,
    "best_days": """
        SELECT year_month,
               monthly_revenue,
               min_by(transaction_date, struct(-daily_revenue, transaction_date)) AS best_day,
               max(daily_revenue) AS best_day_revenue
        FROM monthly_revenue_summary
        JOIN daily_sales_summary ON year_month = date_format(transaction_date, 'yyyy-MM')
        GROUP BY ALL
        ORDER BY year_month
    """,
}


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under the given name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_report(
    spark: SparkSession, report_name: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Register the gold tables as views, run the named query from `REPORTS` and return its sorted result."""
    register_views(tables)
    return spark.sql(REPORTS[report_name])
