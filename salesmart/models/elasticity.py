"""Estimate price elasticity of demand from the quantity and net price of each sale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import measures
from salesmart.functions.money import net_amount


def estimate_category_elasticity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate each category's elasticity as the least-squares slope of log quantity on log net price.

    Each product has its own intercept (fixed effects), so only within-product price variation contributes, not
    price differences between products. The fit therefore reduces to summing per-product moments. The slope is
    null for a category in which no product's price ever changed.
    """
    price = F.col("unit_price")
    discount = F.col("discount_pct")
    x = F.log(price * (1 - discount))
    y = F.log("quantity")
    # Use decimals: as doubles, 10.00 less 10% can differ from 9.00 and register as a false price change.
    paid_sales = sales.filter(discount < 1).withColumn(
        "net_price", net_amount(F.lit(1), price, discount, places=8)
    )
    moments = paid_sales.groupBy("product_id").agg(
        measures.order_count().alias("orders"),
        (F.min("net_price") < F.max("net_price")).alias("price_changed"),
        F.regr_sxy(y, x).alias("xy"),
        F.regr_sxx(y, x).alias("xx"),
    )

    def sum_moment(moment: str) -> Column:
        return F.sum(F.when(F.col("price_changed"), F.col(moment)))

    categorized = moments.join(
        products.select("product_id", "category"), "product_id", "left"
    )
    return categorized.groupBy("category").agg(
        F.sum("orders").alias("orders_count"),
        F.count("*").alias("product_count"),
        F.try_divide(sum_moment("xy"), sum_moment("xx")).alias("elasticity"),
    )
