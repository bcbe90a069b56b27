"""Queries that train and apply the models on a data lake or a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.jobs.lake import load_clean_tables
from salesmart.models.categories import predict_categories
from salesmart.models.elasticity import estimate_category_elasticity
from salesmart.models.forecast import forecast_revenue
from salesmart.models.lifetime_value import predict_lifetime_values
from salesmart.models.recommendations import recommend_products
from salesmart.models.repurchase import predict_repurchase
from salesmart.models.segments import segment_buyers
from salesmart.models.suspicious_sales import score_sales


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and spend."""
    return segment_buyers(load_clean_tables(spark, data_dir).sales())


def repurchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's 90-day repurchase probability, alongside the actual outcome for the last 90 days."""
    return predict_repurchase(load_clean_tables(spark, data_dir).sales())


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products to each buyer, holding out the last 90 days from training."""
    return recommend_products(load_clean_tables(spark, data_dir).sales())


def store_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's daily revenue for the last four weeks, alongside the actual revenue."""
    return forecast_revenue(load_clean_tables(spark, data_dir).sales())


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name."""
    return predict_categories(load_clean_tables(spark, data_dir).products())


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of quantity per sale with respect to the price paid, by category."""
    tables = load_clean_tables(spark, data_dir)
    return estimate_category_elasticity(tables.sales(), tables.products())


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's spend over the next year and over their remaining customer lifetime."""
    tables = load_clean_tables(spark, data_dir)
    return predict_lifetime_values(tables.sales(), tables.customers())


def suspicious_sale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sale for review as possible fraud or a data entry error."""
    tables = load_clean_tables(spark, data_dir)
    return score_sales(
        tables.sales(), tables.products(), tables.customers(), tables.stores()
    )
