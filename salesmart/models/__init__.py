"""Models trained on the cleaned tables, using Spark for feature engineering, fitting or aggregation, and scoring."""
