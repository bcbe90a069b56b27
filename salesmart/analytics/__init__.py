"""Product, store, customer and basket analytics. Each analysis takes clean tables and returns a DataFrame."""
