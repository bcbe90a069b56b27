"""Transform raw sales, product, customer and store data into clean tables for business reporting."""

__version__ = "0.1.0"
