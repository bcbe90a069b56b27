"""The sales model as DataFrame plans: clean (silver) tables, reporting (gold) tables and SQL reports."""
