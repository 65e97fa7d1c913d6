"""Whole reports and jobs over a folder of landing-zone tables: ``fn(spark, root) -> DataFrame``."""
