"""tablelens: take an unfamiliar table from raw landed files to a profile, rollups and first models.

Every operator is a plain function that takes and returns Spark DataFrames, built from Spark SQL
expressions and ``pyspark.ml`` so that the work runs on the cluster. Sub-packages:

- ``functions``: column-expression builders shared by the operators (dates, file names, missing tests).
- ``sources``: readers for the landing-zone tables, uploaded delimited text and JSON bodies, and sinks.
- ``operators``: profiling, calendar rollups, features and models, basket mining, scaling analysis.
- ``plans``: whole jobs over a folder of tables, one function per report.
- ``streaming``: incremental, restartable versions of the reports that must stay current.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
