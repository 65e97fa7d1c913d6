"""Work that stays even when one key holds a large share of the rows, or a few rows hold much of the work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 32


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, spread_by: str, salts: int = SALTS) -> DataFrame:
    """Inner join of ``rows`` with ``per_key``, which has one row per ``key``.

    The rows of a key are dealt over ``salts`` parts by a hash of ``spread_by``, and the key's one row
    is repeated for each part, so that a key with a third of all rows is joined by many tasks.
    """
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
    repeated = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(repeated, [key, "_salt"]).drop("_salt")


def deal_out(rows: DataFrame) -> DataFrame:
    """Rows dealt evenly over all shuffle partitions, for rows that take far more work than their size suggests."""
    # A given number keeps adaptive execution from merging the parts by size again.
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
