"""Date-text parsing and calendar rollups on hand-built series."""

from decimal import Decimal

from tablelens.operators import timeseries


def _series(spark):
    rows = [
        ("2024-02-29", Decimal("1.50"), 1),
        ("  2024-02-29 10:00:00", Decimal("2.50"), 2),
        ("2024-03-01T08:00", None, 3),
        ("2023-02-30", Decimal("9.99"), 4),
        ("2024/01/01", Decimal("1.00"), 5),
        (None, Decimal("2.00"), 6),
        ("2023-12-31", None, 7),
        ("0000-00-00", Decimal("3.00"), 8),
    ]
    return spark.createDataFrame(rows, "day string, amount decimal(12,2), year int")


def test_date_parts(spark):
    got = {r.year_in: (r.date, r.month) for r in timeseries.date_parts(
        _series(spark).withColumnRenamed("year", "year_in"), "day", keep=["year_in"]).collect()}
    assert str(got[1][0]) == "2024-02-29" and str(got[2][0]) == "2024-02-29" and str(got[3][0]) == "2024-03-01"
    assert got[4][0] is None and got[5][0] is None and got[6][0] is None and got[8][0] is None


def test_rollups_keep_input_year_and_handle_empty_periods(spark):
    monthly = {(r.year, r.month): (r.total, r.average, r["count"]) for r in timeseries.rollup(_series(spark), "day", "amount", "monthly").collect()}
    assert monthly[(2024, 2)] == (Decimal("4.00"), 2.0, 2)
    assert monthly[(2024, 3)] == (Decimal("0.00"), None, 0)
    assert monthly[(2023, 12)] == (Decimal("0.00"), None, 0)
    assert monthly[(None, None)] == (Decimal("15.99"), 15.99 / 4, 4)
    yearly = {r.year: r["count"] for r in timeseries.rollup(_series(spark), "day", "amount", "yearly").collect()}
    assert yearly == {2024: 2, 2023: 0, None: 4}


def test_unknown_period_is_an_error(spark):
    import pytest

    with pytest.raises(ValueError):
        timeseries.rollup(_series(spark), "day", "amount", "weekly")


def test_date_quality(spark):
    df = _series(spark).withColumn("dataset_id", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(1))
    r = timeseries.date_quality(df, "dataset_id", "day").first()
    assert (r.rows, r.null_text, r.unparsed, r.with_time) == (8, 1, 3, 2)
    assert r.bad_share == 4 / 8
