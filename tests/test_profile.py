"""Profile statistics on small hand-built tables with nulls, NaN, ties and awkward names."""

import math

import numpy as np
import pandas as pd
import pytest

from tablelens.operators import profile

NAN = float("nan")


def _mixed(spark):
    rows = [
        (1, 1.0, 1.0, 5.0, "b", None, True),
        (2, 2.0, 2.0, 5.0, "a", None, False),
        (3, 3.0, 3.0, 5.0, "c", None, None),
        (4, None, 10.0, 5.0, "c", None, True),
        (5, NAN, None, 5.0, None, None, True),
    ]
    return spark.createDataFrame(rows, "id bigint, `x.v` double, y double, constant double, category string, all_null double, flag boolean")


def test_missing_values_counts_nan_and_rounds(spark):
    got = {r.column_name: (r.null_count, r.null_percentage) for r in profile.missing_values(_mixed(spark)).collect()}
    assert got["x.v"] == (2, 40.0)
    assert got["y"] == (1, 20.0)
    assert got["all_null"] == (5, 100.0)
    assert got["id"] == (0, 0.0)


def test_missing_values_on_empty_table(spark):
    empty = _mixed(spark).limit(0)
    assert {r.null_percentage for r in profile.missing_values(empty).collect()} == {0.0}


def test_numeric_stats(spark):
    got = {r.column_name: r for r in profile.numeric_stats(_mixed(spark)).collect()}
    assert (got["x.v"]["count"], got["x.v"]["mean"], got["x.v"]["std"]) == (3, 2.0, 1.0)
    assert got["constant"]["std"] == 0.0
    assert got["all_null"]["mean"] is None and got["all_null"]["count"] == 0


def test_distinct_counts_null_as_value(spark):
    got = {r.column_name: r.unique_values for r in profile.distinct_exact(_mixed(spark)).collect()}
    assert got["x.v"] == 4 and got["category"] == 4 and got["all_null"] == 1 and got["flag"] == 3
    approx = {r.column_name: r.unique_values for r in profile.distinct_approx(_mixed(spark)).collect()}
    assert approx == got


def test_correlations_pairwise_and_zero_variance(spark):
    got = {r.pair: r.corr for r in profile.correlations(_mixed(spark)).collect()}
    assert got["x.v_vs_y"] == 1.0
    assert got["x.v_vs_constant"] is None
    pairs = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (None, 10.0)], "a double, b double")
    assert profile.correlations(pairs).first().corr == 1.0
    assert profile.correlations(pairs, nulls="zero").first().corr == -0.6325


def test_top_values_order_and_null_group(spark):
    got = [(r.rank, r.value, r["count"]) for r in profile.top_values(_mixed(spark), ["category"], k=3).collect()]
    assert sorted(got) == [(1, "c", 2), (2, "a", 1), (3, "b", 1)]
    full = sorted((r.rank, r.value) for r in profile.top_values(_mixed(spark), ["category"], k=10).collect())
    assert full[-1] == (4, None)


def test_missing_ranked(spark):
    ranked = [r.column_name for r in profile.missing_ranked(profile.missing_values(_mixed(spark))).orderBy("rank").collect()]
    assert ranked == ["all_null", "x.v", "category", "flag", "y"]


def test_profile_report_agrees_with_parts(spark):
    df = _mixed(spark)
    report = {r.column_name: r for r in profile.profile_report(df).collect()}
    assert report["x.v"].unique_values == 4 and report["x.v"].null_count == 2
    assert report["category"].min is None and report["category"].correlations is None
    corr = {c.other: c.corr for c in report["x.v"].correlations}
    assert list(corr) == ["id", "y", "constant", "all_null"] and corr["y"] == 1.0
    approx = {r.column_name: r for r in profile.profile_report(df, method="auto", with_method=True).collect()}
    assert {r.method for r in approx.values()} == {"exact"}


def test_select_by_type_and_dtypes(spark):
    roles = {r.column_name: (r.role, r.default_feature) for r in profile.select_by_type(_mixed(spark), label="y").collect()}
    assert roles["id"] == ("numeric", True) and roles["y"] == ("numeric", False)
    assert roles["all_null"] == ("numeric", False) and roles["category"] == ("string", False)
    dtypes = {r.dtype: r.num_columns for r in profile.dtype_distribution(_mixed(spark)).collect()}
    assert dtypes == {"bigint": 1, "double": 4, "string": 1, "boolean": 1}


def test_sampled_missing_equals_exact_when_all_rows_sampled(spark):
    df = _mixed(spark)
    exact = {r.column_name: r.null_percentage for r in profile.missing_values(df).collect()}
    sampled = {r.column_name: (r.sampled, r.null_percentage) for r in profile.missing_values_sampled(df, 1000).collect()}
    assert all(sampled[c] == (5, p) for c, p in exact.items())
    assert not math.isnan(sum(exact.values()))


def test_two_hundred_numeric_columns(spark):
    random = np.random.default_rng(1)
    table = pd.DataFrame(random.normal(size=(60, 200)) * 10.0 ** random.integers(-3, 9, 200) + 1e6, columns=[f"c{i}" for i in range(200)])
    table = table.mask(random.random(table.shape) < 0.3)
    df = spark.createDataFrame(table)
    found = profile.correlations(df).toPandas()
    want = table.corr(min_periods=2).to_numpy()[np.triu_indices(200, 1)]
    assert len(found) == 19_900 and found["corr"].to_numpy(dtype=float) == pytest.approx(want, abs=1e-4)
    report = {r.column_name: r for r in profile.profile_report(df).collect()}
    assert [c.corr for c in report["c0"].correlations] == found["corr"][:199].tolist()
    assert report["c7"].unique_values == table["c7"].nunique() + 1


def test_a_side_with_one_value_where_both_are_present_has_no_correlation(spark):
    rows = [(7.1, 1.0, 1e9), (7.1, 2.0, 1e9 + 1), (7.1, 5.0, 1e9 + 2), (9.3, None, 0.0), (None, 8.0, math.inf)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    found = {r.pair: r.corr for r in profile.correlations(df).collect()}
    assert found["a_vs_b"] is None and found["a_vs_c"] == -1.0 and math.isnan(found["b_vs_c"])
    finite = {r.pair: r.corr for r in profile.correlations(df.where("a is not null")).collect()}
    assert finite["b_vs_c"] == pytest.approx(0.9608)


def test_distinct_values_of_every_type(spark):
    df = spark.sql(
        "select * from values (1, 0.0D, 1.50, date'2024-01-01', array(1), map('a', 1), 'A'), (1, -0.0D, 1.5, null, array(1), map('a', 1), 'a'), "
        "(2, double('NaN'), 2, date'2024-01-02', array(2), null, 'a ') as t(i, d, n, day, list, pairs, s)"
    )
    found = {r.column_name: r.unique_values for r in profile.distinct_exact(df).collect()}
    assert found == {"i": 2, "d": 2, "n": 2, "day": 3, "list": 2, "pairs": 2, "s": 3}
