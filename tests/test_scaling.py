"""Speedup, efficiency, summaries and verdicts on hand-built run logs."""

from tablelens.operators import scaling

SCHEMA = ("run_id bigint, job_id bigint, run_order int, configuration string, num_cores int, suite string, "
          "data_load_time double, ml_execution_time double, error string")


def _runs(spark):
    rows = [
        (1, 1, 1, "c1", 1, "library", None, 12.0, None),
        (2, 1, 2, "c2", 2, "library", None, 8.0, None),
        (3, 1, 3, "c4", 4, "library", None, 4.0, None),
        (3, 1, 3, "c4", 4, "library", None, 4.0, None),
        (4, 2, 1, "c1", 1, "library", 2.0, 10.0, None),
        (5, 2, 2, "c2", 2, "library", 1.0, 5.0, None),
        (6, 2, 3, "c4", 4, "library", 1.0, 7.0, None),
        (7, 3, 1, "c1", 1, "library", None, 9.0, "boom"),
        (8, 3, 2, "c2", 2, "library", None, 6.0, None),
        (9, 4, 1, "c1", 1, "ui", None, 0.0, None),
        (10, 5, 1, "c1", 1, "library", None, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_metrics(spark):
    got = {r.run_id: (r.speedup, r.efficiency) for r in scaling.scaling_metrics(_runs(spark)).collect()}
    assert got[1] == (1.0, 100.0) and got[2] == (1.5, 75.0) and got[3] == (3.0, 75.0)
    assert got[5] == (2.0, 100.0) and got[6] == (1.5, 37.5)
    assert got[8] == (1.0, 50.0) and 7 not in got
    assert 10 not in got


def test_summary(spark):
    got = {r.job_id: r for r in scaling.scaling_summary(_runs(spark)).collect()}
    assert got[1].runs_tested == 3 and round(got[1].mean_speedup, 3) == 1.833
    assert got[1].best_speedup_config == "c4" and got[1].best_efficiency_config == "c1"
    assert got[3].runs_tested == 2 and got[3].runs_valid == 1 and got[3].baseline_time == 6.0
    assert 5 not in got


def test_verdicts(spark):
    got = {r.job_id: (r.valid_runs, r.verdict) for r in scaling.scaling_verdict(_runs(spark)).collect()}
    assert got[1] == (3, "excellent") and got[2] == (3, "poor") and got[3] == (1, "insufficient")
    assert got[5] == (0, "insufficient")
    ui = {r.job_id: r.verdict for r in scaling.scaling_verdict(_runs(spark), scaling.UI_THRESHOLDS).collect()}
    assert ui[1] == "moderate"
