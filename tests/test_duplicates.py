import re

from tablescope.operators.approx import approx_missing_share
from tablescope.plans import export, readings


def test_missing_share_exact_below_threshold(spark, small):
    df = readings.readings(spark, small)
    shares = {r["column_name"]: (r["sampled_rows"], r["missing_share"]) for r in approx_missing_share(df).collect()}
    counts = {r["column_name"]: r["missing"] for r in readings.readings_missing_counts(spark, small).collect()}
    n = df.count()
    assert all(shares[c] == (n, counts[c] / n) for c in counts)


def test_missing_share_sampled_within_bound(spark, medium):
    df = readings.readings(spark, medium)
    counts = {r["column_name"]: r["missing"] for r in readings.readings_missing_counts(spark, medium).collect()}
    n = df.count()
    sampled = approx_missing_share(df, fraction=0.5, below_rows=1).collect()
    assert all(abs(r["missing_share"] - counts[r["column_name"]] / n) < 0.05 for r in sampled)
    assert len({r["sampled_rows"] for r in sampled}) == 1


def test_missing_counts_by_group_add_up(spark, odd):
    from tablescope.plans import export

    whole = {r["position"]: r["missing"] for r in export.export_missing_counts(spark, odd).collect()}
    by_file = export.export_missing_counts_by_file(spark, odd).groupBy("position").sum("missing").collect()
    assert {r[0]: r[1] for r in by_file} == {p: m for p, m in whole.items() if p != 0}
    by_device = readings.readings_missing_counts_by_device(spark, odd).groupBy("position").sum("missing").collect()
    whole_r = {r["position"]: r["missing"] for r in readings.readings_missing_counts(spark, odd).collect()}
    assert {r[0]: r[1] for r in by_device} == {p: m for p, m in whole_r.items() if p != 1}


def test_days_add_up(spark, odd):
    days = readings.profile_readings_by_day(spark, odd).collect()
    whole = readings.profile_readings(spark, odd).first()
    assert sum(r["rows"] for r in days) == whole["rows"]
    totals = {}
    for r in days:
        for k, v in r["missing_values"].items():
            totals[k] = totals.get(k, 0) + v
    assert totals == dict(whole["missing_values"])
    assert sum(r["duplicates"] for r in days) <= whole["duplicates"]
