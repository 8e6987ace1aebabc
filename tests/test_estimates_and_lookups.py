"""Approximate levels within the stated error, series lookups and their errors."""

import pytest
from pyspark.sql import functions as F

from watchtrail.plans import panels, spells


def test_approx_levels_within_error(spark, medium):
    est = spells.approx_observed_levels(spark, medium)
    exact = spells.observed_panel(spark, medium).filter(F.col("levels") > 0).select(
        "Country", F.col("Date").alias("run_date"), "levels"
    )
    joined = exact.join(est, ["Country", "run_date"], "full").collect()
    assert joined
    for r in joined:
        assert r.levels is not None and r.entities_est is not None
        tolerance = 2 if r.levels < 40 else 0.05 * r.levels
        assert abs(r.entities_est - r.levels) <= tolerance


@pytest.mark.parametrize("metric", ["levels", "additions", "removals", "change"])
def test_series_metrics(spark, small, metric):
    series = spark_rows = panels.country_series(spark, small, "Russia", metric).collect()
    panel = panels.build_panel(spark, small).filter("Country = 'Russia'").orderBy("Date").collect()
    assert [(r.Date, r.value) for r in spark_rows] == [(p.Date, p[metric]) for p in panel]
    assert series


def test_series_rejects_unknown_names(spark, small):
    with pytest.raises(ValueError, match="valid metrics"):
        panels.country_series(spark, small, "Russia", "total")
    with pytest.raises(ValueError, match="valid countries"):
        panels.country_series(spark, small, "russia", "levels")


def test_panel_countries_sorted_by_code_point(spark, small):
    names = [r.Country for r in panels.panel_countries(spark, small).collect()]
    assert names == sorted(names)
