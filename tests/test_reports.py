"""Tests for rounding and tie-breaking in the commune reports."""

from __future__ import annotations

from nearcell.operators.frames import literal_table
from nearcell.operators.reports import busiest_communes, deviating_communes


def test_mean_rounds_half_up_to_nearest_centimetre(spark):
    centimetres = range(637_263_300, 637_263_340)
    geo = [
        ("a", str(low), float(low % 2), (low + offset) / 100)
        for low in centimetres
        for offset in (0, 1)
    ]
    report = deviating_communes(
        literal_table(
            spark, geo, "id string, comuna string, latitud double, longitud double"
        ),
        literal_table(spark, [("a", 1)] * 3, "id string, event int"),
    )
    assert dict(report.select("comuna", "avg_lon").collect()) == {
        str(low): (low + 1) / 100 for low in centimetres
    }


def test_max_avoids_double_rounding(spark):
    geo = [("a", "near", 300_000.00499996, 1.0), ("a", "far", 800_000.0, 1.0)]
    report = deviating_communes(
        literal_table(
            spark, geo, "id string, comuna string, latitud double, longitud double"
        ),
        literal_table(spark, [("a", 1)], "id string, event int"),
    )
    assert dict(report.select("comuna", "max_lat").collect()) == {
        "near": 300_000.0,
        "far": 800_000.0,
    }


def test_ties_share_rank_and_top_n_orders_by_commune_nulls_first(spark):
    geo = literal_table(
        spark,
        [("a", name) for name in ("b", "B", None, "top", "top")],
        "id string, comuna string",
    )
    report = busiest_communes(
        geo, literal_table(spark, [("a", 2)], "id string, event int"), top=3
    )
    assert [tuple(row) for row in report.collect()] == [
        ("top", 2, 1, 40.0),
        (None, 1, 2, 20.0),
        ("B", 1, 2, 20.0),
    ]
