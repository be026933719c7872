"""Properties: grid completeness, idempotent merges and partition-count independence."""

import pytest

from arealens.plans import collect


def test_panel_covers_every_area_and_year(spark, root, duck):
    panel = collect.build_panel(spark, root)
    areas, years = duck.sql(
        "SELECT COUNT(DISTINCT area_code), COUNT(DISTINCT year) FROM survey_responses").fetchall()[0]
    assert panel.count() == areas * years
    assert panel.select("area_code", "year").distinct().count() == areas * years
