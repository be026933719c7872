"""The streamed county figures against the batch panel, answer by answer."""

from datetime import datetime, timedelta

import pytest

from arealens.plans import collect, streams
from arealens.schema import METRICS, RESPONSE_SCHEMA
from arealens.streaming.counties import SUMMARY, stream_counties
from tests.conftest import assert_same_rows


def expected(panel, places):
    """Figures of each county from the panel's rows."""
    groups = {}
    for r in panel:
        if r.area_code in places:
            for m in METRICS:
                groups.setdefault((*places[r.area_code], r.year, m), []).append(r[m])
    for key, values in groups.items():
        values = [v for v in values if v is not None]
        yield (*key, len(values), sum(values) / len(values) if values else None, min(values, default=None), max(values, default=None))


def places_of(spark, root):
    return {r.area_code: (r.state, r.county) for r in spark.read.parquet(f"{root}/area_dim.parquet").collect()}


def test_equals_the_panel(spark, root):
    got = streams.stream_county_summary(spark, root).collect()
    assert_same_rows(got, list(expected(collect.build_panel(spark, root).collect(), places_of(spark, root))))


def test_follows_corrections_and_stops(spark, root, tmp_path):
    """Made-up answers: a greatest value is corrected downwards, then taken away; a late older answer changes nothing."""
    catalog = collect.catalog(spark, root)
    entry = catalog.resolve("poverty_rate", 2019)
    areas = spark.read.parquet(f"{root}/area_dim.parquet").limit(2).select("area_code").collect()
    dim = spark.createDataFrame([(a.area_code, None, "c", "s") for a in areas], "area_code string, city string, county string, state string")
    start, (a, b) = datetime(2024, 1, 1), [r.area_code for r in areas]

    def answer(i, area, value, hour, year=2019):
        return (i, 1, area, year, entry.endpoint, 1, 200, f'[["{entry.code}"],["{value}"]]', start + timedelta(hours=hour), start)

    steps = [([answer(1, a, "10.0", 1), answer(2, b, "30.0", 1), answer(9, "elsewhere", "99.0", 1)], (2, 20.0, 10.0, 30.0)),
             ([answer(3, b, "20.0", 5), answer(3, b, "20.0", 5)], (2, 15.0, 10.0, 20.0)), ([answer(4, b, "80.0", 3)], (2, 15.0, 10.0, 20.0)),
             ([answer(5, b, "-666666666", 6)], (1, 10.0, 10.0, 10.0)), ([answer(6, a, "4.0", 7, 2021)], (1, 10.0, 10.0, 10.0))]
    landing, location = str(tmp_path / "landing"), str(tmp_path / "counties")

    def stop(point, batch):
        if point == "committed":
            raise InterruptedError("stopped after the commit")

    for i, (rows, want) in enumerate(steps):
        spark.createDataFrame(rows, RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        if i == 1:  # the batch is committed, but the stream doesn't learn of it
            with pytest.raises(Exception, match="stopped after the commit"):
                stream_counties(spark, landing, catalog, dim, location, progress=stop)
        store = stream_counties(spark, landing, catalog, dim, location)
        found = store.read(SUMMARY).where("metric = 'poverty_rate'").collect()
        assert {r.year for r in found} == ({2019, 2021} if i == 4 else {2019})
        assert [tuple(r)[4:] for r in found if r.year == 2019] == [want]
