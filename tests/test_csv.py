"""The CSV hand-off keeps text codes, NULLs, empty text and doubles exactly."""

from arealens.schema import FACT_SCHEMA
from arealens.sources.csvpanel import read_csv, write_csv


def test_round_trip_of_odd_rows(spark, tmp_path):
    # Made-up fact rows: a leading-zero code, a NULL code, an empty code, awkward numbers.
    rows = [
        (1, "00501", 2019, 0, 0.1, None, 1e-7, 12345.678901234, None, 750, -0.0, 99.9, 1e300, 0.3),
        (2, None, 2021, None, None, None, None, None, None, None, None, None, None, None),
        (3, "", 2022, 250001, 100.0, 2.5, 3.5, 4.5, 5.5, 3501, 6.5, 7.5, 8.5, 9.5),
    ]
    df = spark.createDataFrame(rows, FACT_SCHEMA)
    path = str(tmp_path / "csv")
    assert write_csv(df, path) == 3
    back = sorted(read_csv(spark, path, FACT_SCHEMA).collect(), key=lambda r: r["fact_id"])
    assert [tuple(r) for r in back] == [tuple(r) for r in sorted(df.collect(), key=lambda r: r["fact_id"])]
