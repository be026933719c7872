"""Per-year variable codes: overrides win for their year only; codes may change meaning."""

from arealens.operators.collect import Catalog, CatalogEntry, map_variables


def test_codes_resolve_per_year(spark):
    # A made-up catalog: code X is pct_black in 2016 but pct_hispanic by default.
    catalog = Catalog([
        CatalogEntry("pct_hispanic", "profile", "X", None, "double"),
        CatalogEntry("pct_black", "profile", "Y", None, "double"),
        CatalogEntry("pct_hispanic", "profile", "Z", 2016, "double"),
        CatalogEntry("pct_black", "profile", "X", 2016, "double"),
        CatalogEntry("poverty_rate", "subject", "P", None, "double"),
    ])
    rows = [
        (1, 2015, "profile", {"X": "10", "Y": "20", "Z": "30"}),
        (2, 2016, "profile", {"X": "10", "Y": "20", "Z": "30"}),
        (3, 2016, "subject", {"X": "10", "P": "5"}),
    ]
    df = spark.createDataFrame(rows, "response_id int, year int, endpoint string, record map<string,string>")
    got = {r["response_id"]: (r["pct_hispanic"], r["pct_black"], r["poverty_rate"])
           for r in map_variables(df, catalog, ["pct_hispanic", "pct_black", "poverty_rate"]).collect()}
    assert got == {1: ("10", "20", None), 2: ("30", "10", None), 3: (None, None, "5")}
    assert catalog.resolve("pct_black", 2016).code == "X"
    assert catalog.resolve("pct_black", 2017).code == "Y"
    assert catalog.resolve("median_income", 2017) is None
