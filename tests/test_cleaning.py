"""Text cleaning against a plain-Python restatement, on generated strings."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from arealens.functions import numeric as N

PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def clean(text):
    if text is None:
        return None
    t = text.strip()
    if not PLAIN.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) and v >= 0 else None


def status(text):
    t = None if text is None else text.strip()
    if not t:
        return "empty"
    if not PLAIN.fullmatch(t) or not math.isfinite(float(t)):
        return "unparseable"
    return "negative" if float(t) < 0 else "kept"


texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-.eE ,()NaNinf\t", max_size=12),
    st.from_regex(r"\s?-?[0-9]{1,9}(\.[0-9]{1,3})?(e[0-9]{1,3})?\s?", fullmatch=True),
    st.sampled_from(["-666666666", "(X)", "N", "1,204", " 12.5", "NaN", "inf", "5d", "-0.1", "0",
                     "1e3", "250001", "1e400", ""]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=300, max_size=300))
def test_clean_number_and_status(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r["i"]: (r["v"], r["s"]) for r in
           df.select("i", N.clean_number("t").alias("v"), N.text_status("t").alias("s")).collect()}
    for i, v in enumerate(values):
        assert got[i] == (clean(v), status(v)), (v, got[i])


def test_clean_year(spark):
    cases = [(" 2019 ", 2019), ("2019", 2019), ("2019.0", None), ("20x9", None), ("", None), (None, None)]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = {r["i"]: r["y"] for r in df.select("i", N.clean_year("t").alias("y")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}
