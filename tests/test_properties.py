"""Property tests: generated inputs checked against brute-force Python."""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerloom.functions import parse_text_date
from ledgerloom.operators import assign_keys

_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$")
_COMPACT = re.compile(r"^(\d{4})(\d{2})(\d{2})$")


def brute_force_date(text):
    """The calendar date a text spells, by the same rules, in plain Python."""
    if text is None:
        return None
    v = text.strip()
    try:
        inner = json.loads(v)
        if isinstance(inner, dict) and isinstance(inner.get("$date"), str):
            v = inner["$date"].strip()
    except ValueError:
        pass
    m = _ISO.match(v) or _COMPACT.match(v)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


digits = st.integers(0, 9).map(str)
year = st.integers(1, 9999).map(lambda y: f"{y:04d}")
month = st.integers(0, 13).map(lambda m: f"{m:02d}")
day = st.integers(0, 32).map(lambda d: f"{d:02d}")
time_part = st.sampled_from(["", "T00:00:00Z", "T23:30:00-05:00", " 10:11:12", "T10:11", "T10:11:12.5+0100", "x"])
date_text = st.one_of(
    st.builds(lambda y, m, d, t: f"{y}-{m}-{d}{t}", year, month, day, time_part),
    st.builds(lambda y, m, d: f"{y}{m}{d}", year, month, day),
    st.builds(lambda y, m, d: json.dumps({"$date": f"{y}-{m}-{d}T00:00:00Z"}), year, month, day),
    st.builds(lambda s: f"  {s} ", st.builds(lambda y, m, d: f"{y}-{m}-{d}", year, month, day)),
    # Year 0000 exists in Spark's proleptic calendar but not in Python's.
    st.text(alphabet="0123456789-T: Z", max_size=12).filter(lambda s: not s.strip().startswith("0000")),
    st.none(),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(date_text, min_size=1, max_size=60))
def test_text_dates_match_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_text_date("t")).collect()]
    assert got == [brute_force_date(t) for t in texts]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.sets(st.integers(-10**12, 10**12), max_size=300), st.integers(1, 12), st.integers(0, 1000))
def test_keys_are_dense_ordered_and_split_independent(spark, ids, parts, start):
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(parts)
    got = {r["id"]: r["k"] for r in assign_keys(df, "k", "id", start=start).collect()}
    assert got == {v: start + n + 1 for n, v in enumerate(sorted(ids))}
