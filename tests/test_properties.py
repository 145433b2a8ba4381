"""Date and id parsing checked against plain Python on generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tillsight.functions import parse_dates, parse_id
from tillsight.functions.text import WHITESPACE

SPACE = st.sampled_from(["", " ", "\t", "  ", "　", "\xa0", "\n"])


@st.composite
def date_texts(draw):
    m = draw(st.integers(0, 14))
    d = draw(st.integers(0, 33))
    y = draw(st.integers(900, 2100))
    pad_m, pad_d = draw(st.booleans()), draw(st.booleans())
    text = f"{m:02d}" if pad_m else str(m)
    text += "/" + (f"{d:02d}" if pad_d else str(d)) + "/" + str(y)
    return draw(SPACE) + text + draw(SPACE)


ANY_TEXT = st.one_of(date_texts(), st.text(max_size=12), st.none())


def python_date(text):
    if text is None:
        return None
    s = text.strip(WHITESPACE)
    if not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", s):
        return None
    m, d, y = (int(p) for p in s.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def python_id(text):
    if text is None:
        return None
    s = text.strip(WHITESPACE)
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


@settings(max_examples=5, deadline=None)
@given(st.lists(ANY_TEXT, min_size=50, max_size=200))
def test_parse_dates_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(parse_dates("x")).collect()]
    assert got == [python_date(t) for t in texts]


ID_TEXT = st.one_of(
    st.builds(lambda a, n, b: a + n + b, SPACE,
              st.integers(-10 ** 20, 10 ** 20).map(str), SPACE),
    st.text(alphabet="0123456789 .+-\tx", max_size=8), st.none())


@settings(max_examples=5, deadline=None)
@given(st.lists(ID_TEXT, min_size=50, max_size=200))
def test_parse_id_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(parse_id("x")).collect()]
    assert got == [python_id(t) for t in texts]
