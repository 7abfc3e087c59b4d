"""Properties: results do not depend on partitioning; column transforms never fail on junk."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.functions import dates, numbers, text
from tillroll.operators.cleaning import dedup_first
from tillroll.plans import loads

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_cleaners_ignore_partitioning(spark, sf001):
    orders = tables.read_source(spark, sf001, tables.ORDERS)
    details = tables.read_source(spark, sf001, tables.DATE_DETAILS)
    users = tables.read_source(spark, sf001, tables.USERS)
    for clean, raw in ((loads.clean_orders, orders), (loads.clean_date_times, details), (loads.clean_users, users)):
        assert _rows(clean(raw.repartition(1))) == _rows(clean(raw.repartition(13)))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 50), st.sampled_from(["a", "b", None, "c"])), min_size=1, max_size=60,
                unique_by=lambda t: t[0]))
def test_dedup_first_keeps_the_lowest_order(spark, rows):
    df = spark.createDataFrame(rows, "seq int, k string").repartition(3)
    got = {r.k: r.seq for r in dedup_first(df, ["k"], ["seq"]).collect()}
    expected = {}
    for seq, k in rows:
        expected[k] = min(seq, expected.get(k, seq))
    assert got == expected


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=30)), min_size=1, max_size=40))
def test_transforms_never_raise_on_junk(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    exprs = [numbers.coerce_number("v"), numbers.parse_price("v"), numbers.weight_to_kg("v"),
             numbers.weight_to_kg_unit_aware("v"), dates.parse_mixed_dates("v"), dates.parse_expiry("v"),
             text.capitalize("v"), text.title_case("v"), text.format_phone("v"), text.is_ascii_digits("v"),
             text.normalize_text("v", "lower", True)]
    out = df.select(*[e.alias(f"c{i}") for i, e in enumerate(exprs)]).collect()
    assert len(out) == len(values)
    assert all(r.c9 in (True, False) for r in out)


def weight_rule(text):
    """The catalogue weight rule restated in plain Python."""
    if text is None:
        return None
    kept = "".join(ch for ch in text.lower() if ch in "0123456789gk.")
    body, scale = (kept.replace("kg", ""), 1.0) if "kg" in kept else (kept.replace("g", ""), 1000.0)
    try:
        if not body or not all(ch in "0123456789." for ch in body) or body.count(".") > 1 or body == ".":
            return None
        return float(body) / scale
    except ValueError:
        return None


WEIGHT_TEXT = st.text(alphabet="0123456789gkGKmlozx .", max_size=12)


@SETTINGS
@given(st.lists(st.one_of(st.none(), WEIGHT_TEXT), min_size=1, max_size=40))
def test_weight_rule_matches_python(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    got = {r.i: r.w for r in df.select("i", numbers.weight_to_kg("v").alias("w")).collect()}
    for i, v in enumerate(values):
        expected = weight_rule(v)
        assert (got[i] is None and expected is None) or abs(got[i] - expected) <= 1e-12 * max(1.0, abs(expected)), v


def number_rule(text):
    """Decimal text to float in plain Python: sign, digits, fraction, exponent, outer spaces."""
    import re
    if text is None or not re.fullmatch(r"[ \t\n\r\f\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\v]*",
                                        text):
        return None
    return float(text.strip(" \t\n\r\f\v"))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.eE+- xJ", max_size=10)), min_size=1, max_size=40))
def test_number_parsing_matches_python(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    got = {r.i: r.n for r in df.select("i", numbers.coerce_number("v").alias("n")).collect()}
    for i, v in enumerate(values):
        expected = number_rule(v)
        assert got[i] == expected or (got[i] is not None and expected is not None
                                      and abs(got[i] - expected) <= 1e-12 * max(1.0, abs(expected))), v


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="abcXYZéÉöÖ '-3_.", max_size=15)), min_size=1, max_size=40))
def test_title_case_matches_python(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    got = {r.i: r.t for r in df.select("i", text.title_case("v").alias("t")).collect()}
    for i, v in enumerate(values):
        assert got[i] == (None if v is None else v.title()), v


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="abcXYZéÉöÖ '-3_.", max_size=15)), min_size=1, max_size=40))
def test_capitalize_matches_python(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    got = {r.i: r.c for r in df.select("i", text.capitalize("v").alias("c")).collect()}
    for i, v in enumerate(values):
        assert got[i] == (None if v is None else v.capitalize()), v
