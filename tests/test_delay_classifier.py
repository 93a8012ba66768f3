"""The delay classifier, case by case, with each label tied to its row."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.flight_rows import SCHEMA_DDL, flight
from tests.plans import formatted_plan
from wayline.functions.delay import delay_type_column, with_delay_type

CAUSES = ("WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay")


def expected_label(causes, arrival, departure):
    """The rule in plain words: the first reported cause, else whether the flight was late at all."""
    for name, minutes in zip(CAUSES, causes):
        if minutes not in (None, "NA"):
            return name
    return "UncategorizedDelay" if "YES" in (arrival, departure) else None


# Every mix of a missing, an unreported and a reported cause, with flags that take turns; then near misses of the markers.
FLAGS = list(product(("NO", "YES", None, "yes", "YES "), repeat=2))
CASES = [(causes, *FLAGS[i % len(FLAGS)]) for i, causes in enumerate(product((None, "NA", "25"), repeat=4))]
CASES += [(("NA",) * 4, *flags) for flags in FLAGS]
CASES += [(("NA", marker, None, "NA"), "NO", "NO") for marker in ("na", " NA", "", "NO", "-1")]
TRUTH_TABLE = [(*causes, arrival, departure, expected_label(causes, arrival, departure)) for causes, arrival, departure in CASES]


def _rows():
    rows = []
    for i, (w, n, s, late, arr, dep, _) in enumerate(TRUTH_TABLE):
        rows.append(
            flight(FlightNum=i, WeatherDelay=w, NASDelay=n, SecurityDelay=s, LateAircraftDelay=late,
                   IsArrDelayed=arr, IsDepDelayed=dep, CarrierDelay="15")
        )
    return rows


def test_truth_table(spark):
    df = spark.createDataFrame(_rows(), SCHEMA_DDL)
    got = {r.FlightNum: r.delay_type for r in with_delay_type(df).select("FlightNum", "delay_type").collect()}
    assert got == {i: case[-1] for i, case in enumerate(TRUTH_TABLE)}


def test_carrier_delay_is_never_a_label(spark):
    df = spark.createDataFrame([flight(CarrierDelay="40", IsArrDelayed="NO", IsDepDelayed="NO")], SCHEMA_DDL)
    assert with_delay_type(df).first().delay_type is None


def test_output_keeps_every_row_and_column(spark):
    df = spark.createDataFrame(_rows() * 3, SCHEMA_DDL)
    out = with_delay_type(df)
    assert out.columns == df.columns + ["delay_type"]
    assert out.count() == df.count()


def test_classifier_is_a_native_expression(spark):
    df = spark.createDataFrame(_rows(), SCHEMA_DDL)
    plan = formatted_plan(with_delay_type(df))
    assert "EvalPython" not in plan and "CASE WHEN" in plan.upper()


minutes = st.one_of(st.none(), st.just("NA"), st.integers(-60, 2000).map(str))


@settings(max_examples=25, deadline=None)
@given(w=minutes, n=minutes, s=minutes, late=minutes)
def test_label_never_depends_on_minutes(spark, w, n, s, late):
    """Replacing every reported minute value by 0 keeps the label."""
    def zero(v):
        return v if v is None or v == "NA" else "0"

    rows = [flight(WeatherDelay=w, NASDelay=n, SecurityDelay=s, LateAircraftDelay=late),
            flight(WeatherDelay=zero(w), NASDelay=zero(n), SecurityDelay=zero(s), LateAircraftDelay=zero(late))]
    labels = [r[0] for r in spark.createDataFrame(rows, SCHEMA_DDL).select(delay_type_column()).collect()]
    assert labels[0] == labels[1]


@pytest.mark.parametrize("column", ["WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"])
def test_null_cause_falls_through(spark, column):
    df = spark.createDataFrame([flight(**{column: None}, IsArrDelayed="YES")], SCHEMA_DDL)
    assert with_delay_type(df).first().delay_type == "UncategorizedDelay"


flags = st.one_of(st.none(), st.sampled_from(["YES", "NO", "yes", "YES "]))


@settings(max_examples=40, deadline=None)
@given(w=minutes, n=minutes, s=minutes, late=minutes, arr=flags, dep=flags)
def test_label_predicate_equals_the_label(spark, w, n, s, late, arr, dep):
    from wayline.functions.delay import DELAY_LABELS, delay_type_is

    row = flight(WeatherDelay=w, NASDelay=n, SecurityDelay=s, LateAircraftDelay=late, IsArrDelayed=arr, IsDepDelayed=dep)
    df = spark.createDataFrame([row], SCHEMA_DDL)
    label = df.select(delay_type_column()).first()[0]
    holds = df.select(*[delay_type_is(name).alias(name) for name in DELAY_LABELS + ("Other",)]).first()
    assert {name for name in DELAY_LABELS + ("Other",) if holds[name]} == ({label} if label else set())
