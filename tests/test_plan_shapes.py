"""Physical plans have the shape the jobs are designed for."""

import pytest

from tests.plans import count_nodes, formatted_plan
from wayline.operators.aggregates import trip_summary
from wayline.plans import flight_runs, trip_jobs, trip_runs
from wayline.sources.tables import read_source_table

READ_ONLY_JOBS = [
    trip_runs.trip_key_grain_profile, trip_runs.trip_daily_totals, trip_runs.trip_column_null_profile,
    trip_runs.duplicate_trip_ids, trip_runs.approx_trip_zips_per_date, trip_runs.trip_resend_diff,
    trip_runs.trip_quality_profile,
    flight_runs.delay_classification, flight_runs.flights_by_delay_type, flight_runs.reported_delay_causes,
    flight_runs.delay_type_counts, flight_runs.delay_type_by_carrier_month, flight_runs.delay_type_by_origin,
    flight_runs.flag_value_profile, flight_runs.flight_column_null_profile,
    flight_runs.flight_column_distinct_profile, flight_runs.approx_flight_distinct_profile,
    flight_runs.flight_deptime_null_profile, flight_runs.flight_deptime_distinct_profile,
    flight_runs.duplicate_flight_rows, flight_runs.late_flight_files, flight_runs.replayed_flight_files,
    flight_runs.departure_delay_quantiles_by_origin,
]


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_python_evaluation(spark, small_dir, job):
    plan = formatted_plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_summary_is_one_shuffle_with_partial_aggregation(spark, small_dir):
    trips = read_source_table(spark, small_dir, "taxi_trips")
    plan = formatted_plan(trip_summary(trips))
    assert count_nodes(plan, "Exchange") == 1
    assert count_nodes(plan, "HashAggregate") == 2
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,trip_distance:double,fare_amount:double,pickup_zip:int>" in plan


def test_fare_filter_stays_above_the_cap(spark, small_dir):
    trips = read_source_table(spark, small_dir, "taxi_trips")
    plan = formatted_plan(trip_jobs.fare_filter(trip_jobs.capped_trips(trips, 500)))
    tree = plan.split("\n\n\n")[0].splitlines()
    filter_line = next(i for i, line in enumerate(tree) if "Filter" in line)
    cap_line = next(i for i, line in enumerate(tree) if "TakeOrderedAndProject" in line)
    assert filter_line < cap_line  # the filter is applied to the capped rows
    assert "PushedFilters: [IsNotNull(fare_amount)" not in plan  # nothing pushed below the cap


def test_cause_filter_reaches_the_scan_and_prunes_columns(spark, small_dir):
    plan = formatted_plan(flight_runs.reported_delay_causes(spark, small_dir))
    assert "PushedFilters: [Or(" in plan
    assert "ReadSchema: struct<WeatherDelay:string,NASDelay:string,SecurityDelay:string,LateAircraftDelay:string,IsArrDelayed:string>" in plan


def test_label_counts_shuffle_no_rows(spark, small_dir):
    plan = formatted_plan(flight_runs.delay_type_counts(spark, small_dir))
    assert "hashpartitioning" not in plan  # one global aggregate of six counters
    assert count_nodes(plan, "Exchange") <= 1


def test_origin_shares_use_one_shuffle(spark, small_dir):
    plan = formatted_plan(flight_runs.delay_type_by_origin(spark, small_dir))
    assert count_nodes(plan, "Exchange") == 1 and "Window" not in plan


def test_resend_dates_reach_the_trips_scan(spark, small_dir):
    plan = formatted_plan(trip_runs.trip_resend_diff(spark, small_dir))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), Or(" in plan or "GreaterThanOrEqual(tpep_pickup_datetime" in plan
