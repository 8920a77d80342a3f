"""Physical plans: no Python evaluation, filters reach the scan, shared scans stay shared."""

import inspect

import pytest

from farelens.operators import fares
from farelens.plans import engagement_jobs, itinerary_jobs
from farelens.sources.tables import load_itineraries

JOBS = [fn for mod in (itinerary_jobs, engagement_jobs)
        for name, fn in inspect.getmembers(mod, inspect.isfunction) if fn.__module__ == mod.__name__]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf_dir, job):
    plan = physical(job(spark, sf_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_flag_measures_share_one_scan(spark, sf_dir):
    plan = physical(fares.flag_summary(load_itineraries(spark, sf_dir)))
    assert plan.count("FileScan") == 1


def test_airline_filters_reach_the_scan(spark, sf_dir):
    plan = physical(itinerary_jobs.duration_by_airline(spark, sf_dir))
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    assert "IsNotNull(segmentsAirlineName)" in pushed and "IsNotNull(travelDuration)" in pushed


def test_jobs_read_only_needed_columns(spark, sf_dir):
    plan = physical(itinerary_jobs.fare_by_origin(spark, sf_dir))
    assert "ReadSchema: struct<startingAirport:string,totalFare:double>" in plan


def test_top_k_is_not_a_full_sort(spark, sf_dir):
    plan = physical(itinerary_jobs.top_cabin_sequence(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan
