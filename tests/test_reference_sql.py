"""Each job agrees with its DuckDB reference statement, on clean and on deliberately odd tables."""

import pytest

from compare import compare
from farelens.plans import engagement_jobs, itinerary_jobs
from farelens.plans.reference_sql import REFERENCE_SQL

JOBS = {}
for name in REFERENCE_SQL:
    if name.startswith("stream_"):
        continue
    job = getattr(itinerary_jobs, name, None) or getattr(engagement_jobs, name, None)
    job = {"merge_posts_profiles": engagement_jobs.merged_posts_profiles,
           "merge_posts_profiles_full": engagement_jobs.merged_posts_profiles_full,
           "normalize_itineraries": itinerary_jobs.normalized_itineraries}.get(name, job)
    JOBS[name] = job


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, data_root, folder, name):
    import os
    data_dir = os.path.join(data_root, folder)
    problems = compare(JOBS[name](spark, data_dir), data_dir, REFERENCE_SQL[name])
    assert not problems, problems
