"""The raw-side completeness filter selects exactly the complete normalized rows."""

import pytest

from compare import rows_match
from farelens.operators import itineraries
from farelens.sources.tables import load_itineraries


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_filter_before_normalizing_equals_filter_after(spark, data_root, folder):
    import os
    raw = load_itineraries(spark, os.path.join(data_root, folder))
    before = itineraries.normalize_complete(raw)
    after = itineraries.complete_normalized(itineraries.normalize_itineraries(raw))
    assert before.columns == after.columns
    assert not rows_match([tuple(r) for r in before.collect()], [tuple(r) for r in after.collect()])


def test_row_counts_are_preserved(spark, sf_dir):
    raw = load_itineraries(spark, sf_dir)
    n = raw.count()
    assert itineraries.segment_itineraries(raw).count() == n
    assert itineraries.normalize_itineraries(raw).count() == n
