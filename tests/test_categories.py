import pytest

from compare import assert_same_rows
from trendlens.plans import text_prep as tp
from trendlens.plans.reference_sql import reference_sql

JOBS = {
    "json_items_scan": tp.json_items_scan_job,
    "category_lookup_build": tp.category_lookup_build_job,
    "trending_with_category": tp.trending_with_category_job,
    "category_engagement": tp.category_engagement_job,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, folder, name):
    base = str(data_root / folder)
    assert_same_rows(JOBS[name](spark, base), base, reference_sql(name))
