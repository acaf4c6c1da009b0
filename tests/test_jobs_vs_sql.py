"""Every batch job with reference SQL returns exactly what the SQL states.

The smallest tables have fewer than 100 users (random split); the medium
tables have more (stratified split), so both split rules are exercised.
"""

import pytest

from hybridrec.plans import jobs, reference_sql
from tests.oracle import assert_same

SQL = reference_sql.all_queries()
STREAMED = {"stream_reviews_ingest", "stream_product_stats", "stream_daily_review_counts",
            "stream_request_scoring"}
BATCH = sorted(n for n in SQL if n not in STREAMED)
MEDIUM = ["clean_reviews", "review_rejects", "split_stratified", "split_auto", "dataset_counts",
          "product_text", "similar_products", "similar_users", "recommend_collaborative",
          "score_and_rerank", "rerank_exact_content", "recommend_ncf", "latest_recommendations_per_user"]


@pytest.mark.parametrize("name", BATCH)
def test_small_tables(spark, small_dir, name):
    assert_same(getattr(jobs, name)(spark, small_dir), SQL[name], small_dir)


@pytest.mark.parametrize("name", MEDIUM)
def test_medium_tables(spark, medium_dir, name):
    assert_same(getattr(jobs, name)(spark, medium_dir), SQL[name], medium_dir)


def test_odd_tables(spark, data_root):
    """Nulls, repeated rows and repeated keys: the cleaning and re-ranking path."""
    import os
    odd = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) \
        else os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    for name in ["clean_reviews", "review_rejects", "product_catalog", "score_and_rerank"]:
        assert_same(getattr(jobs, name)(spark, odd), SQL[name], odd)
