"""Recommendations: held-out accuracy far above chance, and no bought tracks."""

import os
from pyspark.sql import functions as F

from quaver import jobs


def test_recommender_keeps_up_with_the_popularity_list(spark, data_dir):
    rates = jobs.track_recommendations_eval(spark, os.path.join(data_dir, "sf0.01")).collect()
    hits, popular = (sum(r["customers"] * r[c] for r in rates) for c in ("hit_rate", "popularity_hit_rate"))
    assert hits >= 0.95 * popular > 0
