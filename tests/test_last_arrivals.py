"""The last arrived row of each key.  All rows are made up."""

from quaver.plans.sales_history import latest_genres


def test_rows_are_sorted_only_after_they_were_brought_together(spark):
    tracks = spark.range(60).selectExpr(
        "IF(id % 3 = 0, NULL, id % 3) AS track_id", "id AS genre_id", "timestamp_ntz'2024-01-01 00:00:00' AS landed_at", "'a.csv' AS file_name", "id AS file_row"
    )
    last = latest_genres(tracks)
    plan = last._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Sort" not in plan.split("Exchange")[-1]
    assert sorted(map(tuple, last.collect())) == [(1, 58), (2, 59)]
