"""Transitive closure of the reporting relation, including a cycle."""

from quaver.operators.hierarchy import transitive_closure


def test_closure_depths_and_cycles(spark):
    edges = spark.createDataFrame(
        [(2, 1), (3, 2), (4, 3), (4, 3), (5, 99), (6, 7), (7, 6), (1, None), (8, 2), (8, 4)],
        "employee_id bigint, reports_to bigint",
    )
    got = sorted(tuple(r) for r in transitive_closure(edges, "employee_id", "reports_to").collect())
    assert got == [
        (2, 1, 1),
        (3, 1, 2), (3, 2, 1),
        (4, 1, 3), (4, 2, 2), (4, 3, 1),
        (5, 99, 1),
        (6, 6, 2), (6, 7, 1),
        (7, 6, 1), (7, 7, 2),
        (8, 1, 2), (8, 2, 1), (8, 3, 2), (8, 4, 1),
    ]
