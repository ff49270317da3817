"""The sales cube and genre recommendations against plain loops.  All rows are made up."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

from quaver.plans.affinity import genre_affinity
from quaver.plans.sales_history import sales_cube


def test_cube_equals_adding_up_every_choice(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(9), rng.choice([*range(6), None]), dt.datetime(2020 + rng.randrange(3), 5, 1) if rng.random() > 0.1 else None,
             rng.choice([1, 2, None]), rng.choice([0.99, 1.1, None]), rng.choice(["PT", "pt", None])) for _ in range(200)]
    genres = {i: (None if i == 3 else i % 3) for i in range(8)}
    sales = spark.createDataFrame(rows, "track_id long, customer_id long, invoice_date timestamp_ntz, quantity long, revenue double, country string")
    found = sales_cube(sales, spark.createDataFrame(list(genres.items()), "track_id long, genre_id long")).collect()
    want = {}
    for n in range(4):
        for chosen in combinations(range(3), n):
            groups = defaultdict(list)
            for r in rows:
                values = (r[2] and r[2].year, r[5], genres.get(r[0]))
                groups[tuple(v if i in chosen else None for i, v in enumerate(values))].append(r)
            for key, sold in groups.items():
                money, units = [[r[i] for r in sold if r[i] is not None] for i in (4, 3)]
                name = "+".join(("year", "country", "genre_id")[i] for i in chosen) or "all"
                want[name, *key] = (round(sum(money), 2) if money else None, sum(units) if units else None, len({r[1] for r in sold} - {None}))
    assert len(found) == len(want)
    assert {tuple(r)[:4]: (r["revenue"] and round(r["revenue"], 2), r["units"], r["customers"]) for r in found} == want
    assert sales_cube(sales.limit(0), spark.createDataFrame([], "track_id long, genre_id long")).count() == 0


def test_recommendations_equal_scoring_every_track(spark):
    rng = random.Random(5)
    invoices = [(i, rng.randrange(25) if i % 50 else None) for i in range(300)]
    lines = [(rng.randrange(310), min(rng.randrange(90), rng.randrange(90))) for _ in range(900)]
    genres = {t: (None if t % 17 == 0 else t % 5) for t in range(85)}
    owned = {(c, t) for i, c in invoices if c is not None for j, t in lines if i == j and genres.get(t) is not None}
    buyers, want = Counter(t for _, t in owned), []
    for customer in {c for c, _ in owned}:
        own = Counter(genres[t] for c, t in owned if c == customer)
        favourites = sorted(own, key=lambda g: (-own[g], g))[:3]
        scores = sorted((-own[genres[t]] * n, t) for t, n in buyers.items() if genres[t] in favourites and (customer, t) not in owned)
        want += [(customer, rank, t, genres[t], -s) for rank, (s, t) in enumerate(scores[:10], 1)]
    tables = (spark.createDataFrame(*x) for x in ((invoices, "invoice_id long, customer_id long"), (lines, "invoice_id long, track_id long"), (list(genres.items()), "track_id long, genre_id long")))
    assert sorted(map(tuple, genre_affinity(*tables).collect())) == sorted(want)
