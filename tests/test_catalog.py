"""Pair counting and playlist merges against brute force on built rows."""

import itertools
import random
from collections import Counter

from quaver.plans import catalog


def _brute_pairs(lines, min_invoices):
    baskets = {}
    for inv, track in lines:
        if inv is not None and track is not None:
            baskets.setdefault(inv, set()).add(track)
    c = Counter()
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            c[(a, b)] += 1
    return sorted((a, b, n) for (a, b), n in c.items() if n >= min_invoices)


def test_pairs_match_brute_force_with_large_baskets(spark):
    rnd = random.Random(11)
    lines = []
    for inv in range(300):
        for _ in range(rnd.randint(1, 6)):
            lines.append((inv, rnd.randint(1, 25)))
    # several very large baskets, a repeated line and NULLs
    for inv in range(1000, 1007):
        lines += [(inv, t) for t in range(1, 60)]
    lines += [(5, 3), (5, 3), (None, 4), (6, None)]
    df = spark.createDataFrame(
        [(i, inv, t, 1.0, 1) for i, (inv, t) in enumerate(lines)],
        "invoice_line_id bigint, invoice_id bigint, track_id bigint, unit_price double, quantity bigint",
    )
    for block in (10, 1000):
        got = sorted(tuple(r) for r in catalog.tracks_bought_together(df, 5, block=block).collect())
        assert got == _brute_pairs(lines, 5), block


def test_merge_playlists_by_name(spark):
    playlist = spark.createDataFrame(
        [(1, "Music"), (8, "Music"), (2, "Movies"), (7, "Movies"), (3, None), (4, "music"), (1, "Music")],
        "playlist_id bigint, playlist_name string",
    )
    members = spark.createDataFrame(
        [(1, 10), (8, 10), (8, 11), (7, 12), (3, 13), (4, 14), (99, 15)], "playlist_id bigint, track_id bigint"
    )
    got = sorted(tuple(r) for r in catalog.merge_playlists_by_name(playlist, members).collect())
    assert got == [(1, "Music", 10), (1, "Music", 11), (2, "Movies", 12), (3, None, 13), (4, "music", 14)]
