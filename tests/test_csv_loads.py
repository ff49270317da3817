"""CSV files dropped into a folder reach bronze, in batch and as a stream (all values made up)."""

import os
import time

from quaver.plans import pipeline
from quaver.session import work_dir
from quaver.sources.tables import TableStore

HEADER = "AlbumId,Title,ArtistId\r\n"


def drop(root, name, rows):
    """Put a whole file in place at once, as an uploader does."""
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(f"{root}/upload", "w", encoding="utf-8", newline="") as out:
        out.write(HEADER + rows)
    os.replace(f"{root}/upload", path)


def loaded(store):
    rows = pipeline.bronze(store, "album").collect()
    return sorted((r["file_name"], r["file_row"], r["album_id"], r["title"], r["artist_id"]) for r in rows)


def test_a_new_delivery_under_the_same_name_loads(spark, tmp_path):
    root, store = str(tmp_path), TableStore(spark, work_dir(spark, "test-store"))
    for n, rows in enumerate(("1,One,1\r\n", "1,One,1\r\n2,Two,1\r\n")):
        drop(root, "Album/Album.csv", rows)
        os.utime(f"{root}/Album/Album.csv", (1_700_000_000 + n, 1_700_000_000 + n))
        assert pipeline.load_csv_files(spark, root, "album", store, f"load-{n}", folder="Album").count() == 1
        assert pipeline.load_csv_files(spark, root, "album", store, f"again-{n}", folder="Album").count() == 0
    assert [r[2] for r in loaded(store)] == [1, 1, 2]


def test_without_quotes_and_with_a_pattern_for_all_files(spark, tmp_path):
    root, store = str(tmp_path), TableStore(spark, work_dir(spark, "test-store"))
    drop(root, "album/a.csv", '1,"Live, Vol. 2",7\r\n2,Plain,8\r\n')
    drop(root, "album/b.csv.tmp", "3,Partial\r\n")
    pipeline.load_csv_files(spark, root, "album", store, "one", pattern=".*", quoting=False)
    assert [r[2:] for r in loaded(store)] == [(2, "Plain", 8), (3, "Partial", None)]
