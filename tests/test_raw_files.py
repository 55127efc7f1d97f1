"""The music jobs on raw JSON files equal the same jobs on in-memory frames."""

import json
import os
import tempfile

from starforge.compare import multiset_diff
from starforge.plans.music import dimensions as D
from starforge.plans.music import facts as FX
from starforge.plans.music.raw import play_log_from_files, play_log_month, song_catalog_from_files
from tests_support import EVENTS, SONGS, catalog_frame, log_frame


def write_raw(root):
    for name, events in EVENTS.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(json.dumps(e) for e in events) + "\n")
    for song in SONGS:
        path = os.path.join(root, song["file_path"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        record = {k: v for k, v in song.items() if k != "file_path"}
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(json.dumps(record))


def test_raw_files_read_like_the_tables(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    write_raw(root)
    log = play_log_from_files(spark, f"{root}/log_data")
    catalog = song_catalog_from_files(spark, f"{root}/song_data")
    assert multiset_diff(log.select(*log_frame(spark).columns).collect(), log_frame(spark).collect()) is None
    assert multiset_diff(catalog.select(*catalog_frame(spark).columns).collect(), catalog_frame(spark).collect()) is None
    fact_files = FX.fact_songplays(log, catalog).collect()
    fact_frames = FX.fact_songplays(log_frame(spark), catalog_frame(spark)).collect()
    assert multiset_diff(fact_files, fact_frames) is None
    assert multiset_diff(D.dim_users(log).collect(), D.dim_users(log_frame(spark)).collect()) is None
    november = play_log_month(spark, root, 2018, 11).collect()
    assert len(november) == 5 and all(r.file_name.startswith("log_data/2018/11/") for r in november)
