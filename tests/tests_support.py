"""Small made-up music inputs shared by the streaming and raw-file tests."""

import json
import os

from starforge.specs import PLAY_LOG_FILE_DDL, SONG_CATALOG_FILE_DDL

COLUMNS = [f.split(" ")[0] for f in PLAY_LOG_FILE_DDL.split(", ")]

# Made-up listening events: a level change, a late line filed in the next day's
# file, a repeated line, a logged-out event and a play that matches no song.
EVENTS = {
    "log_data/2018/11/2018-11-01-events.json": [
        dict(artist="Band A", auth="Logged In", firstName="Ann", gender="F", itemInSession=0, lastName="Lee",
             length=200.5, level="free", location="X", method="PUT", page="NextSong", registration=1.0,
             sessionId=1, song="Song A", status=200, ts=1541030400000, userAgent="ua", userId="7"),
        dict(artist=None, auth="Logged Out", firstName=None, gender=None, itemInSession=1, lastName=None,
             length=None, level="free", location=None, method="GET", page="Home", registration=None,
             sessionId=2, song=None, status=200, ts=1541030401000, userAgent="ua", userId=""),
    ],
    "log_data/2018/11/2018-11-02-events.json": [
        dict(artist="Band B", auth="Logged In", firstName="Bo", gender="M", itemInSession=0, lastName="Ng",
             length=180.0, level="paid", location="Y", method="PUT", page="NextSong", registration=2.0,
             sessionId=3, song="Song B", status=200, ts=1541116800000, userAgent="ua", userId="8"),
        dict(artist="Band A", auth="Logged In", firstName="Ann", gender="F", itemInSession=1, lastName="Lee",
             length=200.5, level="paid", location="X", method="PUT", page="NextSong", registration=1.0,
             sessionId=1, song="Song A", status=200, ts=1541030460000, userAgent="ua", userId="7"),
        dict(artist="Band A", auth="Logged In", firstName="Ann", gender="F", itemInSession=1, lastName="Lee",
             length=200.5, level="paid", location="X", method="PUT", page="NextSong", registration=1.0,
             sessionId=1, song="Song A", status=200, ts=1541030460000, userAgent="ua", userId="7"),
    ],
    "log_data/2018/12/2018-12-01-events.json": [
        dict(artist="Band C", auth="Logged In", firstName="Ann", gender="F", itemInSession=0, lastName="Lee",
             length=99.0, level="free", location="X", method="PUT", page="NextSong", registration=1.0,
             sessionId=9, song="Unknown Song", status=200, ts=1543622400000, userAgent="ua", userId="7"),
    ],
}
# Made-up catalog rows; the second file repeats the first song under another path.
SONGS = [
    dict(num_songs=1, artist_id="AR1", artist_latitude=None, artist_longitude=None, artist_location="",
         artist_name="Band A", song_id="S1", title="Song A", duration=200.5, year=0, file_path="song_data/A/1.json"),
    dict(num_songs=1, artist_id="AR1", artist_latitude=None, artist_longitude=None, artist_location="",
         artist_name="Band A", song_id="S1", title="Song A", duration=200.5, year=0, file_path="song_data/B/1.json"),
    dict(num_songs=1, artist_id="AR2", artist_latitude=1.5, artist_longitude=2.5, artist_location="Z",
         artist_name="Band B", song_id="S2", title="Song B", duration=180.0, year=2001, file_path="song_data/A/2.json"),
]


def write_files(root, names):
    for name in names:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            for event in EVENTS[name]:
                fh.write(json.dumps(event) + "\n")


def log_frame(spark):
    rows = [dict(e, file_name=name) for name, events in EVENTS.items() for e in events]
    return spark.createDataFrame(rows, PLAY_LOG_FILE_DDL).select(*COLUMNS)


def catalog_frame(spark):
    return spark.createDataFrame(SONGS, SONG_CATALOG_FILE_DDL)


def multiset(rows):
    return sorted((tuple(r) for r in rows), key=repr)
