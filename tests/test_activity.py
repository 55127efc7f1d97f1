"""Hand-written cases of the activity tables; all events are made up for the tests."""

import datetime as dt

from starforge.plans.music.activity import active_users_daily, users_history, weekly_song_chart

DAY = 86_400_000
START = 1_541_376_000_000  # Monday, 5 November 2018, 00:00 UTC
COLUMNS = "page string, userId string, ts long, sessionId long, itemInSession long, song string, artist string, firstName string, lastName string, gender string, level string"


def log(spark, rows):
    """Rows of (userId, ts after START, sessionId, itemInSession, more)."""
    base = dict(page="NextSong", song="S", artist="B", firstName="Ann", lastName=None, gender="F", level="free")
    return spark.createDataFrame([base | dict(userId=u, ts=START + t, sessionId=s, itemInSession=i) | more for u, t, s, i, more in rows], COLUMNS)


def test_returning_to_earlier_values_gives_a_new_version(spark):
    paid, hour = {"level": "paid"}, 3_600_000
    rows = [("7", 0, 1, 0, {}), ("7", 5, 1, 1, {}), ("7", 5, 1, 1, {}), ("7", hour, 1, 2, {}), ("7", hour + 1, 2, 0, paid), ("7", 9 * hour, 2, 1, paid),
            ("7", 9 * hour, 2, 2, {}), ("8", 3, 3, 0, paid), ("", 4, 4, 0, paid), ("7", 6, 1, 3, {"page": "Home", "level": "paid"})]
    at = lambda millis: dt.datetime(2018, 11, 5) + dt.timedelta(milliseconds=millis)
    expected = [(7, 1, "free", at(0), at(hour + 1), False, 3), (7, 2, "paid", at(hour + 1), at(9 * hour), False, 2), (7, 3, "free", at(9 * hour), None, True, 1),
                (8, 1, "paid", at(3), None, True, 1)]
    for chunk in (2, 3_600_000, 10 ** 12):
        found = users_history(log(spark, rows), chunk).selectExpr(
            "user_id", "version", "level", "cast(valid_from as timestamp_ntz)", "cast(valid_to as timestamp_ntz)", "is_current", "plays")
        assert sorted(tuple(r) for r in found.collect()) == expected


def test_days_without_activity_have_a_row(spark):
    rows = [("7", 0, 1, 0, {}), ("7", 5, 1, 1, {"page": "Home"}), ("7", 6 * DAY, 1, 2, {}), ("8", 2 * DAY, 2, 0, {}), ("8", 9 * DAY, 2, 1, {}), ("", 20 * DAY, 3, 0, {}),
            ("9", 14 * DAY, 4, 0, {})]
    found = {(r.day - dt.date(2018, 11, 5)).days: (r.active_users, r.active_users_7d, r.new_users) for r in active_users_daily(log(spark, rows)).collect()}
    active, seven = {0: 1, 2: 1, 6: 1, 9: 1, 14: 1}, [1, 1, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 1, 2]
    assert found == {d: (active.get(d, 0), seven[d], int(d in (0, 2, 14))) for d in range(15)}


def test_previous_ranks_beyond_the_chart_are_known(spark):
    """In the first week songs s0 to s11 have 12 to 1 plays; in the second only s11 and s0 are played, equally often."""
    first = [(str(i % 3), i, song, i, {"song": f"s{song}"}) for song in range(12) for i in range(12 - song)]
    second = [("1", 7 * DAY + i, 100 + i, 0, {"song": song}) for i, song in enumerate(["s11", "s0", "s0", "s11"])]
    rows = weekly_song_chart(log(spark, [*first, *first[:3], *second, ("1", 21 * DAY, 900, 0, {"song": "s0"})])).collect()
    found = {(r.week_start.isoformat(), r.song_title): (r.rank, r.plays, r.listeners, r.previous_rank) for r in rows}
    assert found["2018-11-05", "s0"] == (1, 12, 3, None) and found["2018-11-05", "s9"] == (10, 3, 3, None) and ("2018-11-05", "s10") not in found
    assert found["2018-11-12", "s11"] == (1, 2, 1, 12) and found["2018-11-12", "s0"] == (1, 2, 1, 1) and found["2018-11-26", "s0"] == (1, 1, 1, None)


def test_empty_log(spark):
    assert [f(log(spark, [])).count() for f in (users_history, active_users_daily, weekly_song_chart)] == [0, 0, 0]
