"""The arrivals dashboard and post tables on hand-written rows, all made up for the tests."""

import datetime as dt
import tempfile

from starforge.plans.arrivals.analysis import refresh_dashboard
from starforge.plans.posts.wrangle import counters_from_documents, post_stages

FIRST, SECOND, THIRD = (dt.date(2016, 4, d) for d in (1, 2, 3))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_daily_refreshes_in_any_order_equal_a_full_one(spark):
    facts = [(FIRST, dt.date(2016, 4, 5), "NYC", 1), (FIRST, None, "NYC", 1), (FIRST, dt.date(2016, 3, 1), "NYC", 1), (SECOND, dt.date(2016, 4, 2), "XXX", 9), (THIRD, None, "NYC", 1)]
    frame = lambda data: spark.createDataFrame(data, "arrival_date date, departure_date date, port string, travel_mode int")
    ports = spark.createDataFrame([("NYC", "NEW YORK, NY")], "port_code string, port string")
    modes = spark.createDataFrame([(1, "Air")], "mode_id int, mode string")
    refresh = lambda data, root, day=None: refresh_dashboard(frame(data), ports, modes, root, day)
    full = rows(refresh(facts, tempfile.mkdtemp(prefix="full-")))
    assert full == [(FIRST, "NYC", "NEW YORK, NY", 1, "Air", 3, 2, 4.0), (SECOND, "XXX", None, 9, None, 1, 1, 0.0), (THIRD, "NYC", "NEW YORK, NY", 1, "Air", 1, 0, None)]
    root = tempfile.mkdtemp(prefix="daily-")
    for day in (THIRD, FIRST, SECOND, FIRST):
        table = refresh(facts, root, day)
    assert rows(table) == full
    # A day whose arrivals were all withdrawn ends up empty; the others stay.
    assert rows(refresh(facts[:3] + facts[4:], root, SECOND)) == [full[0], full[2]]
    assert rows(refresh(facts[:1], root)) == [(FIRST, "NYC", "NEW YORK, NY", 1, "Air", 1, 1, 4.0)]


def test_posts_keep_all_their_stages(spark):
    archive = spark.createDataFrame(
        [(1, "doggo", "None", "pupper", "None", None, "u"), (2, "None", "None", "None", "None", None, "u"), (3, "None", "floofer", "None", "None", "9.0", "u"), (4, "None", "None", "None", "puppo", None, None),
         (5, None, "None", "None", "puppo", None, "u")],
        "tweet_id long, doggo string, floofer string, pupper string, puppo string, retweeted_status_id string, expanded_urls string").selectExpr("*", "cast(null as string) as in_reply_to_status_id")
    assert rows(post_stages(archive)) == [(1, "doggo"), (1, "pupper"), (2, "None"), (5, "puppo")]


def test_counters_come_from_top_level_fields(spark):
    documents = ['{"user": {"id": 1, "favorite_count": 2}, "favorite_count": 3, "id": 892420643555336193, "more": [1], "retweet_count": 4}',
                 '{"id": 5, "user": {"retweet_count": 6}}']
    assert rows(counters_from_documents(spark.createDataFrame([(d,) for d in documents], "value string"))) == [(5, None, None), (892420643555336193, 4, 3)]
