"""Table specs: source schemas as read, and star tables with key, widths and layout.

A source schema is declared once here and used by every reader, so no job
depends on schema inference.  A ``TableSpec`` drives table creation, loads and
the constraint checks run before a write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

PLAY_LOG_DDL = (
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession BIGINT, "
    "lastName STRING, length DOUBLE, level STRING, location STRING, method STRING, page STRING, "
    "registration DOUBLE, sessionId BIGINT, song STRING, status BIGINT, ts BIGINT, "
    "userAgent STRING, userId STRING"
)
PLAY_LOG_FILE_DDL = PLAY_LOG_DDL + ", file_name STRING"

SONG_CATALOG_DDL = (
    "num_songs BIGINT, artist_id STRING, artist_latitude DOUBLE, artist_longitude DOUBLE, "
    "artist_location STRING, artist_name STRING, song_id STRING, title STRING, duration DOUBLE, "
    "year BIGINT"
)
SONG_CATALOG_FILE_DDL = SONG_CATALOG_DDL + ", file_path STRING"

ARRIVALS_DDL = (
    "cicid DOUBLE, i94yr DOUBLE, i94mon DOUBLE, i94cit DOUBLE, i94res DOUBLE, i94port STRING, "
    "arrdate DOUBLE, i94mode DOUBLE, i94addr STRING, depdate DOUBLE, i94bir DOUBLE, i94visa DOUBLE, "
    "count DOUBLE, dtadfile STRING, visapost STRING, occup STRING, entdepa STRING, entdepd STRING, "
    "entdepu STRING, matflag STRING, biryear DOUBLE, dtaddto STRING, gender STRING, insnum STRING, "
    "airline STRING, admnum DOUBLE, fltno STRING, visatype STRING"
)

CITY_TEMPERATURES_DDL = (
    "dt STRING, AverageTemperature STRING, AverageTemperatureUncertainty STRING, City STRING, "
    "Country STRING, Latitude STRING, Longitude STRING"
)

CITY_DEMOGRAPHICS_DDL = (
    "city STRING, state STRING, median_age STRING, male_population STRING, female_population STRING, "
    "total_population STRING, number_of_veterans STRING, foreign_born STRING, "
    "average_household_size STRING, state_code STRING, race STRING, race_count STRING"
)

AIRPORTS_DDL = (
    "ident STRING, type STRING, name STRING, elevation_ft STRING, continent STRING, "
    "iso_country STRING, iso_region STRING, municipality STRING, gps_code STRING, "
    "iata_code STRING, local_code STRING, coordinates STRING"
)

LABEL_LINES_DDL = "line_no INT, line STRING, file_name STRING"

POST_ARCHIVE_DDL = (
    "tweet_id BIGINT, in_reply_to_status_id STRING, in_reply_to_user_id STRING, timestamp STRING, "
    "source STRING, text STRING, retweeted_status_id STRING, retweeted_status_user_id STRING, "
    "retweeted_status_timestamp STRING, expanded_urls STRING, rating_numerator INT, "
    "rating_denominator INT, name STRING, doggo STRING, floofer STRING, pupper STRING, puppo STRING"
)

IMAGE_PREDICTIONS_DDL = (
    "tweet_id BIGINT, jpg_url STRING, img_num INT, p1 STRING, p1_conf DOUBLE, p1_dog BOOLEAN, "
    "p2 STRING, p2_conf DOUBLE, p2_dog BOOLEAN, p3 STRING, p3_conf DOUBLE, p3_dog BOOLEAN"
)

POST_COUNTERS_DDL = "id BIGINT, retweet_count BIGINT, favorite_count BIGINT, lang STRING, truncated BOOLEAN"

SOURCE_SCHEMAS = {
    "play_log": PLAY_LOG_FILE_DDL,
    "song_catalog": SONG_CATALOG_FILE_DDL,
    "arrivals": ARRIVALS_DDL,
    "city_temperatures": CITY_TEMPERATURES_DDL,
    "city_demographics": CITY_DEMOGRAPHICS_DDL,
    "airports": AIRPORTS_DDL,
    "label_lines": LABEL_LINES_DDL,
    "post_archive": POST_ARCHIVE_DDL,
    "image_predictions": IMAGE_PREDICTIONS_DDL,
    "post_counters": POST_COUNTERS_DDL,
}


def schema_of(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


@dataclass(frozen=True)
class TableSpec:
    """What a star table promises: its columns, key, text widths and file layout."""

    name: str
    ddl: str
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    max_bytes: int = 256
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return schema_of(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SONGS = TableSpec("songs", "song_id STRING, title STRING, artist_id STRING, year INT, duration DOUBLE",
                  key=("song_id",), not_null=("song_id",), partition_by=("year", "artist_id"))
ARTISTS = TableSpec("artists", "artist_id STRING, name STRING, location STRING, latitude DOUBLE, longitude DOUBLE",
                    key=("artist_id",), not_null=("artist_id",))
USERS = TableSpec("users", "user_id INT, first_name STRING, last_name STRING, gender STRING, level STRING",
                  key=("user_id",), not_null=("user_id",))
TIME = TableSpec("time", "start_time TIMESTAMP, hour INT, day INT, week INT, month INT, year INT, weekday INT",
                 key=("start_time",), not_null=("start_time",), partition_by=("year", "month"))
SONGPLAYS = TableSpec(
    "songplays",
    "songplay_id INT, start_time TIMESTAMP, user_id INT, level STRING, song_id STRING, artist_id STRING, "
    "session_id BIGINT, location STRING, user_agent STRING, year INT, month INT",
    key=("songplay_id",), not_null=("songplay_id", "start_time", "user_id"), partition_by=("year", "month"))

LAKE_STAR = (SONGS, ARTISTS, USERS, TIME, SONGPLAYS)
