"""Fixed schemas of the raw inputs and of the star-schema tables.

The raw inputs are read with these schemas and never inferred, so a scan costs no
inference pass and a malformed file cannot change the table's shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The activity log: one record per app action, in the field order of the source files.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.LongType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.DoubleType()),
        T.StructField("sessionId", T.LongType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.StringType()),
    ]
)

# The song catalog: one song with its artist inlined.
SONG_SCHEMA = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_latitude", T.DoubleType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_longitude", T.DoubleType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("num_songs", T.LongType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("year", T.LongType()),
    ]
)

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]
SONG_COLUMNS = [f.name for f in SONG_SCHEMA.fields]

SONGS_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTISTS_COLUMNS = ["artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"]
USERS_COLUMNS = ["userId", "firstName", "lastName", "gender", "level"]
USER_IDENTITY = ["userId", "firstName", "lastName", "gender"]
FACT_TUPLE = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]
SONGPLAYS_COLUMNS = FACT_TUPLE + ["month", "year"]
TIME_COLUMNS = ["time_stamp", "hour", "day", "weekofyear", "month", "year", "weekday"]

SONGS_SCHEMA = T.StructType([SONG_SCHEMA[c] for c in SONGS_COLUMNS])
ARTISTS_SCHEMA = T.StructType([SONG_SCHEMA[c] for c in ARTISTS_COLUMNS])
USERS_SCHEMA = T.StructType([LOG_SCHEMA[c] for c in USERS_COLUMNS])
SONGPLAYS_SCHEMA = T.StructType(
    [
        T.StructField("start_time", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]
)
TIME_SCHEMA = T.StructType(
    [T.StructField("time_stamp", T.TimestampType())]
    + [T.StructField(c, T.IntegerType()) for c in TIME_COLUMNS[1:]]
)

# Names the star schema is documented under, where they differ from the raw field names.
DOCUMENTED_NAMES = {
    "users": {"userId": "user_id", "firstName": "first_name", "lastName": "last_name"},
    "artists": {
        "artist_name": "name",
        "artist_location": "location",
        "artist_latitude": "latitude",
        "artist_longitude": "longitude",
    },
    "time": {"time_stamp": "start_time", "weekofyear": "week"},
}

# Folder names of the five written tables under an output root.
TABLE_DIRS = {
    "songs": "songs_table.parquet",
    "artists": "artists_table.parquet",
    "users": "users_table.parquet",
    "songplays": "songplays_table.parquet",
    "time": "time_table.parquet",
}

# Schemas to read each written table back with (partition columns come back last).
READ_BACK_SCHEMAS = {
    "songs": SONGS_SCHEMA,
    "artists": ARTISTS_SCHEMA,
    "users": USERS_SCHEMA,
    "songplays": SONGPLAYS_SCHEMA,
    "time": TIME_SCHEMA,
}
