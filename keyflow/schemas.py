"""Declared schemas of every topic capture, payload and published record.

Wire names are snake_case, as the producing applications write them.  Every
reader in ``keyflow.sources`` applies one of these schemas instead of
inferring one.
"""

from pyspark.sql import types as T

# Envelope every topic capture starts with.
ENVELOPE = [
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("record_ts", T.TimestampType()),
]


def _topic(*fields: T.StructField) -> T.StructType:
    return T.StructType(ENVELOPE + list(fields))


# Leaderboard topics.
SCORE_EVENT = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])
SCORE_EVENTS = _topic(*SCORE_EVENT.fields)

NAMED_ENTITY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])
PLAYERS = _topic(T.StructField("key", T.StringType()), *NAMED_ENTITY.fields)
PRODUCTS = PLAYERS

ENRICHED = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("game_name", T.StringType()),
    T.StructField("score", T.DoubleType()),
])
HIGH_SCORES = T.ArrayType(ENRICHED)

# Vitals topics.
PULSE_EVENTS = _topic(T.StructField("key", T.StringType()),
                      T.StructField("timestamp", T.StringType()))
BODY_TEMP = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("unit", T.StringType()),
])
BODY_TEMPS = _topic(T.StructField("key", T.StringType()), *BODY_TEMP.fields)

# Digital-twin topics.
TURBINE_STATE = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("wind_speed_mph", T.DoubleType()),
    T.StructField("power", T.StringType()),
    T.StructField("type", T.StringType()),
])
TURBINE_STATES = _topic(T.StructField("key", T.StringType()), *TURBINE_STATE.fields)

# Entity sentiment topics.
TWEETS = _topic(T.StructField("key", T.BinaryType()),
                T.StructField("value", T.StringType()))
TWEET = T.StructType([
    T.StructField("created_at", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweet", T.BooleanType()),
    T.StructField("text", T.StringType()),
])
ENTITY_SENTIMENT = T.StructType([
    T.StructField("created_at", T.LongType(), False),
    T.StructField("id", T.LongType(), False),
    T.StructField("entity", T.StringType(), False),
    T.StructField("text", T.StringType(), False),
    T.StructField("sentiment_score", T.DoubleType(), False),
    T.StructField("sentiment_magnitude", T.DoubleType(), False),
    T.StructField("salience", T.DoubleType(), False),
])

# Change records.
SEASON_LENGTH = T.StructType([
    T.StructField("season_id", T.IntegerType()),
    T.StructField("episode_count", T.IntegerType()),
])
PRODUCTION_CHANGE = T.StructType([
    T.StructField("rowkey", T.StringType()),
    T.StructField("uuid", T.LongType()),
    T.StructField("title_id", T.LongType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("before", SEASON_LENGTH),
    T.StructField("after", SEASON_LENGTH),
    T.StructField("created_at", T.StringType()),
])
PRODUCTION_CHANGES = _topic(*PRODUCTION_CHANGE.fields)

# Database table.
TITLES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
])

#: Schema of each topic capture, by table name.
TOPICS = {
    "score_events": SCORE_EVENTS,
    "players": PLAYERS,
    "products": PRODUCTS,
    "pulse_events": PULSE_EVENTS,
    "body_temps": BODY_TEMPS,
    "reported_states": TURBINE_STATES,
    "desired_states": TURBINE_STATES,
    "tweets": TWEETS,
    "production_changes": PRODUCTION_CHANGES,
    "titles": TITLES,
}
