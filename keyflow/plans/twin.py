"""Digital twins of wind turbines: desired and reported state per device.

Reported states and desired-state commands are merged in arrival order.  A
running turbine that reports high wind is followed by a generated shutdown
command.  Each record overwrites the slot its type names, and the whole twin
is published after every input.  A device whose reported state is seven
days old at a five-minute sweep is deleted and starts again empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.time import parse_iso_instant, utc_date, whole_days_between
from keyflow.operators.event_time import ROWS_PER_CHUNK
from keyflow.operators.prefix import (LONGEST_CHUNK_SECONDS, busiest_group_seconds, running_last, time_bucket,
                                       with_position)
from keyflow.operators.serving import read_keys, store_by_key
from keyflow.operators.state import emit_with_command, slot_state, sweep_after, version_expiry
from keyflow.sources.json_codec import encode_json
from keyflow.schemas import TURBINE_STATE
from keyflow.session import new_work_path
from keyflow.sources.publish import publish, read_published
from keyflow.sources.topics import distinct_records, load

#: Wind speed (mph) above which a running turbine is shut down.
HIGH_WIND_MPH = 65.0
#: A device is deleted once its reported state is this old (7 days) ...
MAX_AGE_MS = 604_800_000
#: ... at a sweep that runs every five minutes.
SWEEP_SECONDS = 300
CHUNK_SECONDS = 3600

VALID_TYPES = ["REPORTED", "DESIRED"]
VALID_POWER = ["ON", "OFF"]
ORDER = ["record_ts", "_src", "partition", "offset", "pos"]
STATE_FIELDS = ["timestamp", "wind_speed_mph", "power", "type"]


def _in(col: str, values: Sequence[str]) -> Column:
    return F.coalesce(F.col(col).isin(list(values)), F.lit(False))


def turbine_records(reported: DataFrame, desired: DataFrame | None = None) -> DataFrame:
    """Both topics as one table with ``source``, arrival rank and a ``reject`` reason."""
    tagged = reported.withColumns({"source": F.lit("reported"), "_src": F.lit(0)})
    if desired is not None:
        tagged = tagged.unionByName(
            desired.withColumns({"source": F.lit("desired"), "_src": F.lit(1)}))
    parsed = parse_iso_instant("timestamp")
    reject = (F.when(~_in("type", VALID_TYPES), "bad_type")
              .when(parsed.isNull(), "bad_timestamp"))
    return tagged.withColumns({
        "event_time": parsed,
        "power": F.when(_in("power", VALID_POWER), F.col("power")),
        "reject": reject,
    })


def reject_turbines(records: DataFrame) -> DataFrame:
    """Records the twin cannot process, with reasons."""
    return (records.where(F.col("reject").isNotNull())
            .select("source", "partition", "offset", F.col("reject").alias("reason")))


def high_wind(wind: str = "wind_speed_mph", limit: float = HIGH_WIND_MPH) -> Column:
    """Wind (missing as 0) strictly above ``limit``; NaN never is."""
    w = F.coalesce(F.col(wind), F.lit(0.0))
    return ~F.isnan(w) & (w > F.lit(limit))


def shutdown_rule() -> Column:
    """A reported state of a running turbine in high wind."""
    return (F.col("source") == "reported") & (F.col("power") == "ON") & high_wind()


def with_commands(records: DataFrame) -> DataFrame:
    """Valid records, each high-wind report followed by its shutdown command."""
    valid = records.where(F.col("reject").isNull())
    return emit_with_command(valid, shutdown_rule(),
                             {"power": F.lit("OFF"), "type": F.lit("DESIRED")})


def slot_value() -> Column:
    """What a record writes into its slot: wind defaults to 0.0."""
    return F.struct(F.col("timestamp"),
                    F.coalesce(F.col("wind_speed_mph"), F.lit(0.0)).alias("wind_speed_mph"),
                    F.col("power"), F.col("type"))


def twin_changelog(events: DataFrame, chunk_seconds: int = CHUNK_SECONDS, *,
                   keep: Sequence[str] = ()) -> DataFrame:
    """The whole twin after every record and command (no expiry)."""
    state = slot_state(events, "key", ORDER, F.col("type"),
                       {"desired": "DESIRED", "reported": "REPORTED"}, slot_value(),
                       time_bucket("record_ts", chunk_seconds))
    return state.select("source", "partition", "offset", "pos", "key", "desired", "reported", *keep)


def live_changelog(events: DataFrame, chunk_seconds: int = CHUNK_SECONDS, *, keep: Sequence[str] = ()) -> DataFrame:
    """The twin after every record and command; a device that was deleted before one starts again empty.

    ``deleted_at`` is the device's last deletion before the record.  Where
    ``events`` bring a ``deleted_at`` of their own, it counts too, so the last
    write of each slot can stand for all records before it.
    """
    bucket = time_bucket("record_ts", chunk_seconds)
    reported = F.col("type") == "REPORTED"
    rows = running_last(events, ["key"], ORDER, {"_before": F.when(reported, F.struct("record_ts", "event_time"))},
                        bucket, include_current=False)
    swept = first_sweep("_before.record_ts", "_before.event_time")
    known = F.col("deleted_at") if "deleted_at" in events.columns else F.lit(None).cast("timestamp")
    # A record that arrives exactly at a sweep is applied before it.
    rows = rows.withColumn("_gone", F.greatest(known, F.when(swept < F.col("record_ts"), swept))).drop("deleted_at")
    write = F.struct(slot_value().alias("value"), F.col("record_ts").alias("at"))
    state = running_last(rows, ["key"], ORDER, {"desired": F.when(~reported, write), "reported": F.when(reported, write),
                                                "deleted_at": F.col("_gone")}, bucket)

    def held(slot: str) -> Column:
        kept = F.col("deleted_at").isNull() | (F.col(f"{slot}.at") > F.col("deleted_at"))
        return F.when(kept, F.col(f"{slot}.value")).alias(slot)

    return state.select("source", "partition", "offset", "pos", "key", held("desired"), held("reported"),
                        "deleted_at", *keep)


def first_sweep(arrival: str, reported_time: str) -> Column:
    """The sweep that deletes a device unless it reports again before."""
    due = F.col(reported_time) + F.expr(f"INTERVAL {MAX_AGE_MS} MILLISECONDS")
    return sweep_after(F.greatest(F.col(arrival), due), SWEEP_SECONDS)


def expiries(events: DataFrame, as_of: Column, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Every deletion by the age rule: ``key, swept_at, reported_time, age_days``.

    Each reported-slot write is a version; the next write of the same key is
    found with a reverse chunked scan, and the version's sweep time follows
    from its arrival, its reported time and that next arrival.
    """
    versions = events.where(F.col("type") == "REPORTED")
    with_next = running_last(versions, ["key"], ORDER, {"_next_wall": F.col("record_ts")},
                             time_bucket("record_ts", chunk_seconds),
                             include_current=False, descending=True)
    swept = version_expiry(with_next, wall="record_ts", slot_time="event_time",
                           next_wall="_next_wall", max_age_ms=MAX_AGE_MS,
                           period_seconds=SWEEP_SECONDS, as_of=as_of)
    return (swept.where(F.col("swept_at").isNotNull())
            .select("key", "swept_at", F.col("event_time").alias("reported_time"),
                    whole_days_between("swept_at", "event_time").alias("age_days")))


def twin_table(events: DataFrame, as_of: Column, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Every device after the sweep at ``as_of``: ``key, desired, reported, expired_at``.

    ``expired_at`` is the last deletion of a device that holds no state since.
    ``events`` may be what :func:`folded` made of them.

    One aggregate per key: the last write of each slot, kept only when it
    arrived after the key's last deletion.  Spark pre-aggregates it
    map-side, so a device with a large share of the records costs no more
    than one partial row per task.
    """
    gone = expiries(events, as_of, chunk_seconds).select(
        "key", F.col("swept_at").alias("_deleted"))
    order = F.struct(*[F.col(c) for c in ORDER])
    known = F.col("deleted_at") if "deleted_at" in events.columns else F.lit(None).cast("timestamp")
    rows = events.select("key", "type", "record_ts", order.alias("_ord"),
                         slot_value().alias("_v"), known.alias("_deleted"))
    marks = gone.select("key", F.lit(None).cast("string").alias("type"),
                        F.lit(None).cast("timestamp").alias("record_ts"),
                        F.lit(None).cast(rows.schema["_ord"].dataType).alias("_ord"),
                        F.lit(None).cast(rows.schema["_v"].dataType).alias("_v"), "_deleted")
    both = rows.unionByName(marks)

    def last_write(slot: str) -> Column:
        is_slot = F.col("type") == slot
        return F.max_by(F.when(is_slot, F.struct(F.col("_v").alias("v"),
                                                 F.col("record_ts").alias("w"))),
                        F.when(is_slot, F.col("_ord")))

    per_key = both.groupBy("key").agg(last_write("DESIRED").alias("_d"),
                                      last_write("REPORTED").alias("_r"),
                                      F.max("_deleted").alias("_last_deleted"))

    def live(c: str) -> Column:
        after = F.col("_last_deleted").isNull() | (F.col(f"{c}.w") > F.col("_last_deleted"))
        return F.when(after, F.col(f"{c}.v"))

    out = per_key.select("key", live("_d").alias("desired"), live("_r").alias("reported"), "_last_deleted")
    empty = F.col("desired").isNull() & F.col("reported").isNull()
    return out.select("key", "desired", "reported", F.when(empty, F.col("_last_deleted")).alias("expired_at"))


def folded(events: DataFrame, until: Column, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """The few events that :func:`twin_table` still needs once all that arrived before ``until`` are known.

    Of those, each device keeps the last write of each slot, and in
    ``deleted_at`` its last deletion that no later record can undo.  Later
    events stay as they are.
    """
    if "deleted_at" not in events.columns:
        events = events.withColumn("deleted_at", F.lit(None).cast("timestamp"))
    known = events.where(F.col("record_ts") < until)
    # As of the epoch only those reports expire that a known later one follows too late.
    gone = (expiries(known, F.timestamp_seconds(F.lit(0)), chunk_seconds)
            .groupBy("key").agg(F.max("swept_at").alias("_gone")))
    last = F.max_by(F.struct(*[c for c in events.columns if c != "deleted_at"]), F.struct(*ORDER))
    writes = known.groupBy("key", "type").agg(last.alias("last"), F.max("deleted_at").alias("deleted_at"))
    kept = (writes.join(gone, "key", "left")
            .select("last.*", F.greatest("deleted_at", "_gone").alias("deleted_at")))
    return kept.unionByName(events.where(F.col("record_ts") >= until))


def twins_as_of(events: DataFrame, as_of: Column, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Twins held after the sweep at ``as_of``: ``key, desired, reported``."""
    return twin_table(events, as_of, chunk_seconds).where("expired_at IS NULL").drop("expired_at")


def encode_twins(changes: DataFrame) -> DataFrame:
    """Twin updates as device-keyed JSON."""
    return encode_json(changes, F.col("key"), ["desired", "reported"],
                       keep=["source", "partition", "offset", "pos"])


# --- queries over a folder of captures ---------------------------------------

def _records(spark: SparkSession, folder: str) -> DataFrame:
    return turbine_records(load(spark, folder, "reported_states"),
                           load(spark, folder, "desired_states"))


def clock_after_records(spark: SparkSession, folder: str) -> Column:
    """A sweep clock just after every record (1 ms after the last arrival)."""
    last = _records(spark, folder).agg(F.max("record_ts").alias("m")).first()["m"]
    return F.lit(last) + F.expr("INTERVAL 1 MILLISECOND")


def device_chunk_seconds(events: DataFrame) -> int:
    """Chunk width for the per-device scans: about ``ROWS_PER_CHUNK`` records
    of the busiest device per chunk."""
    return busiest_group_seconds(events, "key", "record_ts", ROWS_PER_CHUNK, LONGEST_CHUNK_SECONDS)


def stream_chunk_seconds(events: DataFrame) -> int:
    """Chunk width for numbering the whole stream: about ``ROWS_PER_CHUNK``
    records of all devices together per chunk."""
    return busiest_group_seconds(events.withColumn("_all", F.lit(0)), "_all", "record_ts",
                                 ROWS_PER_CHUNK, CHUNK_SECONDS)


def digital_twin_job(spark: SparkSession, folder: str) -> DataFrame:
    """Twins held just after the last record arrived."""
    events = with_commands(_records(spark, folder))
    return twins_as_of(events, clock_after_records(spark, folder), device_chunk_seconds(events))


#: Devices served by the lookup query: the busiest device and an unknown one.
LOOKUP_KEYS = ["500003", "no-such-device"]


def twin_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Current twins of the requested devices (expired and unknown give no rows), from the stored twins."""
    path = new_work_path(spark, "twins")
    store_by_key(digital_twin_job(spark, folder), "key", path)
    return read_keys(spark, path, "key", LOOKUP_KEYS)


def twin_state_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The twin after every record and command."""
    events = with_commands(_records(spark, folder))
    return twin_changelog(events, device_chunk_seconds(events))


def power_drift(events: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Per device, how long its desired and reported power differed, and whether they do now.

    A state holds until the device's next record, the last one until the last
    record of all devices.  Unknown power on either side is no drift.
    """
    bucket = time_bucket("record_ts", chunk_seconds)
    state = slot_state(events, "key", ORDER, F.col("type"), {"desired": "DESIRED", "reported": "REPORTED"},
                       slot_value(), bucket)
    held = running_last(state, ["key"], ORDER, {"_until": F.col("record_ts")}, bucket,
                        include_current=False, descending=True)
    end = F.lit(events.agg(F.max("record_ts")).first()[0]).cast("timestamp")
    drifts = F.coalesce(F.col("desired.power") != F.col("reported.power"), F.lit(False))
    micros = F.unix_micros(F.coalesce("_until", end)) - F.unix_micros("record_ts")
    return held.groupBy("key").agg(
        (F.sum(F.when(drifts, micros).otherwise(0)) / 1e6).alias("drift_seconds"),
        F.max_by(drifts, F.struct(*ORDER)).alias("drifting"))


def twin_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Turbines that don't follow their commands: ``key, drift_seconds, drifting``."""
    events = with_commands(_records(spark, folder))
    return power_drift(events, device_chunk_seconds(events))


def daily_shutdowns(commands: DataFrame) -> DataFrame:
    """Shutdown commands per turbine and UTC day, with the strongest wind."""
    return (commands.groupBy("key", utc_date("event_time").alias("day"))
            .agg(F.count("*").alias("shutdowns"),
                 F.max("wind_speed_mph").alias("max_wind_speed_mph")))


def shutdowns_per_device_day(spark: SparkSession, folder: str) -> DataFrame:
    """How often each turbine was shut down for high wind, per day."""
    reported = turbine_records(load(spark, folder, "reported_states"))
    return daily_shutdowns(with_commands(reported).where(F.col("pos") == 1))


def high_wind_shutdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Shutdown commands for running turbines reporting high wind."""
    reported = turbine_records(load(spark, folder, "reported_states"))
    commands = with_commands(reported).where(F.col("pos") == 1)
    return commands.select("partition", "offset", "key", "timestamp", "wind_speed_mph",
                           "power", "type")


def run_shutdown_publish_job(spark: SparkSession, folder: str, topic: str) -> int:
    """Append the shutdown commands that ``topic`` lacks, behind the desired states; returns how many."""
    return publish(high_wind_shutdowns(spark, folder), topic, STATE_FIELDS, load(spark, folder, "desired_states"))


def shutdown_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """The desired-state topic after all shutdown commands have been published to it."""
    topic = new_work_path(spark, "desired-commands")
    run_shutdown_publish_job(spark, folder, topic)
    columns = ["partition", "offset", "key", *STATE_FIELDS]
    commands = read_published(spark, topic, TURBINE_STATE).select(*columns, F.lit(True).alias("command"))
    older = distinct_records(load(spark, folder, "desired_states"))
    return older.select(*columns, F.lit(False).alias("command")).unionByName(commands)


def turbine_state_union(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records and commands in one ordered stream with a 1-based ``seq``."""
    events = with_commands(_records(spark, folder))
    ordered = with_position(events, ORDER, time_bucket("record_ts", stream_chunk_seconds(events)))
    return ordered.select("seq", "source", "partition", "offset", "pos", "key", "timestamp",
                          "wind_speed_mph", "power", "type")


def twin_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Deletions by the seven-day rule, up to just after the last record."""
    events = with_commands(_records(spark, folder))
    return expiries(events, clock_after_records(spark, folder), device_chunk_seconds(events))


def turbine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Turbine records set aside, with reasons."""
    return reject_turbines(_records(spark, folder))


# --- SQL (DuckDB) stating what the queries return ------------------------------

_EVENTS_CTE = """
WITH recs AS (
  SELECT 'reported' AS source, 0 AS src, * FROM reported_states
  UNION ALL SELECT 'desired', 1, * FROM desired_states),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp,
              '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})')
            THEN epoch_ms(TRY_CAST(timestamp AS TIMESTAMPTZ)) END AS et_ms,
         CASE WHEN type IS NULL OR type NOT IN ('REPORTED', 'DESIRED') THEN 'bad_type'
              WHEN timestamp IS NULL OR NOT regexp_full_match(timestamp,
              '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})')
              OR TRY_CAST(timestamp AS TIMESTAMPTZ) IS NULL THEN 'bad_timestamp' END AS reject
  FROM recs),
valid AS (
  SELECT source, src, partition, "offset", epoch_us(record_ts) AS w, key, timestamp,
         wind_speed_mph, CASE WHEN power IN ('ON', 'OFF') THEN power END AS power, type, et_ms
  FROM parsed WHERE reject IS NULL),
events AS (
  SELECT *, 0 AS pos FROM valid
  UNION ALL
  SELECT source, src, partition, "offset", w, key, timestamp, wind_speed_mph, 'OFF', 'DESIRED',
         et_ms, 1
  FROM valid
  WHERE source = 'reported' AND power = 'ON' AND NOT isnan(coalesce(wind_speed_mph, 0))
    AND coalesce(wind_speed_mph, 0) > 65),
slots AS (
  SELECT *, {'timestamp': timestamp, 'wind_speed_mph': coalesce(wind_speed_mph, 0.0),
             'power': power, 'type': type} AS v
  FROM events),
clock AS (SELECT max(epoch_us(record_ts)) + 1000 AS as_of FROM recs),
versions AS (
  SELECT key, w, et_ms * 1000 AS rt,
         lead(w) OVER (PARTITION BY key ORDER BY w, src, partition, "offset", pos) AS next_w
  FROM slots WHERE type = 'REPORTED'),
swept AS (
  SELECT key, rt, next_w, as_of, rt + 604800000000 AS due,
         CAST(ceil(greatest(w, rt + 604800000000) / 300000000.0) AS BIGINT) * 300000000 AS first_sweep
  FROM versions, clock),
expired AS (
  SELECT key, rt, CASE WHEN next_w IS NOT NULL THEN
                         CASE WHEN first_sweep < next_w THEN first_sweep END
                       WHEN first_sweep <= as_of THEN first_sweep
                       WHEN due <= as_of THEN as_of END AS swept_at
  FROM swept)"""

TURBINE_REJECTS_SQL = _EVENTS_CTE + """
SELECT source, partition, "offset", reject AS reason FROM parsed WHERE reject IS NOT NULL"""

HIGH_WIND_SHUTDOWNS_SQL = _EVENTS_CTE + """
SELECT partition, "offset", key, timestamp, wind_speed_mph, power, type
FROM events WHERE pos = 1"""

SHUTDOWN_PUBLISH_SQL = _EVENTS_CTE + """,
older AS (SELECT DISTINCT ON (partition, "offset") * FROM desired_states)
SELECT partition, "offset", key, timestamp, wind_speed_mph, power, type, false AS command FROM older
UNION ALL
SELECT partition, coalesce((SELECT max("offset") FROM older o WHERE o.partition = e.partition), -1)
         + row_number() OVER (PARTITION BY partition ORDER BY "offset"),
       key, timestamp, wind_speed_mph, power, type, true
FROM events e WHERE pos = 1"""

TURBINE_STATE_UNION_SQL = _EVENTS_CTE + """
SELECT row_number() OVER (ORDER BY w, src, partition, "offset", pos) AS seq, source, partition,
       "offset", pos, key, timestamp, wind_speed_mph, power, type
FROM events"""

TWIN_STATE_CHANGELOG_SQL = _EVENTS_CTE + """
SELECT source, partition, "offset", pos, key,
       last_value(CASE WHEN type = 'DESIRED' THEN v END IGNORE NULLS) OVER running AS desired,
       last_value(CASE WHEN type = 'REPORTED' THEN v END IGNORE NULLS) OVER running AS reported
FROM slots
WINDOW running AS (PARTITION BY key ORDER BY w, src, partition, "offset", pos
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

TWIN_DRIFT_SQL = _EVENTS_CTE + """,
states AS (
  SELECT key, w, lead(w) OVER arrival AS next_w, max(w) OVER () AS last_w,
         last_value(CASE WHEN type = 'DESIRED' THEN v END IGNORE NULLS) OVER running AS desired,
         last_value(CASE WHEN type = 'REPORTED' THEN v END IGNORE NULLS) OVER running AS reported
  FROM slots
  WINDOW arrival AS (PARTITION BY key ORDER BY w, src, partition, "offset", pos),
         running AS (PARTITION BY key ORDER BY w, src, partition, "offset", pos
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
drifts AS (
  SELECT *, coalesce(desired.power <> reported.power, false) AS apart FROM states)
SELECT key, sum(CASE WHEN apart THEN coalesce(next_w, last_w) - w ELSE 0 END) / 1e6 AS drift_seconds,
       bool_or(next_w IS NULL AND apart) AS drifting
FROM drifts GROUP BY key"""

TWIN_EXPIRY_SQL = _EVENTS_CTE + """
SELECT key, make_timestamp(swept_at) AS swept_at, make_timestamp(rt) AS reported_time,
       CAST(floor((swept_at - rt) / 86400000000.0) AS BIGINT) AS age_days
FROM expired WHERE swept_at IS NOT NULL"""

_TWINS_CTE = _EVENTS_CTE + """,
last_gone AS (SELECT key, max(swept_at) AS gone FROM expired GROUP BY key),
live AS (
  SELECT s.* FROM slots s LEFT JOIN last_gone g USING (key)
  WHERE g.gone IS NULL OR s.w > g.gone),
twins AS (
  SELECT key,
         arg_max(v, (w, src, partition, "offset", pos)) FILTER (WHERE type = 'DESIRED') AS desired,
         arg_max(v, (w, src, partition, "offset", pos)) FILTER (WHERE type = 'REPORTED')
           AS reported
  FROM live GROUP BY key)"""

DIGITAL_TWIN_JOB_SQL = _TWINS_CTE + """
SELECT key, desired, reported FROM twins"""

TWIN_TABLE_SQL = _TWINS_CTE + """
SELECT k.key, t.desired, t.reported, CASE WHEN t.key IS NULL THEN make_timestamp(g.gone) END AS expired_at
FROM (SELECT DISTINCT key FROM slots) k LEFT JOIN twins t USING (key) LEFT JOIN last_gone g USING (key)"""

TWIN_LOOKUP_SQL = _TWINS_CTE + """
SELECT key, desired, reported FROM twins WHERE key IN ('500003', 'no-such-device')"""

SHUTDOWNS_PER_DEVICE_DAY_SQL = """
SELECT key, CAST(TRY_CAST(timestamp AS TIMESTAMPTZ) AS DATE) AS day, count(*) AS shutdowns,
       max(wind_speed_mph) AS max_wind_speed_mph
FROM (""" + HIGH_WIND_SHUTDOWNS_SQL + """) c
GROUP BY 1, 2"""
