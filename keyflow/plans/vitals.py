"""Patient vitals: per-minute pulse counts with late-data grace, fever alerts.

Pulses are timed from their payload (falling back to partition time),
counted per patient and one-minute window under a five-second grace rule,
and windows with at least 100 beats that have closed are paired with fever
readings of the same patient within sixty seconds of the window's latest
beat.  Counts, open windows included, are also served to range queries.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.time import utc_date, utc_text
from keyflow.operators.event_time import ROWS_PER_CHUNK, offset_chunk_width, with_event_time
from keyflow.operators.joins import interval_join
from keyflow.operators.prefix import running_last, time_bucket
from keyflow.operators.windows import mark_late, window_counts
from keyflow.session import new_work_path
from keyflow.sources.json_codec import encode_json
from keyflow.sources.topics import distinct_records, load

WINDOW_SECONDS = 60
GRACE_SECONDS = 5
#: Beats per minute at or above which a closed window counts as a high rate.
HIGH_PULSE = 100
#: Body temperature (read as Fahrenheit; the unit is not checked) above which
#: a reading is a fever.
FEVER_ABOVE = 100.4
#: Largest gap between a window's latest beat and a reading, both ways.
JOIN_WITHIN_MS = 60_000
#: Alerts whose windows start at most this far apart belong to one episode.
EPISODE_GAP_SECONDS = 300
#: Chunk of the ordered scans over alert windows, of which a patient has one a minute at most.
EPISODE_CHUNK_SECONDS = 30 * 86_400


# --- timing and validation ----------------------------------------------------

def timed_pulses(pulses: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Distinct pulse records with event time, fallback flag and stream time.

    The chunk width only sizes tasks, so it is measured on the raw topic
    (redelivered copies barely change it) and the de-duplication shuffle
    is not run a second time just to size chunks.
    """
    return with_event_time(distinct_records(pulses),
                           chunk_width=offset_chunk_width(pulses, rows_per_chunk))


def timed_temps(temps: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Distinct temperature records with event time."""
    return with_event_time(distinct_records(temps),
                           chunk_width=offset_chunk_width(temps, rows_per_chunk))


def reject_vitals(timed_pulse: DataFrame, timed_temp: DataFrame) -> DataFrame:
    """Records the alert job cannot process, from both topics, with reasons."""
    pulse = timed_pulse.select(F.lit("pulse").alias("source"), "partition", "offset",
                               F.col("time_reject").alias("reason"))
    temp_reason = F.coalesce(F.col("time_reject"),
                             F.when(F.col("temperature").isNull(), "null_temperature"))
    temp = timed_temp.select(F.lit("temp").alias("source"), "partition", "offset",
                             temp_reason.alias("reason"))
    return pulse.unionByName(temp).where(F.col("reason").isNotNull())


# --- windows ------------------------------------------------------------------

def pulse_counts(timed_pulse: DataFrame) -> DataFrame:
    """Counts per (key, minute window), open windows included, with ``closed``."""
    return window_counts(timed_pulse, ["key"], size_seconds=WINDOW_SECONDS,
                         grace_seconds=GRACE_SECONDS)


def closed_windows(counts: DataFrame) -> DataFrame:
    """Final counts of windows that have closed."""
    return counts.where(F.col("closed")).drop("closed")


def high_windows(counts: DataFrame, threshold: int = HIGH_PULSE) -> DataFrame:
    """Closed windows with at least ``threshold`` beats, timed at the latest beat."""
    return (closed_windows(counts).where(F.col("count") >= threshold)
            .select("key", "window_start", F.col("count").cast("int").alias("heart_rate"),
                    F.col("latest_pulse").alias("event_time")))


def fevers(timed_temp: DataFrame, above: float = FEVER_ABOVE) -> DataFrame:
    """Timed readings above ``above`` (the unit is not checked; NaN is no fever)."""
    return timed_temp.where(F.col("event_time").isNotNull() & (F.col("temperature") > above)
                            & ~F.isnan("temperature"))


def pair_with_readings(windows: DataFrame, readings: DataFrame) -> DataFrame:
    """Windows (timed by ``event_time``) paired with same-patient readings nearby."""
    right = readings.select(
        F.col("key").alias("temp_key"), F.col("partition").alias("temp_partition"),
        F.col("offset").alias("temp_offset"), F.col("event_time").alias("temp_time"),
        "timestamp", "temperature", "unit")
    return interval_join(windows, right, "key", "temp_key", "event_time", "temp_time",
                         JOIN_WITHIN_MS)


def alerts(timed_pulse: DataFrame, timed_temp: DataFrame) -> DataFrame:
    """One alert per (high window, fever) pair."""
    pairs = pair_with_readings(high_windows(pulse_counts(timed_pulse)), fevers(timed_temp))
    return pairs.select("key", "window_start", "heart_rate", "temp_partition", "temp_offset",
                        F.struct("timestamp", "temperature", "unit").alias("body_temp"))


def encode_alerts(alert_rows: DataFrame) -> DataFrame:
    """Alerts as patient-keyed JSON: heart rate and the full reading."""
    return encode_json(alert_rows, F.col("key"), ["heart_rate", "body_temp"],
                       keep=["window_start", "temp_partition", "temp_offset"])


def run_vital_alerts_job(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Run the job over a folder of captures and write its outputs.

    Writes ``rejects``, ``closed_windows`` (the intermediate table, Parquet
    partitioned by date), ``counts`` (open windows too, for range queries)
    and ``alerts`` (keyed JSON lines).
    """
    pulses = timed_pulses(load(spark, folder, "pulse_events"))
    temps = timed_temps(load(spark, folder, "body_temps"))
    paths = {n: f"{out}/{n}" for n in ("rejects", "closed_windows", "counts", "alerts")}
    reject_vitals(pulses, temps).write.mode("overwrite").parquet(paths["rejects"])
    counts = pulse_counts(pulses)
    write_counts(counts, paths["counts"])
    write_counts(closed_windows(counts), paths["closed_windows"])
    (encode_alerts(alerts(pulses, temps)).select("key", F.col("json").alias("value"))
     .write.mode("overwrite").json(paths["alerts"]))
    return paths


def write_counts(counts: DataFrame, path: str) -> None:
    """Store window counts partitioned by the window's UTC date, for range pruning."""
    (counts.withColumn("window_date", utc_date("window_start"))
     .write.mode("overwrite").partitionBy("window_date").parquet(path))


def read_count_range(spark: SparkSession, path: str, lo: datetime, hi: datetime) -> DataFrame:
    """Stored counts whose window starts in ``[lo, hi]``, reading only those dates."""
    counts = spark.read.parquet(path)
    return counts.where(
        F.col("window_date").between(F.lit(lo.date()), F.lit(hi.date()))
        & F.col("window_start").between(F.lit(lo), F.lit(hi)))


def range_view(counts: DataFrame, lo: datetime, hi: datetime) -> DataFrame:
    """Windows starting in ``[lo, hi]`` as ``key, start, end, count`` (UTC text)."""
    return (counts.where(F.col("window_start").between(F.lit(lo), F.lit(hi)))
            .select("key", utc_text("window_start").alias("start"),
                    utc_text("window_end").alias("end"), "count"))


def key_range_view(counts: DataFrame, key: str, lo: datetime, hi: datetime) -> DataFrame:
    """One key's windows starting in ``[lo, hi]``: ``timestamp, count`` by start."""
    return (counts.where((F.col("key") == key)
                         & F.col("window_start").between(F.lit(lo), F.lit(hi)))
            .orderBy("window_start")
            .select(utc_text("window_start").alias("timestamp"), "count"))


# --- queries over a folder of captures ---------------------------------------

def _pulses(spark, folder):
    return timed_pulses(load(spark, folder, "pulse_events"))


def _temps(spark, folder):
    return timed_temps(load(spark, folder, "body_temps"))


def vital_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts: closed high-rate windows paired with nearby fevers."""
    return alerts(_pulses(spark, folder), _temps(spark, folder))


#: Body temperature in Celsius above which a reading marked ``C`` is a fever.
FEVER_ABOVE_CELSIUS = 38.0


def missed(timed_pulse: DataFrame, timed_temp: DataFrame) -> DataFrame:
    """Alerts that late pulses or fevers in Celsius would have raised, and the job didn't.

    ``heart_rate`` counts a closed window's late pulses too, ``live_rate`` leaves them out.
    """
    marked = mark_late(timed_pulse.where("event_time IS NOT NULL"), WINDOW_SECONDS, GRACE_SECONDS)
    over = F.col("window_end") + F.make_dt_interval(secs=F.lit(GRACE_SECONDS)) <= F.col("final_stream_time")
    full = (marked.groupBy("key", "window_start").agg(
        F.count("*").cast("int").alias("heart_rate"), F.count_if(~F.col("late")).cast("int").alias("live_rate"),
        F.max("event_time").alias("event_time"), F.max(over).alias("closed"))
            .where((F.col("heart_rate") >= HIGH_PULSE) & F.col("closed")).drop("closed"))
    celsius = F.coalesce(F.lower(F.trim("unit")) == "c", F.lit(False))
    hot = timed_temp.where(F.col("event_time").isNotNull() & ~F.isnan("temperature") & (
        F.col("temperature") > F.when(celsius, FEVER_ABOVE_CELSIUS).otherwise(FEVER_ABOVE)))
    alert = ["key", "window_start", "temp_partition", "temp_offset"]
    return (pair_with_readings(full, hot).join(alerts(timed_pulse, timed_temp).select(alert), alert, "left_anti")
            .select(*alert, "heart_rate", "live_rate", "temperature", "unit"))


def missed_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts that the ward should have had."""
    return missed(_pulses(spark, folder), _temps(spark, folder))


def episodes(alert_rows: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """Alerts of a patient whose windows start at most ``gap_seconds`` apart, as one row.

    Alerts are reduced to one row per window first.  Both ordered steps, the
    gap to the window before and the start carried along an episode, run in
    chunks of time, so a patient with many alerts is spread over tasks.
    """
    per_window = alert_rows.groupBy("key", "window_start").agg(
        F.count("*").alias("alerts"), F.max("heart_rate").alias("heart_rate"),
        F.max("body_temp.temperature").alias("temperature"))
    chunk = time_bucket("window_start", EPISODE_CHUNK_SECONDS)
    order = ["window_start"]
    before = running_last(per_window, ["key"], order, {"_before": F.col("window_start")}, chunk,
                          include_current=False)
    close = F.unix_micros("window_start") - F.unix_micros("_before") <= gap_seconds * 1_000_000
    starts = F.when(F.col("_before").isNull() | ~close, F.col("window_start"))
    return (running_last(before, ["key"], order, {"started": starts}, chunk)
            .groupBy("key", "started").agg(
                (F.max("window_start") + F.make_dt_interval(secs=F.lit(WINDOW_SECONDS))).alias("ended"),
                F.sum("alerts").alias("alerts"), F.max("heart_rate").alias("peak_heart_rate"),
                F.max("temperature").alias("peak_temperature")))


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per spell of fast pulse with fever, for the ward's overview.

    The ordered steps read the alerts several times, so these are stored once
    instead of being worked out from the topics each time.
    """
    path = new_work_path(spark, "alerts")
    vital_alerts_job(spark, folder).write.parquet(path)
    return episodes(spark.read.parquet(path))


def daily_alert_summary(alert_rows: DataFrame) -> DataFrame:
    """Alerts per patient and UTC day of the window, with the peaks seen."""
    return (alert_rows.groupBy("key", utc_date("window_start").alias("day"))
            .agg(F.count("*").alias("alerts"),
                 F.max("heart_rate").alias("max_heart_rate"),
                 F.max("body_temp.temperature").alias("max_temperature")))


def alerts_per_patient_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily alert counts per patient, for the monitoring report."""
    return daily_alert_summary(vital_alerts_job(spark, folder))


def pulse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Event time of every pulse that gets one."""
    return (_pulses(spark, folder).where(F.col("event_time").isNotNull())
            .select("partition", "offset", "key", "event_time", "fallback"))


def pulse_counts_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute counts, open windows included."""
    return pulse_counts(_pulses(spark, folder)).select(
        "key", "window_start", "window_end", "count", "latest_pulse", "closed")


def late_pulses(spark: SparkSession, folder: str) -> DataFrame:
    """Pulses refused by the grace rule."""
    marked = mark_late(_pulses(spark, folder).where(F.col("event_time").isNotNull()),
                       WINDOW_SECONDS, GRACE_SECONDS)
    return marked.where(F.col("late")).select(
        "partition", "offset", "key", "event_time", "window_start", "stream_time")


def late_share(timed_pulse: DataFrame) -> DataFrame:
    """Per patient and UTC day of event time: pulses, late pulses and their share.

    Keyed by (patient, day), so a hot patient spreads over its days and the
    counts combine map-side.
    """
    marked = mark_late(timed_pulse.where(F.col("event_time").isNotNull()),
                       WINDOW_SECONDS, GRACE_SECONDS)
    per_day = marked.groupBy("key", utc_date("event_time").alias("day")).agg(
        F.count("*").alias("pulses"), F.count_if("late").alias("late"))
    return per_day.withColumn("late_share", F.col("late") / F.col("pulses"))


def late_pulse_share(spark: SparkSession, folder: str) -> DataFrame:
    """How many pulses each monitor delivered too late, per day."""
    return late_share(_pulses(spark, folder))


def closed_pulse_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Final counts of closed windows."""
    return closed_windows(pulse_counts(_pulses(spark, folder))).select(
        "key", "window_start", "window_end", "count", "latest_pulse")


def high_pulse_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Closed windows with a high rate."""
    return high_windows(pulse_counts(_pulses(spark, folder)))


def fever_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings above the fever threshold."""
    return fevers(_temps(spark, folder)).select(
        "partition", "offset", "key", "event_time", "timestamp", "temperature", "unit")


def pulse_temperature_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every closed window paired with every timed reading within sixty seconds."""
    windows = closed_windows(pulse_counts(_pulses(spark, folder))).withColumnRenamed(
        "latest_pulse", "event_time")
    readings = _temps(spark, folder).where(F.col("event_time").isNotNull())
    return pair_with_readings(windows, readings).select(
        "key", "window_start", "count", "temp_partition", "temp_offset", "temperature")


def vital_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected vitals records with reasons."""
    return reject_vitals(_pulses(spark, folder), _temps(spark, folder))


def alerts_json_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts rendered as keyed JSON."""
    return encode_alerts(vital_alerts_job(spark, folder)).select(
        "key", "window_start", "temp_partition", "temp_offset", "json")


def bpm_window_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All maintained counts, open windows included."""
    return pulse_counts(_pulses(spark, folder)).select(
        "key", "window_start", "window_end", "count")


#: Range served by the range queries (inclusive, on window start) and the
#: patient served by the per-key query.
RANGE_FROM = datetime(2026, 2, 10, 0, 0, 30, tzinfo=timezone.utc)
RANGE_TO = datetime(2026, 2, 10, 6, 0, 0, tzinfo=timezone.utc)
RANGE_KEY = "100001"


def _stored_range(spark: SparkSession, folder: str) -> DataFrame:
    """The range out of the stored counts: only its days are read."""
    path = new_work_path(spark, "pulse-counts")
    write_counts(pulse_counts(_pulses(spark, folder)), path)
    return read_count_range(spark, path, RANGE_FROM, RANGE_TO)


def bpm_window_range(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of all patients whose window starts in the range."""
    return range_view(_stored_range(spark, folder), RANGE_FROM, RANGE_TO)


def bpm_key_range(spark: SparkSession, folder: str) -> DataFrame:
    """One patient's counts over the range, in time order."""
    return key_range_view(_stored_range(spark, folder), RANGE_KEY, RANGE_FROM, RANGE_TO)


# --- SQL (DuckDB) stating what the queries return ------------------------------

def _timed_cte(table: str, name: str) -> str:
    return f"""
{name}_recs AS (SELECT DISTINCT ON (partition, "offset") * FROM {table}),
{name}_p AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp,
              '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})')
            THEN epoch_ms(TRY_CAST(timestamp AS TIMESTAMPTZ)) END AS pms
  FROM {name}_recs),
{name}_prev AS (
  SELECT *, max(pms) OVER (PARTITION BY partition ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM {name}_p),
{name} AS (
  SELECT *, CASE WHEN timestamp IS NOT NULL THEN pms ELSE prev END AS et,
         greatest(coalesce(prev, pms), coalesce(pms, prev)) AS st,
         CASE WHEN timestamp IS NOT NULL AND pms IS NULL THEN 'bad_timestamp'
              WHEN timestamp IS NULL AND prev IS NULL THEN 'no_time' END AS time_reject
  FROM {name}_prev)"""


_COUNTS_CTE = "WITH" + _timed_cte("pulse_events", "pulses") + """,
finals AS (SELECT partition, max(pms) AS fin FROM pulses GROUP BY partition),
marked AS (
  SELECT pulses.*, CAST(floor(et / 60000) AS BIGINT) * 60000 AS ws,
         CAST(floor(et / 60000) AS BIGINT) * 60000 + 65000 <= st AS late
  FROM pulses WHERE et IS NOT NULL),
counts AS (
  SELECT key, ws, count(*) AS cnt, max(et) AS latest, bool_or(ws + 65000 <= fin) AS closed
  FROM marked JOIN finals USING (partition) WHERE NOT late GROUP BY key, ws)"""

PULSE_EVENT_TIME_SQL = "WITH" + _timed_cte("pulse_events", "pulses") + """
SELECT partition, "offset", key, make_timestamp(et * 1000) AS event_time,
       timestamp IS NULL AS fallback
FROM pulses WHERE et IS NOT NULL"""

PULSE_COUNTS_PER_MINUTE_SQL = _COUNTS_CTE + """
SELECT key, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 60000) * 1000) AS window_end, cnt AS count,
       make_timestamp(latest * 1000) AS latest_pulse, closed
FROM counts"""

LATE_PULSES_SQL = _COUNTS_CTE + """
SELECT partition, "offset", key, make_timestamp(et * 1000) AS event_time,
       make_timestamp(ws * 1000) AS window_start, make_timestamp(st * 1000) AS stream_time
FROM marked WHERE late"""

CLOSED_PULSE_WINDOWS_SQL = _COUNTS_CTE + """
SELECT key, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 60000) * 1000) AS window_end, cnt AS count,
       make_timestamp(latest * 1000) AS latest_pulse
FROM counts WHERE closed"""

HIGH_PULSE_WINDOWS_SQL = _COUNTS_CTE + """
SELECT key, make_timestamp(ws * 1000) AS window_start, CAST(cnt AS INTEGER) AS heart_rate,
       make_timestamp(latest * 1000) AS event_time
FROM counts WHERE closed AND cnt >= 100"""

BPM_WINDOW_SCAN_SQL = _COUNTS_CTE + """
SELECT key, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 60000) * 1000) AS window_end, cnt AS count
FROM counts"""

BPM_WINDOW_RANGE_SQL = _COUNTS_CTE + """
SELECT key, strftime(make_timestamp(ws * 1000), '%Y-%m-%dT%H:%M:%SZ') AS start,
       strftime(make_timestamp((ws + 60000) * 1000), '%Y-%m-%dT%H:%M:%SZ') AS "end", cnt AS count
FROM counts
WHERE ws BETWEEN epoch_ms(TIMESTAMPTZ '2026-02-10 00:00:30+00')
             AND epoch_ms(TIMESTAMPTZ '2026-02-10 06:00:00+00')"""

BPM_KEY_RANGE_SQL = _COUNTS_CTE + """
SELECT strftime(make_timestamp(ws * 1000), '%Y-%m-%dT%H:%M:%SZ') AS timestamp, cnt AS count
FROM counts
WHERE key = '100001'
  AND ws BETWEEN epoch_ms(TIMESTAMPTZ '2026-02-10 00:00:30+00')
             AND epoch_ms(TIMESTAMPTZ '2026-02-10 06:00:00+00')"""

_TEMPS_CTE = _COUNTS_CTE + "," + _timed_cte("body_temps", "temps")

FEVER_READINGS_SQL = _TEMPS_CTE + """
SELECT partition, "offset", key, make_timestamp(et * 1000) AS event_time, timestamp,
       temperature, unit
FROM temps WHERE et IS NOT NULL AND temperature > 100.4 AND NOT isnan(temperature)"""

PULSE_TEMPERATURE_INTERVAL_JOIN_SQL = _TEMPS_CTE + """
SELECT c.key, make_timestamp(c.ws * 1000) AS window_start, c.cnt AS count,
       t.partition AS temp_partition, t."offset" AS temp_offset, t.temperature
FROM counts c JOIN temps t ON t.key = c.key AND abs(t.et - c.latest) <= 60000
WHERE c.closed AND t.et IS NOT NULL"""

VITAL_ALERTS_SQL = _TEMPS_CTE + """
SELECT c.key, make_timestamp(c.ws * 1000) AS window_start, CAST(c.cnt AS INTEGER) AS heart_rate,
       t.partition AS temp_partition, t."offset" AS temp_offset,
       {'timestamp': t.timestamp, 'temperature': t.temperature, 'unit': t.unit} AS body_temp
FROM counts c JOIN temps t ON t.key = c.key AND abs(t.et - c.latest) <= 60000
WHERE c.closed AND c.cnt >= 100 AND t.et IS NOT NULL AND t.temperature > 100.4 AND NOT isnan(t.temperature)"""

VITAL_REJECTS_SQL = _TEMPS_CTE + """
SELECT 'pulse' AS source, partition, "offset", time_reject AS reason
FROM pulses WHERE time_reject IS NOT NULL
UNION ALL
SELECT 'temp', partition, "offset",
       coalesce(time_reject, CASE WHEN temperature IS NULL THEN 'null_temperature' END)
FROM temps WHERE time_reject IS NOT NULL OR temperature IS NULL"""

MISSED_ALERTS_SQL = _TEMPS_CTE + """,
whole AS (
  SELECT key, ws, count(*) AS cnt, count(*) FILTER (WHERE NOT late) AS live, max(et) AS latest
  FROM marked JOIN finals USING (partition) GROUP BY key, ws HAVING bool_or(ws + 65000 <= fin)),
raised AS (SELECT key, window_start, temp_partition, temp_offset FROM (""" + VITAL_ALERTS_SQL + """))
SELECT w.key, make_timestamp(w.ws * 1000) AS window_start, t.partition AS temp_partition, t."offset" AS temp_offset,
       CAST(w.cnt AS INTEGER) AS heart_rate, CAST(w.live AS INTEGER) AS live_rate, t.temperature, t.unit
FROM whole w JOIN temps t ON t.key = w.key AND abs(t.et - w.latest) <= 60000
WHERE w.cnt >= 100 AND t.et IS NOT NULL AND NOT isnan(t.temperature)
  AND t.temperature > CASE WHEN lower(trim(t.unit)) = 'c' THEN 38.0 ELSE 100.4 END
  AND NOT EXISTS (SELECT 1 FROM raised r WHERE r.key = w.key AND r.window_start = make_timestamp(w.ws * 1000)
                    AND r.temp_partition = t.partition AND r.temp_offset = t."offset")"""

ALERTS_PER_PATIENT_DAY_SQL = """
SELECT key, CAST(window_start AS DATE) AS day, count(*) AS alerts,
       max(heart_rate) AS max_heart_rate, max(body_temp.temperature) AS max_temperature
FROM (""" + VITAL_ALERTS_SQL + """) a
GROUP BY key, CAST(window_start AS DATE)"""

LATE_PULSE_SHARE_SQL = _COUNTS_CTE + """
SELECT key, CAST(make_timestamp(et * 1000) AS DATE) AS day, count(*) AS pulses,
       count(*) FILTER (WHERE late) AS late, count(*) FILTER (WHERE late) / count(*) AS late_share
FROM marked GROUP BY key, CAST(make_timestamp(et * 1000) AS DATE)"""

ALERT_EPISODES_SQL = """
WITH a AS (""" + VITAL_ALERTS_SQL + """),
gaps AS (
  SELECT *, coalesce(window_start - lag(window_start) OVER (PARTITION BY key ORDER BY window_start)
                     <= INTERVAL 5 MINUTE, false) AS goes_on
  FROM a),
numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY key ORDER BY window_start) AS episode
  FROM gaps)
SELECT key, min(window_start) AS started, max(window_start) + INTERVAL 1 MINUTE AS ended, count(*) AS alerts,
       max(heart_rate) AS peak_heart_rate, max(body_temp.temperature) AS peak_temperature
FROM numbered GROUP BY key, episode"""
