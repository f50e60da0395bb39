"""Change records: event time from patterned text, flattened season changes.

Production changes carry a before and after image of a season (a shared
struct type).  Season-length changes are flattened into the old and new
episode counts, keyed like the input, and published as Avro.  Records whose
creation time cannot be read are set aside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.time import parse_utc_pattern
from keyflow.operators.prefix import running_last, time_bucket
from keyflow.schemas import PRODUCTION_CHANGE, SEASON_LENGTH
from keyflow.session import new_work_path
from keyflow.sources.topics import distinct_records, load

#: Change type the season-change stream keeps (exact, case-sensitive).
SEASON_LENGTH_CHANGE = "season_length"

SEASON_CHANGE_COLUMNS = ["partition", "offset", "rowkey", "title_id", "season_id",
                         "old_episode_count", "new_episode_count", "created_at", "event_time"]


def with_event_time(changes: DataFrame) -> DataFrame:
    """Add ``event_time`` parsed from ``created_at`` and a ``valid`` flag."""
    return (changes.withColumn("event_time", parse_utc_pattern("created_at"))
            .withColumn("valid", F.col("event_time").isNotNull()))


def reject_changes(changes: DataFrame) -> DataFrame:
    """Records whose creation time is null or does not match the pattern."""
    timed = with_event_time(changes)
    reason = (F.when(F.col("created_at").isNull(), "null_created_at")
              .when(~F.col("valid"), "bad_created_at"))
    return (timed.select("partition", "offset", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def season_changes(changes: DataFrame) -> DataFrame:
    """Flatten season-length changes: season from after (else before), old/new counts."""
    timed = with_event_time(changes).where(F.col("valid"))
    kept = timed.where(F.col("change_type") == SEASON_LENGTH_CHANGE)
    return kept.select(
        "partition", "offset", "rowkey", "title_id",
        F.coalesce(F.col("after.season_id"), F.col("before.season_id")).alias("season_id"),
        F.col("before.episode_count").alias("old_episode_count"),
        F.col("after.episode_count").alias("new_episode_count"),
        "created_at", "event_time", "record_ts")


def declare_change_stream(spark: SparkSession, changes: DataFrame, name: str) -> str:
    """Name a change stream for SQL; its before/after columns share one struct type."""
    for side in ("before", "after"):
        if changes.schema[side].dataType != SEASON_LENGTH:
            raise ValueError(f"{side} must be {SEASON_LENGTH.simpleString()}")
    changes.createOrReplaceTempView(name)
    return name


def current_episode_counts(spark: SparkSession, changes: str, titles: str) -> DataFrame:
    """Episode count of every season after its latest change, by SQL over two declared tables.

    ``changes`` names flattened season changes and ``titles`` the titles.
    Event time decides which change is the latest, then arrival; changes
    without a title, a season or a new count say nothing and are left out.
    """
    return spark.sql(f"""
        WITH latest AS (
            SELECT title_id, season_id, count(*) AS changes, max(event_time) AS last_changed,
                   max_by(new_episode_count, struct(event_time, record_ts, partition, offset)) AS episode_count
            FROM {changes}
            WHERE title_id IS NOT NULL AND season_id IS NOT NULL AND new_episode_count IS NOT NULL
            GROUP BY title_id, season_id)
        SELECT title_id, season_id, title, episode_count, changes, last_changed
        FROM latest LEFT JOIN {titles} ON id = title_id""")


def episode_count_versions(changes: DataFrame, chunk_seconds: int = 30 * 86_400) -> DataFrame:
    """``title_id, season_id, valid_from, valid_to, episode_count`` from flattened season changes.

    Event time decides, then arrival; of changes at one time only the last counts.  ``valid_to`` is
    null for the current version.  The next version is found in chunks of time, so a season with
    very many changes is spread over tasks.
    """
    season = ["title_id", "season_id"]
    last = F.max_by("new_episode_count", F.struct("record_ts", "partition", "offset"))
    versions = (changes.where("title_id IS NOT NULL AND season_id IS NOT NULL AND new_episode_count IS NOT NULL")
                .groupBy(*season, F.col("event_time").alias("valid_from")).agg(last.alias("episode_count")))
    return running_last(versions, season, ["valid_from"], {"valid_to": F.col("valid_from")},
                        time_bucket("valid_from", chunk_seconds), include_current=False, descending=True).select(
        *season, "valid_from", "valid_to", "episode_count")


def run_season_catalogue_job(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Write the current episode counts and the change records that were set aside."""
    paths = {name: f"{out.rstrip('/')}/{name}" for name in ("rejects", "counts")}
    changes = _changes(spark, folder)
    reject_changes(changes).write.mode("overwrite").parquet(paths["rejects"])
    raw = declare_change_stream(spark, changes, "production_changes_stream")
    season_changes(spark.table(raw)).createOrReplaceTempView("season_changes_stream")
    load(spark, folder, "titles").createOrReplaceTempView("titles_table")
    counts = current_episode_counts(spark, "season_changes_stream", "titles_table")
    counts.write.mode("overwrite").parquet(paths["counts"])
    return paths


def insert_values(spark: SparkSession, table: str, columns: Sequence[str],
                  rows: Sequence[Sequence[str]]) -> None:
    """``INSERT INTO table (columns) VALUES ...`` with SQL literal rows.

    Columns left out of the list are filled with null.
    """
    values = ", ".join("(" + ", ".join(r) + ")" for r in rows)
    spark.sql(f"INSERT INTO {table} ({', '.join(columns)}) VALUES {values}")


def copy_to_table(spark: SparkSession, df: DataFrame, path: str, table: str) -> str:
    """Write ``df`` as Parquet at ``path`` and register it as table ``table``."""
    df.write.mode("errorifexists").parquet(path)
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return table


# --- queries over a folder of captures ---------------------------------------

def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_records(load(spark, folder, "production_changes"))


def season_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened season-length changes.

    Redelivered copies are exact, so they are dropped among the changes that are kept.
    """
    return distinct_records(season_changes(load(spark, folder, "production_changes"))).select(*SEASON_CHANGE_COLUMNS)


def season_episode_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current episode count per title and season, for the programme catalogue."""
    paths = run_season_catalogue_job(spark, folder, new_work_path(spark, "season-catalogue"))
    return spark.read.parquet(paths["counts"])


def change_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Event time of every change record."""
    return with_event_time(_changes(spark, folder)).select(
        "partition", "offset", "created_at", "event_time", "valid")


def change_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Change records set aside for an unreadable creation time."""
    return reject_changes(_changes(spark, folder))


#: Literal rows appended by the insert query: a season-length change from 12
#: to 8 episodes, once with a creation time and once without.
_SEASON_1_12 = "named_struct('season_id', 1, 'episode_count', 12)"
_SEASON_1_8 = "named_struct('season_id', 1, 'episode_count', 8)"
INSERTED_CHANGES = [
    (["uuid", "title_id", "change_type", "before", "after", "created_at"],
     [["1", "1", "'season_length'", _SEASON_1_12, _SEASON_1_8, "'2021-01-01 00:00:00'"]]),
    (["uuid", "title_id", "change_type", "before", "after"],
     [["1", "1", "'season_length'", _SEASON_1_12, _SEASON_1_8]]),
]


def insert_change_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the change stream to a table in the work folder and append literal rows."""
    path = new_work_path(spark, "production_changes_copy")
    table = "changes_" + path.rsplit("-", 1)[-1]
    copy_to_table(spark, load(spark, folder, "production_changes"), path, table)
    for columns, rows in INSERTED_CHANGES:
        insert_values(spark, table, columns, rows)
    return spark.table(table).select(*[f.name for f in PRODUCTION_CHANGE.fields if f.name != "rowkey"])


# --- SQL (DuckDB) stating what the queries return ------------------------------

_TIMED_CHANGES_CTE = """
WITH recs AS (SELECT DISTINCT ON (partition, "offset") * FROM production_changes),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(created_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                 THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM recs)"""

CHANGE_EVENT_TIME_SQL = _TIMED_CHANGES_CTE + """
SELECT partition, "offset", created_at, event_time, event_time IS NOT NULL AS valid FROM timed"""

CHANGE_REJECTS_SQL = _TIMED_CHANGES_CTE + """
SELECT partition, "offset",
       CASE WHEN created_at IS NULL THEN 'null_created_at' ELSE 'bad_created_at' END AS reason
FROM timed WHERE event_time IS NULL"""

SEASON_CHANGES_SQL = _TIMED_CHANGES_CTE + """
SELECT partition, "offset", rowkey, title_id, coalesce(after.season_id, before.season_id) AS season_id,
       before.episode_count AS old_episode_count, after.episode_count AS new_episode_count,
       created_at, event_time
FROM timed WHERE event_time IS NOT NULL AND change_type = 'season_length'"""

SEASON_EPISODE_COUNTS_SQL = _TIMED_CHANGES_CTE + """,
lengths AS (
  SELECT title_id, coalesce(after.season_id, before.season_id) AS season_id, after.episode_count AS episodes,
         event_time, (event_time, record_ts, partition, "offset") AS arrival
  FROM timed WHERE event_time IS NOT NULL AND change_type = 'season_length')
SELECT l.title_id, l.season_id, any_value(t.title) AS title, arg_max(l.episodes, l.arrival) AS episode_count,
       count(*) AS changes, max(l.event_time) AS last_changed
FROM lengths l LEFT JOIN titles t ON t.id = l.title_id
WHERE l.title_id IS NOT NULL AND l.season_id IS NOT NULL AND l.episodes IS NOT NULL
GROUP BY l.title_id, l.season_id"""

EPISODE_COUNT_VERSIONS_SQL = _TIMED_CHANGES_CTE + """,
versions AS (
  SELECT title_id, coalesce(after.season_id, before.season_id) AS season_id, event_time AS valid_from,
         arg_max(after.episode_count, (record_ts, partition, "offset")) AS episode_count
  FROM timed
  WHERE event_time IS NOT NULL AND change_type = 'season_length' AND title_id IS NOT NULL
    AND coalesce(after.season_id, before.season_id) IS NOT NULL AND after.episode_count IS NOT NULL
  GROUP BY ALL)
SELECT title_id, season_id, valid_from,
       lead(valid_from) OVER (PARTITION BY title_id, season_id ORDER BY valid_from) AS valid_to, episode_count
FROM versions"""

INSERT_CHANGE_ROWS_SQL = """
SELECT uuid, title_id, change_type, before, after, created_at FROM production_changes
UNION ALL
SELECT 1, 1, 'season_length', {'season_id': 1, 'episode_count': 12},
       {'season_id': 1, 'episode_count': 8}, '2021-01-01 00:00:00'
UNION ALL
SELECT 1, 1, 'season_length', {'season_id': 1, 'episode_count': 12},
       {'season_id': 1, 'episode_count': 8}, NULL"""
