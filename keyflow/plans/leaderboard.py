"""Video-game leaderboard: enrich scores, keep the top three distinct per game.

Scores arrive unkeyed; each is re-keyed by player, joined with the player
record current at its arrival, then with the game record current at its
arrival, and folded into a per-game board of the three highest distinct
scores.  Boards are published as keyed JSON updates (one per enriched
score) and kept as a table that lookups are served from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.operators.changelog import as_of_join, latest_per_key
from keyflow.operators.event_time import ROWS_PER_CHUNK
from keyflow.operators.prefix import LONGEST_CHUNK_SECONDS, busiest_group_seconds, time_bucket
from keyflow.operators.serving import read_keys, store_by_key
from keyflow.operators.topk import board_changelog, first_per_value, ranked_array, top_distinct
from keyflow.session import new_work_path
from keyflow.sources.json_codec import encode_json
from keyflow.sources.topics import ARRIVAL_ORDER, RECORD_ID, load

#: Places on a board.
BOARD_SIZE = 3
#: Fields of one board place, in published order.
ENRICHED_FIELDS = ["player_id", "product_id", "player_name", "game_name", "score"]
#: Games are a small, fixed table: broadcast them when at most this many versions.
GAME_BROADCAST_ROWS = 200_000
#: Event-time chunk for skew-safe ordered scans (seconds).
CHUNK_SECONDS = 3600
#: Size of a sketch of distinct games, as a power of two.
SKETCH_BITS = 13


# --- validation ---------------------------------------------------------------

def score_reject_reason(player_id="player_id", product_id="product_id", score="score"):
    """First failing check of a score row, or null when it is valid."""
    return (F.when(F.col(player_id).isNull(), "null_player_id")
            .when(F.col(product_id).isNull(), "null_product_id")
            .when(F.col(score).isNull(), "null_score")
            .when(F.isnan(score), "nan_score"))


def reject_scores(scores: DataFrame) -> DataFrame:
    """Score rows the leaderboard cannot process, with the first failing reason."""
    return (scores.select("partition", "offset", score_reject_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def valid_scores(scores: DataFrame) -> DataFrame:
    """Score rows with player, game and a real-number score."""
    return scores.where(score_reject_reason().isNull())


def key_by_player(scores: DataFrame) -> DataFrame:
    """Re-key scores by player id as decimal text (rows without a player drop)."""
    return (scores.where(F.col("player_id").isNotNull())
            .select("partition", "offset", F.col("player_id").cast("string").alias("key"),
                    "player_id", "product_id", "score"))


# --- tables -------------------------------------------------------------------

def _tombstone():
    return F.col("id").isNull() & F.col("name").isNull()


def entity_table(changelog: DataFrame) -> DataFrame:
    """Current row per key of a player or game changelog, deletes applied."""
    return latest_per_key(changelog, "key", ARRIVAL_ORDER, ["id", "name"], _tombstone())


# --- enrichment ---------------------------------------------------------------

def join_players(scores: DataFrame, players: DataFrame, *,
                 chunk_seconds: int = CHUNK_SECONDS, state: str | None = None) -> DataFrame:
    """Valid scores with the player version current at each score's arrival.

    With ``state`` named, scores without one stay, as in :func:`as_of_join`.
    """
    return as_of_join(
        valid_scores(scores), players, event_key=F.col("player_id").cast("string"),
        table_key="key", values={"_player_id": "id", "player_name": "name"},
        tombstone=_tombstone(), bucket_seconds=chunk_seconds, state=state)


def join_games(scored: DataFrame, products: DataFrame, *,
               chunk_seconds: int = CHUNK_SECONDS,
               broadcast_rows: int | None = GAME_BROADCAST_ROWS, state: str | None = None) -> DataFrame:
    """Add the game version current at each score's arrival (inner, unless ``state`` is named)."""
    return as_of_join(
        scored, products, event_key=F.col("product_id").cast("string"),
        table_key="key", values={"_product_id": "id", "game_name": "name"},
        tombstone=_tombstone(), bucket_seconds=chunk_seconds,
        broadcast_max_rows=broadcast_rows, state=state)


def enrich_scores(scores: DataFrame, players: DataFrame, products: DataFrame, *,
                  chunk_seconds: int = CHUNK_SECONDS,
                  game_broadcast_rows: int | None = GAME_BROADCAST_ROWS,
                  keep_unmatched: bool = False) -> DataFrame:
    """Scores enriched with player and game as of arrival.

    Returns ``partition, offset, record_ts``, the five enriched fields, whose
    ids come from the table values, and ``game_id``, the game whose board the
    score counts for: the game row's id or, where it lacks one, the score's own.

    With ``keep_unmatched`` valid scores that find no player or no game stay,
    with the ids that they were sent with, and ``matched`` tells them apart.
    """
    player_state, game_state = ("_player_state", "_game_state") if keep_unmatched else (None, None)
    with_players = join_players(scores, players, chunk_seconds=chunk_seconds, state=player_state)
    with_games = join_games(with_players, products, chunk_seconds=chunk_seconds,
                            broadcast_rows=game_broadcast_rows, state=game_state)
    player_id, product_id, matched = F.col("_player_id"), F.col("_product_id"), []
    if keep_unmatched:
        found = (F.col(player_state) == "found") & (F.col(game_state) == "found")
        player_id = F.when(found, player_id).otherwise(F.col("player_id"))
        product_id = F.when(found, product_id).otherwise(F.col("product_id"))
        matched = [found.alias("matched")]
    return with_games.select(
        "partition", "offset", "record_ts", player_id.alias("player_id"), product_id.alias("product_id"),
        "player_name", "game_name", "score",
        F.coalesce("_product_id", "product_id").alias("game_id"), *matched)


# --- boards -------------------------------------------------------------------

def board_places(enriched: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """One row per board place: the k highest distinct scores per game.

    The first arrival of each distinct score holds it.
    """
    return top_distinct(enriched, ["game_id"], "score", k, ARRIVAL_ORDER)


def boards(enriched: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """One row per game: ``product_id, high_scores`` (best first)."""
    return ranked_array(board_places(enriched, k), ["game_id"], "rank", ENRICHED_FIELDS,
                        "high_scores").withColumnRenamed("game_id", "product_id")


def board_updates(enriched: DataFrame, k: int = BOARD_SIZE, *,
                  chunk_seconds: int = CHUNK_SECONDS, keep: Sequence[str] = ()) -> DataFrame:
    """The game's board right after every enriched score, in arrival order."""
    ordered = enriched.withColumn("_t", F.unix_micros("record_ts"))
    folded = board_changelog(
        ordered, "game_id", "score", ["_t", "partition", "offset"],
        ["player_id", "product_id", "player_name", "game_name"],
        k, time_bucket("record_ts", chunk_seconds), keep=["partition", "offset", *keep])
    places = [F.struct(F.col(f"b{i}_player_id").alias("player_id"),
                       F.col(f"b{i}_product_id").alias("product_id"),
                       F.col(f"b{i}_player_name").alias("player_name"),
                       F.col(f"b{i}_game_name").alias("game_name"),
                       F.col(f"b{i}_score").alias("score")) for i in range(1, k + 1)]
    arr = F.filter(F.array(*places), lambda x: x["score"].isNotNull())
    return folded.select("partition", "offset", *keep, F.col("game_id").alias("product_id"),
                         arr.alias("high_scores"))


def lookup_board(places: DataFrame, game_ids: Sequence[int]) -> DataFrame:
    """Ranked places of the requested games; absent games give no rows."""
    return (places.where(F.col("game_id").isin(list(game_ids)))
            .select(F.col("game_id").alias("product_id"), F.col("rank").cast("int").alias("rank"), "player_id",
                    "player_name", "game_name", "score"))


def encode_board_updates(updates: DataFrame) -> DataFrame:
    """Board updates as JSON keyed by the game id as text."""
    return encode_json(updates, F.col("product_id").cast("string"), ["high_scores"],
                       keep=["partition", "offset"])


def run_leaderboard_job(spark: SparkSession, folder: str, out: str, *,
                        chunk_seconds: int | None = None) -> dict[str, str]:
    """Run the whole job over a folder of captures and write its outputs.

    Writes ``rejects`` (Parquet), ``updates`` (keyed JSON lines, one per
    enriched score) and ``boards`` (Parquet).  Returns the output paths.
    Without ``chunk_seconds`` the chunk width follows the busiest key.
    """
    scores = load(spark, folder, "score_events")
    if chunk_seconds is None:
        chunk_seconds = fold_chunk_seconds(scores)
    enriched = enrich_scores(scores, load(spark, folder, "players"),
                             load(spark, folder, "products"), chunk_seconds=chunk_seconds)
    paths = {name: f"{out.rstrip('/')}/{name}" for name in ("rejects", "updates", "boards")}
    reject_scores(scores).write.mode("overwrite").parquet(paths["rejects"])
    (encode_board_updates(board_updates(enriched, chunk_seconds=chunk_seconds))
     .select("key", F.col("json").alias("value"), "partition", "offset")
     .write.mode("overwrite").json(paths["updates"]))
    boards(enriched).write.mode("overwrite").parquet(paths["boards"])
    return paths


# --- queries over a folder of captures ---------------------------------------

def fold_chunk_seconds(scores: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> int:
    """Chunk width for the ordered scans over a score table.

    About ``rows_per_chunk`` scores of the busiest player or game fall in
    one chunk, so the largest task of the as-of scan and of the board fold
    stays bounded however skewed the keys are.  Where no key is that busy,
    chunks are wide, so that few of them hold one score only.
    """
    return busiest_group_seconds(valid_scores(scores), ["player_id", "product_id"], "record_ts",
                                 rows_per_chunk, LONGEST_CHUNK_SECONDS)


def _enriched_with_width(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    scores = load(spark, folder, "score_events")
    width = fold_chunk_seconds(scores)
    return enrich_scores(scores, load(spark, folder, "players"), load(spark, folder, "products"),
                         chunk_seconds=width), width


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return _enriched_with_width(spark, folder)[0]


def leaderboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final boards: ``product_id, high_scores``."""
    return boards(_enriched(spark, folder))


def leaderboard_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Every board update: ``partition, offset, product_id, high_scores``."""
    enriched, width = _enriched_with_width(spark, folder)
    return board_updates(enriched, chunk_seconds=width)


def board_churn(enriched: DataFrame, k: int = BOARD_SIZE, *,
                chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Per game: enriched scores and how many of them changed the board.

    A score changes its game's board exactly when it is the first arrival of
    its value and that value is on the board right after it.  The first
    arrivals are a map-side-combined ``min_by`` and are matched back on the
    record id, which spreads evenly, so the hot game is never one task.
    """
    firsts = (first_per_value(enriched, ["game_id"], "score", ARRIVAL_ORDER)
              .select("partition", "offset", F.lit(True).alias("_first")))
    updates = board_updates(enriched, k, chunk_seconds=chunk_seconds, keep=["score"])
    on_board = F.exists("high_scores", lambda x: x["score"] == F.col("score"))
    changed = updates.join(firsts, ["partition", "offset"], "left").withColumn(
        "_changed", F.coalesce(F.col("_first"), F.lit(False)) & on_board)
    return changed.groupBy("product_id").agg(
        F.count("*").alias("scores"),
        F.count_if("_changed").alias("board_changes"))


def game_board_churn(spark: SparkSession, folder: str) -> DataFrame:
    """How often each game's top three changed: ``product_id, scores, board_changes``."""
    enriched, width = _enriched_with_width(spark, folder)
    return board_churn(enriched, chunk_seconds=width)


def standings(scores: DataFrame) -> DataFrame:
    """Place of every player in every game: ``product_id, player_id, best_score, place, players``.

    ``scores`` has ``game_id``, ``player_id`` and ``score``.  Players are first counted by best score, so a game
    with very many players is ranked over its distinct scores only.
    """
    best = scores.groupBy("game_id", "player_id").agg(F.max("score").alias("best_score"))
    better = Window.partitionBy("game_id").orderBy(F.desc("best_score"))
    ties = best.groupBy("game_id", "best_score").agg(F.count("*").alias("_n")).select(
        "game_id", "best_score",
        (1 + F.coalesce(F.sum("_n").over(better.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("place"),
        F.sum("_n").over(Window.partitionBy("game_id")).alias("players"))
    return best.join(ties, ["game_id", "best_score"]).select(
        F.col("game_id").alias("product_id"), "player_id", "best_score", "place", "players")


def player_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Where every player stands, also below the top three."""
    scores = load(spark, folder, "score_events")
    own = scores.select(*RECORD_ID, F.col("player_id").alias("_own")).dropDuplicates(RECORD_ID)
    # The player is the one that the score names, whatever the player's row says.
    return standings(_enriched(spark, folder).join(own, RECORD_ID).withColumn("player_id", F.col("_own")))


def best_scores(enriched: DataFrame) -> DataFrame:
    """Per player and game: scores sent, the best score and when it was first set.

    One ``min_by`` aggregate keyed by (player, game): highest score first,
    then earliest arrival.  It is combined map-side, so a hot player or
    game costs one partial row per input partition.
    """
    pick = F.min_by(F.struct("score", "record_ts", "player_name", "game_name"),
                    F.struct(-F.col("score"), *[F.col(c) for c in ARRIVAL_ORDER]))
    per_pair = enriched.groupBy("player_id", F.col("game_id").alias("product_id")).agg(
        F.count("*").alias("scores"), pick.alias("_b"))
    return per_pair.select("player_id", "product_id", "scores",
                           F.col("_b.score").alias("best_score"),
                           F.col("_b.record_ts").alias("set_at"),
                           F.col("_b.player_name").alias("player_name"),
                           F.col("_b.game_name").alias("game_name"))


def player_best_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's best score per game, for player profiles."""
    return best_scores(_enriched(spark, folder))


def scores_with_players(spark: SparkSession, folder: str) -> DataFrame:
    """Temporal stream-table join of valid scores with players."""
    joined = join_players(load(spark, folder, "score_events"), load(spark, folder, "players"))
    return joined.select("partition", "offset", F.col("_player_id").alias("player_id"),
                         "product_id", "player_name", "score")


def scores_with_final_players(spark: SparkSession, folder: str) -> DataFrame:
    """Valid scores joined with the final player snapshot (inner)."""
    snapshot = entity_table(load(spark, folder, "players"))
    scores = valid_scores(load(spark, folder, "score_events"))
    joined = scores.join(snapshot, scores["player_id"].cast("string") == snapshot["key"], "inner")
    return joined.select("partition", "offset", snapshot["id"].alias("player_id"),
                         "product_id", F.col("name").alias("player_name"), "score")


def lost_score_rows(scores: DataFrame, players: DataFrame, products: DataFrame, *,
                    chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Valid scores that found no player or no game, and whether a replay would keep them.

    ``player_state`` and ``game_state`` are ``found``, ``deleted`` or
    ``unknown`` as of the score's arrival.  ``recoverable`` says whether the
    final tables have both.
    """
    lookups = {"player": (players, "player_id"), "game": (products, "product_id")}
    rows = valid_scores(scores)
    for name, (table, ident) in lookups.items():
        rows = as_of_join(rows, table, event_key=F.col(ident).cast("string"), table_key="key", values={},
                          tombstone=_tombstone(), bucket_seconds=chunk_seconds, state=f"{name}_state")
    lost = rows.where("player_state <> 'found' OR game_state <> 'found'")
    for name, (table, ident) in lookups.items():
        final = entity_table(table).select(F.col("key").alias(f"_{name}"))
        lost = lost.join(final, F.col(ident).cast("string") == F.col(f"_{name}"), "left")
    return lost.select("partition", "offset", "player_id", "product_id", "score", "player_state", "game_state",
                       (F.col("_player").isNotNull() & F.col("_game").isNotNull()).alias("recoverable"))


def lost_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Valid scores that never reached a board, for support and replays."""
    scores = load(spark, folder, "score_events")
    return lost_score_rows(scores, load(spark, folder, "players"), load(spark, folder, "products"),
                           chunk_seconds=fold_chunk_seconds(scores))


def scores_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Scores with player and game names as of arrival (five-field record)."""
    return _enriched(spark, folder).drop("record_ts", "game_id")


def top3_distinct_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Board places as rows, with the score row holding each place."""
    return board_places(_enriched(spark, folder)).select(
        F.col("game_id").alias("product_id"), F.col("rank").cast("int").alias("rank"), "player_id", "player_name",
        "game_name", "score", "partition", "offset")


def player_table_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current player per key."""
    return entity_table(load(spark, folder, "players"))


def product_table_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current game per key."""
    return entity_table(load(spark, folder, "products"))


def scores_keyed_by_player(spark: SparkSession, folder: str) -> DataFrame:
    """Scores re-keyed by player id text."""
    return key_by_player(load(spark, folder, "score_events"))


def score_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined score rows with reasons."""
    return reject_scores(load(spark, folder, "score_events"))


#: Games the lookup query serves: a busy game and one that does not exist.
LOOKUP_GAMES = [7, 999999]


def leaderboard_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked board of the requested games, served from the stored boards."""
    path = new_work_path(spark, "boards")
    store_by_key(board_places(_enriched(spark, folder)), "game_id", path)
    return lookup_board(read_keys(spark, path, "game_id", LOOKUP_GAMES), LOOKUP_GAMES)


def leaderboard_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of games with a board, over the whole data set."""
    return _enriched(spark, folder).agg(F.count_distinct("game_id").alias("games"))


def game_sketches(updates: DataFrame) -> DataFrame:
    """One sketch of the games that ``updates(product_id)`` name, of a few kilobytes whatever their number.

    Sketches of later updates are added as further rows; nothing is counted again.
    """
    return updates.agg(F.hll_sketch_agg(F.col("product_id").cast("long"), SKETCH_BITS).alias("games"))


def approx_game_count(sketches: DataFrame) -> DataFrame:
    """Estimated number of distinct games in all ``sketches``, usually within 2 %."""
    return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("games")).cast("double").alias("games_estimate"))


def approx_leaderboard_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of games with a board, from a stored sketch.

    The update stream carries one update per enriched score, keyed by that
    score's game, so its game ids are those of the enriched scores.
    """
    path = new_work_path(spark, "game-sketches")
    game_sketches(_enriched(spark, folder).select(F.col("game_id").alias("product_id"))).write.parquet(path)
    return approx_game_count(spark.read.parquet(path))


def score_json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Score rows as JSON keyed by game id text; NaN scores are left out."""
    scores = load(spark, folder, "score_events")
    ok = scores.where(F.col("score").isNull() | ~F.isnan("score"))
    return encode_json(ok, F.col("product_id").cast("string"),
                       ["player_id", "product_id", "score"], keep=["partition", "offset"])


# --- SQL (DuckDB) stating what the queries return ------------------------------

_ENRICHED_CTE = """
WITH valid AS (
  SELECT * FROM score_events
  WHERE player_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL
    AND NOT isnan(score)),
with_player AS (
  SELECT v.partition, v."offset", v.record_ts, v.product_id AS s_product_id, v.score,
         p.id AS player_id, p.name AS player_name, p.id IS NULL AND p.name IS NULL AS tomb,
         row_number() OVER (PARTITION BY v.partition, v."offset"
                            ORDER BY p.record_ts DESC, p.partition DESC, p."offset" DESC) AS rn
  FROM valid v JOIN players p
    ON p.key = CAST(v.player_id AS VARCHAR) AND p.record_ts <= v.record_ts),
scored AS (SELECT * FROM with_player WHERE rn = 1 AND NOT tomb),
with_game AS (
  SELECT s.partition, s."offset", s.record_ts, s.player_id, g.id AS product_id, s.player_name,
         coalesce(g.id, s.s_product_id) AS game,
         g.name AS game_name, s.score, g.id IS NULL AND g.name IS NULL AS tomb,
         row_number() OVER (PARTITION BY s.partition, s."offset"
                            ORDER BY g.record_ts DESC, g.partition DESC, g."offset" DESC) AS rn
  FROM scored s JOIN products g
    ON g.key = CAST(s.s_product_id AS VARCHAR) AND g.record_ts <= s.record_ts),
enriched AS (SELECT * EXCLUDE (tomb, rn) FROM with_game WHERE rn = 1 AND NOT tomb)"""

_PLACES_CTE = _ENRICHED_CTE + """,
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY game, score
                               ORDER BY record_ts, partition, "offset") AS nth
  FROM enriched),
places AS (
  SELECT *, row_number() OVER (PARTITION BY game ORDER BY score DESC) AS rank
  FROM firsts WHERE nth = 1 QUALIFY rank <= 3)"""

SCORES_ENRICHED_SQL = _ENRICHED_CTE + """
SELECT partition, "offset", player_id, product_id, player_name, game_name, score FROM enriched"""

SCORES_WITH_PLAYERS_SQL = _ENRICHED_CTE + """
SELECT partition, "offset", player_id, s_product_id AS product_id, player_name, score FROM scored"""

TOP3_DISTINCT_SCORES_SQL = _PLACES_CTE + """
SELECT game AS product_id, rank, player_id, player_name, game_name, score, partition, "offset"
FROM places"""

LEADERBOARD_BOARDS_SQL = _PLACES_CTE + """
SELECT game AS product_id,
       list({'player_id': player_id, 'product_id': product_id, 'player_name': player_name,
             'game_name': game_name, 'score': score} ORDER BY rank) AS high_scores
FROM places GROUP BY game"""

LEADERBOARD_LOOKUP_SQL = _PLACES_CTE + """
SELECT game AS product_id, rank, player_id, player_name, game_name, score
FROM places WHERE game IN (7, 999999)"""

LEADERBOARD_COUNT_SQL = _PLACES_CTE + """
SELECT count(DISTINCT game) AS games FROM places"""

SCORES_WITH_FINAL_PLAYERS_SQL = """
WITH snap AS (
  SELECT key, arg_max({'id': id, 'name': name}, (record_ts, partition, "offset")) AS v
  FROM players GROUP BY key)
SELECT s.partition, s."offset", snap.v.id AS player_id, s.product_id, snap.v.name AS player_name,
       s.score
FROM score_events s JOIN snap ON snap.key = CAST(s.player_id AS VARCHAR)
WHERE s.player_id IS NOT NULL AND s.product_id IS NOT NULL AND s.score IS NOT NULL
  AND NOT isnan(s.score) AND NOT (snap.v.id IS NULL AND snap.v.name IS NULL)"""

LOST_SCORES_SQL = """
WITH valid AS (
  SELECT * FROM score_events
  WHERE player_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL
    AND NOT isnan(score)),
versions AS (
  SELECT 'player' AS kind, * FROM players UNION ALL SELECT 'game', * FROM products),
final AS (
  SELECT kind, key, arg_max(id IS NOT NULL OR name IS NOT NULL, (record_ts, partition, "offset")) AS held
  FROM versions GROUP BY kind, key),
current AS (
  SELECT v.partition, v."offset", t.kind,
         arg_max(t.id IS NOT NULL OR t.name IS NOT NULL, (t.record_ts, t.partition, t."offset")) AS held
  FROM valid v JOIN versions t
    ON t.record_ts <= v.record_ts
   AND t.key = CAST(CASE WHEN t.kind = 'player' THEN v.player_id ELSE v.product_id END AS VARCHAR)
  GROUP BY ALL),
states AS (
  SELECT v.partition, v."offset", v.player_id, v.product_id, v.score,
         CASE WHEN p.held THEN 'found' WHEN NOT p.held THEN 'deleted' ELSE 'unknown' END AS player_state,
         CASE WHEN g.held THEN 'found' WHEN NOT g.held THEN 'deleted' ELSE 'unknown' END AS game_state
  FROM valid v
  LEFT JOIN current p ON p.kind = 'player' AND p.partition = v.partition AND p."offset" = v."offset"
  LEFT JOIN current g ON g.kind = 'game' AND g.partition = v.partition AND g."offset" = v."offset")
SELECT s.*, coalesce(fp.held, false) AND coalesce(fg.held, false) AS recoverable
FROM states s
LEFT JOIN final fp ON fp.kind = 'player' AND fp.key = CAST(s.player_id AS VARCHAR)
LEFT JOIN final fg ON fg.kind = 'game' AND fg.key = CAST(s.product_id AS VARCHAR)
WHERE player_state <> 'found' OR game_state <> 'found'"""

PLAYER_TABLE_LATEST_SQL = """
WITH snap AS (
  SELECT key, arg_max({'id': id, 'name': name}, (record_ts, partition, "offset")) AS v
  FROM players GROUP BY key)
SELECT key, v.id AS id, v.name AS name FROM snap
WHERE NOT (v.id IS NULL AND v.name IS NULL)"""

PRODUCT_TABLE_LATEST_SQL = PLAYER_TABLE_LATEST_SQL.replace("FROM players", "FROM products")

SCORES_KEYED_BY_PLAYER_SQL = """
SELECT partition, "offset", CAST(player_id AS VARCHAR) AS key, player_id, product_id, score
FROM score_events WHERE player_id IS NOT NULL"""

SCORE_REJECTS_SQL = """
SELECT partition, "offset",
       CASE WHEN player_id IS NULL THEN 'null_player_id'
            WHEN product_id IS NULL THEN 'null_product_id'
            WHEN score IS NULL THEN 'null_score'
            ELSE 'nan_score' END AS reason
FROM score_events
WHERE player_id IS NULL OR product_id IS NULL OR score IS NULL OR isnan(score)"""

LEADERBOARD_CHANGELOG_SQL = _PLACES_CTE + """,
firsts_all AS (SELECT * FROM firsts WHERE nth = 1),
prefix AS (
  SELECT e.partition AS ep, e."offset" AS eo, e.game AS board, f.*,
         row_number() OVER (PARTITION BY e.partition, e."offset" ORDER BY f.score DESC) AS place
  FROM enriched e JOIN firsts_all f
    ON f.game = e.game
   AND (f.record_ts, f.partition, f."offset") <= (e.record_ts, e.partition, e."offset")
  QUALIFY place <= 3)
SELECT ep AS partition, eo AS "offset", board AS product_id,
       list({'player_id': player_id, 'product_id': product_id, 'player_name': player_name,
             'game_name': game_name, 'score': score} ORDER BY place) AS high_scores
FROM prefix GROUP BY ep, eo, board"""

GAME_BOARD_CHURN_SQL = _PLACES_CTE + """,
firsts_all AS (SELECT * FROM firsts WHERE nth = 1),
marked AS (
  SELECT e.game AS product_id,
         e.nth = 1 AND (SELECT count(*) FROM firsts_all f
                        WHERE f.game = e.game
                          AND f.score > e.score
                          AND (f.record_ts, f.partition, f."offset")
                              < (e.record_ts, e.partition, e."offset")) < 3 AS changed
  FROM firsts e)
SELECT product_id, count(*) AS scores, count(*) FILTER (WHERE changed) AS board_changes
FROM marked GROUP BY product_id"""

PLAYER_STANDINGS_SQL = _ENRICHED_CTE + """,
best AS (
  SELECT game, s.player_id, max(e.score) AS best_score
  FROM enriched e JOIN score_events s USING (partition, "offset") GROUP BY game, s.player_id)
SELECT game AS product_id, player_id, best_score, rank() OVER (PARTITION BY game ORDER BY best_score DESC) AS place,
       count(*) OVER (PARTITION BY game) AS players
FROM best"""

PLAYER_BEST_SCORES_SQL = _ENRICHED_CTE + """
SELECT player_id, game AS product_id, scores, b.score AS best_score, b.record_ts AS set_at,
       b.player_name, b.game_name
FROM (SELECT player_id, game, count(*) AS scores,
             arg_min({'score': score, 'record_ts': record_ts, 'player_name': player_name,
                      'game_name': game_name}, (-score, record_ts, partition, "offset")) AS b
      FROM enriched GROUP BY player_id, game) best"""
