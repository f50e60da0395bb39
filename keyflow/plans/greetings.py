"""Greetings and labelled taps: per-record text over a keyless or keyed stream.

The greeting job answers every value of a text stream with a greeting, in
the two published variants; a tap renders each record of an intermediate
stream as a labelled debug line.  Both are narrow projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.sources.topics import load

DSL_GREETING = "(DSL) Hello, "
PROCESSOR_GREETING = "(Processor API) Hello, "


def _text(col: str):
    # A missing value prints as the word null, as string concatenation does.
    return F.coalesce(F.col(col), F.lit("null"))


def greet(values: DataFrame, value: str = "value") -> DataFrame:
    """Add the two greeting variants for each value."""
    return values.withColumns({
        "dsl": F.concat(F.lit(DSL_GREETING), _text(value)),
        "processor": F.concat(F.lit(PROCESSOR_GREETING), _text(value)),
    })


def labelled_lines(records: DataFrame, label: str, key: str = "key",
                   value: str = "value") -> DataFrame:
    """``[label]: key, value`` for every record."""
    return records.withColumn(
        "line", F.concat(F.lit(f"[{label}]: "), _text(key), F.lit(", "), _text(value)))


def greetings(spark: SparkSession, folder: str) -> DataFrame:
    """Greetings for the player stream read as keyless text (value = name)."""
    values = load(spark, folder, "players").select("partition", "offset",
                                                  F.col("name").alias("value"))
    return greet(values).select("partition", "offset", "dsl", "processor")


#: Label of the player tap.
PLAYERS_LABEL = "players"


def labelled_tap(spark: SparkSession, folder: str) -> DataFrame:
    """The player stream as labelled debug lines."""
    players = load(spark, folder, "players")
    return labelled_lines(players, PLAYERS_LABEL, "key", "name").select(
        "partition", "offset", "line")


# --- SQL (DuckDB) stating what the queries return ------------------------------

GREETINGS_SQL = """
SELECT partition, "offset", '(DSL) Hello, ' || coalesce(name, 'null') AS dsl,
       '(Processor API) Hello, ' || coalesce(name, 'null') AS processor
FROM players"""

LABELLED_TAP_SQL = """
SELECT partition, "offset", '[players]: ' || coalesce(key, 'null') || ', ' || coalesce(name, 'null') AS line
FROM players"""
