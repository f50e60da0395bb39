"""Keyed text lines: ``key|json`` records and bare JSON records with no key.

Console producers write one record per line, either as the key, a
separator and the JSON value, or as the JSON value alone.  Only keyed files
are split, and only at the first separator, so JSON text may contain the
separator itself.  Lines that do not decode to a JSON object are set aside.

Line numbers are exact even when a large file is split across tasks: each
split numbers its own lines, and a prefix sum over the (small) table of
split sizes gives each split its starting line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from keyflow.session import new_work_path
from keyflow.sources.json_codec import json_object, to_long

SEPARATOR = "|"


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with ``source`` (file), ``line_no`` (1-based) and ``value``."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seq"), "value")
    in_split = raw.withColumn("_n", F.row_number().over(
        Window.partitionBy("source", "_split").orderBy("_seq")))
    sizes = raw.groupBy("source", "_split").agg(F.count("*").alias("_size"))
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_size").over(
        Window.partitionBy("source").orderBy("_split")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (in_split.join(starts.select("source", "_split", "_start"), ["source", "_split"])
            .select("source", (F.col("_start") + F.col("_n")).cast("long").alias("line_no"),
                    "value"))


def decode_lines(lines: DataFrame, schema: StructType, keyed: bool, keep: Sequence[str] = ()) -> DataFrame:
    """Split and decode lines; ``reject`` names lines that do not decode.

    Output: ``source, line_no``, the columns named in ``keep``, ``key`` (null for bare lines), the schema's
    fields, and ``reject`` (null when the line decoded): ``no_separator``,
    ``empty``, ``bad_json`` (not one JSON object) or ``bad_field`` (a value that
    isn't of its field's type; quoted numbers are).
    """
    if keyed:
        parts = F.split(F.col("value"), r"\|", 2)
        has_sep = F.size(parts) == 2
        key = F.when(has_sep, parts[0])
        payload = F.when(has_sep, parts[1])
    else:
        key = F.lit(None).cast("string")
        payload = F.col("value")
    staged = lines.select("source", "line_no", *keep, key.alias("key"), payload.alias("_json"))
    decoded = staged.select(
        "source", "line_no", *keep, "key", "_json", json_object(F.col("_json")).alias("_v"))

    def typed(field):
        text = F.col("_v")[field.name]
        if isinstance(field.dataType, StringType):
            return text
        return to_long(text) if isinstance(field.dataType, LongType) else text.try_cast(field.dataType)

    wrong = F.lit(False)
    for field in schema.fields:
        wrong = wrong | (F.col("_v")[field.name].isNotNull() & typed(field).isNull())
    reject = (F.when(F.col("_json").isNull(), "no_separator" if keyed else "empty")
              .when(F.col("_v").isNull(), "bad_json").when(wrong, "bad_field"))
    return decoded.select("source", "line_no", *keep, "key",
                          *[typed(f).alias(f.name) for f in schema.fields],
                          reject.alias("reject"))


def read_keyed_lines(spark: SparkSession, path: str, schema: StructType,
                     keyed: bool) -> DataFrame:
    """Read and decode a folder of keyed or bare JSON lines."""
    return decode_lines(numbered_lines(spark, path), schema, keyed)


def ingest_lines(spark: SparkSession, path: str, schema: StructType, keyed: bool, rejects: str) -> DataFrame:
    """The records of a folder of lines; lines that don't decode go to ``rejects`` (JSON) with their reason.

    Lines are numbered and decoded once, into the work folder; both results are read from there.
    """
    decoded = decode_lines(numbered_lines(spark, path), schema, keyed, keep=["value"]).withColumn(
        "value", F.when(F.col("reject").isNotNull(), F.col("value")))
    kept = new_work_path(spark, "decoded_lines")
    decoded.write.parquet(kept)
    lines = spark.read.schema(decoded.schema).parquet(kept)
    (lines.where("reject IS NOT NULL").select("source", "line_no", "reject", "value")
     .write.mode("append").json(rejects))
    return lines.where("reject IS NULL").drop("reject", "value")
