"""Avro files: results published under an Avro schema, and Avro-valued tables.

Spark's built-in Avro format is addressed by its class name so that it works
without a short-name registration.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_AVRO_TYPES = {"long": "long", "bigint": "long", "int": "int", "integer": "int",
               "string": "string", "double": "double", "boolean": "boolean",
               "binary": "bytes", "float": "float"}


def avro_schema(name: str, schema: StructType, namespace: str = "keyflow") -> str:
    """Avro record schema for a flat Spark schema; nullable fields become unions."""
    fields = []
    for f in schema.fields:
        t = _AVRO_TYPES[f.dataType.simpleString()]
        fields.append({"name": f.name, "type": ["null", t] if f.nullable else t})
    return json.dumps({"type": "record", "name": name, "namespace": namespace,
                       "fields": fields})


def write_avro(df: DataFrame, path: str, schema_json: str | None = None,
               mode: str = "overwrite") -> None:
    """Write a DataFrame as Avro files, optionally under a given Avro schema."""
    writer = df.write.format(AVRO_FORMAT).mode(mode)
    if schema_json:
        writer = writer.option("avroSchema", schema_json)
    writer.save(path)


def read_avro(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read Avro files, with a declared schema when given."""
    reader = spark.read.format(AVRO_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
