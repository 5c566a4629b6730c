"""Event-bus envelopes of API calls, as JSON lines with the wire key ``detail-type``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json import STRICT, as_written, is_single_object, keep_numbers
from ..schemas import ENVELOPE_WIRE
from .files import path_exists
from .logs import normalise_keys


def _texts_as_written(value: Column, dtype: T.DataType) -> Column:
    """A parsed value whose texts hold numbers as the line wrote them, at every level."""
    if isinstance(dtype, T.StringType):
        return as_written(value)
    if isinstance(dtype, T.StructType):
        fields = [_texts_as_written(value[f.name], f.dataType).alias(f.name) for f in dtype]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def parse_envelopes(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(envelopes, bad lines): good lines parsed with the typed ``detail`` struct and
    ``detail-type`` renamed to ``detail_type``; lines that are not one JSON object set aside."""
    good = is_single_object(F.col(line_col))
    parsed = lines.where(good).select(F.from_json(keep_numbers(F.col(line_col)), ENVELOPE_WIRE, STRICT).alias("e"))
    envelopes = parsed.select(*[_texts_as_written(F.col("e")[f.name], f.dataType).alias(f.name) for f in ENVELOPE_WIRE])
    return normalise_keys(envelopes), lines.where(~good)


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Scan gzip (or plain) JSON-line envelopes at any depth under ``path``; a missing
    folder reads as an empty table."""
    if not path_exists(spark, path):
        lines = spark.createDataFrame([], "line string")
        return parse_envelopes(lines)[0]
    lines = spark.read.option("recursiveFileLookup", True).text(path).withColumnRenamed("value", "line")
    return parse_envelopes(lines)[0]
