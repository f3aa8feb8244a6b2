"""Candle history from a document export in JSON lines.

Each line is one stored candle document with keys ``_id``, ``timestamp``
(ISO-8601 text in UTC), ``exchange``, ``coinName`` and the five measures
(JSON numbers, ``null``, or ``NaN``).  The reader declares the schema, so
nothing is inferred (no extra pass over the export, no type drift between
files), and keeps malformed lines aside instead of failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpsentry.config import DEFAULT_EXCHANGES, DEFAULT_QUOTE_SUFFIX
from pumpsentry.operators.normalize import normalize_candles
from pumpsentry.sources import schemas

CORRUPT_COL = "_corrupt_line"


@dataclass
class JsonScan:
    documents: DataFrame  # well-formed documents, stored column names
    malformed: DataFrame  # one row per malformed line: ``line``

    def normalized(self, exchanges=DEFAULT_EXCHANGES, quote_suffix: str = DEFAULT_QUOTE_SUFFIX) -> DataFrame:
        return normalize_candles(self.documents, exchanges, quote_suffix)

    def malformed_count(self) -> DataFrame:
        return self.malformed.agg(F.count(F.lit(1)).alias("n_malformed"))


def scan_candle_json(spark: SparkSession, path: str) -> JsonScan:
    """Read a JSON-lines candle export (file, folder or glob) with the declared candle schema.

    Lines are read as text and parsed with ``from_json``: a line that is not
    a JSON object, or whose values do not fit the schema, goes to
    ``malformed``; blank lines are skipped.  A well-formed document with a
    missing key reads that column as null.  Timestamps are ISO-8601 text
    (``Z`` or an offset, any fraction length).
    """
    schema = T.StructType(list(schemas.STORED_CANDLES.fields) + [T.StructField(CORRUPT_COL, T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COL, "allowNonNumericNumbers": "true"}
    lines = spark.read.text(path).where(F.trim(F.col("value")) != "")
    parsed = lines.select(F.col("value").alias("line"), F.from_json(F.col("value"), schema, options).alias("_d"))
    ok = (F.col("_d").isNotNull() & F.col(f"_d.{CORRUPT_COL}").isNull()
          & F.ltrim(F.col("line")).startswith("{"))
    good = parsed.where(ok).select(*[F.col(f"_d.{c}").alias(c) for c in schemas.STORED_CANDLES.names])
    bad = parsed.where(~ok | ok.isNull()).select("line")
    return JsonScan(documents=good, malformed=bad)


def parse_dump(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents, rejects) of a document store's own dump: ``line_no``, ``line`` with one JSON document a line.

    Such a document wraps its id as ``{"$oid": ...}`` and its time as ``{"$date": ...}``.  A line that is not exactly
    one object with these, an exchange and a market is rejected.  A measure that is no JSON number reads as null.
    Of documents with the same id, the one on the last line counts.
    """
    def text(path: str) -> Column:
        # A cast alone would also turn numbers into text.
        kind = F.schema_of_variant(F.try_variant_get("doc", path, "variant"))
        return F.when(kind == "STRING", F.try_variant_get("doc", path, "string"))

    def number(path: str) -> Column:
        kind = F.schema_of_variant(F.try_variant_get("doc", path, "variant"))
        return F.when(kind.rlike("^(BIGINT|DOUBLE|DECIMAL)"), F.try_variant_get("doc", path, "double"))

    # The parser stops after the first value; as an array, a line with more than one document shows.
    alone = F.json_array_length(F.concat(F.lit("["), "line", F.lit("]"))) == 1
    time = text('$.timestamp["$date"]')
    utc = time.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]00:?00)$")
    read = lines.select("line_no", "line", F.when(alone, F.try_parse_json("line")).alias("doc")).select(
        "line_no", "line", text('$._id["$oid"]').alias("_id"), F.when(utc, F.try_to_timestamp(time)).alias("timestamp"),
        text("$.exchange").alias("exchange"), text("$.coinName").alias("coinName"), *[number(f"$.{m}").alias(m) for m in schemas.MEASURES])
    whole = F.col("_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("exchange").isNotNull() & F.col("coinName").isNotNull()
    last = F.max_by(F.struct(*schemas.STORED_CANDLES.names[1:]), "line_no").alias("last")
    return read.where(whole).groupBy("_id").agg(last).select("_id", "last.*"), read.where(~whole).select("line_no", "line")
