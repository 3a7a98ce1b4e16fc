"""Behavior records: validation, typed rows, quarantine, canonical re-encoding and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions import behavior as B
from streamtally.functions.windows import BATCH, batch_end
from streamtally.sources.topics import decode_records, distinct_records

PARSED_COLUMNS = ["topic", "partition", "offset", "ts", "page_id", "clicks", "stay_minutes",
                  "like_flag"]


def parse_lines(decoded: DataFrame) -> DataFrame:
    """Decoded records (..., value STRING) with the parse result added as struct ``p``."""
    return B.parse(decoded, "value", "p")


def _parsed(records: DataFrame) -> DataFrame:
    return parse_lines(decode_records(records))


def scored_lines(parsed: DataFrame) -> DataFrame:
    """(topic, partition, offset, ts, page_id, score) of the valid rows of ``parse_lines``."""
    return (parsed.filter(F.col("p.reason").isNull())
            .select("topic", "partition", "offset", "ts", "p.page_id",
                    B.score(F.col("p.clicks"), F.col("p.stay_minutes"), F.col("p.like_flag"))
                    .alias("score")))


def scored_or_invalid(parsed: DataFrame, interval: str = BATCH) -> DataFrame:
    """Every row of ``parse_lines`` once: its batch, page and score, or its text and the reason why it is invalid."""
    valid = F.col("p.reason").isNull()
    score = B.score(F.col("p.clicks"), F.col("p.stay_minutes"), F.col("p.like_flag"))
    return parsed.select("topic", "partition", "offset", "ts", batch_end(F.col("ts"), interval).alias("window_end"),
                         F.when(valid, F.col("p.page_id")).alias("page_id"), F.when(valid, score).alias("score"),
                         F.when(~valid, F.col("value")).alias("value"), F.col("p.reason").alias("reason"))


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """(topic, partition, offset, ts, value, reason) of the invalid rows of ``parse_lines``."""
    return (parsed.filter(F.col("p.reason").isNotNull())
            .select("topic", "partition", "offset", "ts", "value", F.col("p.reason").alias("reason")))


def parse_behavior(records: DataFrame, dedup: bool = True, on_error: str = "set_aside") -> DataFrame:
    """Valid behavior messages as typed rows, one per distinct record.

    Parsing and filtering run before the dedup shuffle, so only the typed
    fields (not the raw, possibly long values) cross the network.  Invalid
    records are left out (``quarantine_behavior`` keeps them); with
    ``on_error="fail"`` the first invalid record fails the job instead.  The
    check sits in a filter, so column pruning cannot skip it.
    """
    parsed = _parsed(records)
    if on_error == "fail":
        parsed = parsed.filter(F.when(F.col("p.reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid behavior message ("), F.col("p.reason"),
                                   F.lit(") at offset "), F.col("offset").cast("string")))))
    elif on_error != "set_aside":
        raise ValueError("on_error must be 'set_aside' or 'fail'")
    rows = (parsed.filter(F.col("p.reason").isNull())
            .select("topic", "partition", "offset", "ts", "p.page_id", "p.clicks",
                    "p.stay_minutes", "p.like_flag"))
    return distinct_records(rows) if dedup else rows


def quarantine_behavior(records: DataFrame, dedup: bool = True) -> DataFrame:
    """Every record that does not parse, with its decoded text and the reason.

    Reasons: null_value, too_few_fields, bad_number.  With ``parse_behavior``
    this covers every distinct record exactly once.
    """
    rows = invalid_lines(_parsed(records))
    return distinct_records(rows) if dedup else rows


def split_behavior(records: DataFrame) -> DataFrame:
    """Every distinct record once, typed when valid and kept raw with a reason when not.

    Columns: topic, partition, offset, ts, page_id, clicks, stay_minutes,
    like_flag, value (decoded text, invalid records only), reason, and
    ``status`` ('valid' or 'quarantine') for writing both outcomes of one
    pass into one table partitioned by status.
    """
    p = _parsed(records)
    valid = F.col("p.reason").isNull()
    rows = p.select("topic", "partition", "offset", "ts",
                    *[F.when(valid, F.col(f"p.{c}")).alias(c)
                      for c in ("page_id", "clicks", "stay_minutes", "like_flag")],
                    F.when(~valid, F.col("value")).alias("value"), F.col("p.reason").alias("reason"),
                    F.when(valid, F.lit("valid")).otherwise(F.lit("quarantine")).alias("status"))
    return distinct_records(rows)


def repair_quarantine(quarantine: DataFrame) -> DataFrame:
    """Quarantined records with an ``outcome``: 'repaired' with their typed fields and score, or 'rejected'.

    Numbers written with Arabic-Indic digits, or stay minutes with a decimal
    comma, are rewritten; a record that is valid then is repaired.
    """
    parts = F.split("value", r"\|", -1)
    digits = [F.translate(F.get(parts, i), "٠١٢٣٤٥٦٧٨٩", "0123456789") for i in (1, 2, 3)]
    rewritten = F.concat_ws("|", F.get(parts, 0), digits[0], F.translate(digits[1], ",", "."), digits[2])
    tried = B.parse(quarantine.withColumn("value", F.when(F.col("reason") == B.REASON_BAD_NUMBER, rewritten)), "value", "p")
    repaired = F.col("p.reason").isNull()
    typed = [F.when(repaired, F.col(f"p.{c}")).alias(c) for c in ("page_id", "clicks", "stay_minutes", "like_flag")]
    return score_behavior(tried.select("topic", "partition", "offset", "ts",
                                       F.when(repaired, "repaired").otherwise("rejected").alias("outcome"), *typed))


def routed(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_lines`` with a ``route``: tombstone, behavior, malformed or text.

    A malformed message has enough fields to be a behavior message; anything with fewer is text.
    """
    route = (F.when(F.col("p.reason").isNull(), "behavior").when(F.col("p.reason") == B.REASON_NULL, "tombstone")
             .when(F.col("p.reason") == B.REASON_BAD_NUMBER, "malformed").otherwise("text"))
    return parsed.select("topic", "partition", "offset", "ts", "value", route.alias("route"))


def classify_behavior(records: DataFrame, dedup: bool = True) -> DataFrame:
    """(topic, partition, offset, ts, reason) for every record; reason is null when valid."""
    rows = _parsed(records).select("topic", "partition", "offset", "ts",
                                   F.col("p.reason").alias("reason"))
    return distinct_records(rows) if dedup else rows


def encode_behavior(behavior: DataFrame) -> DataFrame:
    """Typed rows back to the canonical wire text: four fields, no white space."""
    return behavior.select("topic", "partition", "offset",
                           B.encode(F.col("page_id"), F.col("clicks"), F.col("stay_minutes"),
                                    F.col("like_flag")).alias("value"))


def score_behavior(behavior: DataFrame, click_weight: float = B.CLICK_WEIGHT,
                   stay_weight: float = B.STAY_WEIGHT) -> DataFrame:
    """Typed rows with their popularity score added (DOUBLE, computed from the FLOAT fields)."""
    return behavior.withColumn("score", B.score(F.col("clicks"), F.col("stay_minutes"),
                                                F.col("like_flag"), click_weight, stay_weight))


def scored_messages(records: DataFrame) -> DataFrame:
    """Distinct valid records as (topic, partition, offset, ts, page_id, score)."""
    return distinct_records(scored_lines(_parsed(records)))
