"""Behavior messages: 'page_id|clicks|stay_minutes|like_flag'.

A message is valid when it has at least four '|'-separated fields and fields
2 to 4, trimmed of characters up to U+0020, are finite decimal numbers (sign,
digits, optional point and fraction, exponent, optional f/F/d/D suffix), read
as the nearest 32-bit float.  Extra fields are ignored and field 1, the page
id, is kept exactly.  Everything here is a built-in column expression, so it
runs inside whole-stage codegen on tables and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A numeric field: a decimal number (Java's float literal grammar without NaN,
# Infinity and hexadecimal forms), with characters up to U+0020 around it.
NUMBER_FIELD = r"\A[\x00-\x20]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*\z"

CLICK_WEIGHT = 0.8
STAY_WEIGHT = 0.8

REASON_NULL = "null_value"
REASON_FEW_FIELDS = "too_few_fields"
REASON_BAD_NUMBER = "bad_number"

PARSED_FIELDS = ["page_id", "clicks", "stay_minutes", "like_flag", "reason"]


def fields(value: Column) -> Column:
    """All '|'-separated fields, empty ones included."""
    return F.split(value, r"\|", -1)


def number(field: Column) -> Column:
    """A field as the nearest FLOAT, or null unless it is a finite decimal number.

    The cast reads the same trimmed text (Java's float parser trims U+0000
    to U+0020), so the grammar check and the cast agree on every field.
    """
    parsed = field.try_cast("float")
    ok = field.rlike(NUMBER_FIELD) & (F.abs(parsed) != F.lit(float("inf")).cast("float"))
    return F.when(ok, parsed)


def parse(df: DataFrame, value: str = "value", name: str = "p") -> DataFrame:
    """``df`` plus struct ``name`` (page_id, clicks, stay_minutes, like_flag, reason).

    ``reason`` is null for a valid message, else null_value, too_few_fields
    or bad_number.  The work is staged (fields, then numbers) with plain
    built-in expressions, so it runs in whole-stage codegen and the split is
    shared by the three number checks.
    """
    v = F.col(value)
    staged = df.withColumn("_f", fields(v))
    staged = staged.withColumns({f"_n{i}": number(F.get(F.col("_f"), i)) for i in (1, 2, 3)})
    enough = F.size("_f") >= 4
    reason = (F.when(v.isNull(), F.lit(REASON_NULL))
              .when(~enough, F.lit(REASON_FEW_FIELDS))
              .when(F.col("_n1").isNull() | F.col("_n2").isNull() | F.col("_n3").isNull(),
                    F.lit(REASON_BAD_NUMBER)))
    return staged.withColumn(name, F.struct(
        F.get(F.col("_f"), 0).alias("page_id"), F.col("_n1").alias("clicks"),
        F.col("_n2").alias("stay_minutes"), F.col("_n3").alias("like_flag"),
        reason.alias("reason"))).drop("_f", "_n1", "_n2", "_n3")


def score(clicks: Column, stay_minutes: Column, like_flag: Column,
          click_weight: float = CLICK_WEIGHT, stay_weight: float = STAY_WEIGHT) -> Column:
    """Popularity of one message: w_click*clicks + w_stay*stay + like, in DOUBLE from FLOAT inputs."""
    return (F.lit(float(click_weight)) * clicks.cast("double")
            + F.lit(float(stay_weight)) * stay_minutes.cast("double")
            + like_flag.cast("double"))


def float_text(x: Column) -> Column:
    """Canonical text of a FLOAT that reads back as the same FLOAT.

    Integral values are written without a fraction ('3', '-1'); others use
    the shortest round-trip form ('1.5119122', '5.0E-4').
    """
    integral = (F.abs(x) >= 2**24) | (x == F.floor(x))  # floor ends at the largest BIGINT
    return F.when(integral, F.format_string("%.0f", x.cast("double"))).otherwise(x.cast("string"))


def encode(page_id: Column, clicks: Column, stay_minutes: Column, like_flag: Column) -> Column:
    """Wire text 'page|clicks|stay|like'.  ``concat`` keeps a null field null instead of shifting fields."""
    return F.concat(page_id, F.lit("|"), float_text(clicks), F.lit("|"), float_text(stay_minutes),
                    F.lit("|"), float_text(like_flag))
