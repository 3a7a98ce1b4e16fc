"""Page ids that producers spell in different ways, and the page that each stands for."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The normaliser runs in Python workers; ship this module's code with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: 'page', a number and optionally '.html' in any ASCII case, with white space around.
NUMBERED_PAGE = r"\A[\t-\r \u00A0]*(?i:page)([0-9]+)(?i:\.html)?[\t-\r \u00A0]*\z"


@F.pandas_udf(T.StringType())
def _composed(text: pd.Series) -> pd.Series:
    """Text in Unicode form NFC, which no built-in function gives."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def with_page(spellings: DataFrame, spelling: str = "spelling") -> DataFrame:
    """``spellings`` plus ``page_id``, the page that a spelling stands for.

    Numbered pages lose white space, case, leading zeros and '.html'; any other
    spelling is kept, composed.  Only non-ASCII spellings go through Python.
    """
    number = F.regexp_extract(spelling, NUMBERED_PAGE, 1)
    page = F.when(number != "", F.concat(F.lit("page"), F.regexp_replace(number, r"\A0+(?=[0-9])", ""))).otherwise(F.col(spelling))
    named = spellings.withColumn("page_id", page)
    plain = F.octet_length("page_id") == F.char_length("page_id")
    return named.filter(plain).union(named.filter(~plain).withColumn("page_id", _composed("page_id")))


def merged_spellings(spelled: DataFrame) -> DataFrame:
    """(page_id, spellings, score) from the totals of all spellings with their page."""
    return spelled.groupBy("page_id").agg(F.count(F.lit(1)).alias("spellings"), F.sum("score").alias("score"))
