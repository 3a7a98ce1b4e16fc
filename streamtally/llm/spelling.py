"""Words that are probably other spellings of more frequent words.

Words with one edit between them are found through an index of grams of
variable length.  The gram dictionary starts with short grams and replaces each
one that too many words share by its longer forms.  One edit changes only the
grams over its place, so a word that has at most ``b`` grams over any place
shares one of its ``b + 1`` rarest grams with every near word.  Only the lists
of these grams are merged, and each pair found is verified.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.storage import stored

#: Lengths of the grams.  A word of LEAST_LETTERS has more grams than one edit can change.
SHORTEST, LONGEST = 3, 5
LEAST_LETTERS = 2 * LONGEST - 3

#: A gram that stands in more words than this is replaced by longer ones.
FREQUENT = 200

#: Stands after the last letter, so that the grams there differ from others.
END = "\x00"


def variable_grams(words: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """The gram at each place of every word: ``word``, ``n``, ``start``, ``gram`` and ``uses``, its places in all words."""
    ended = F.concat("word", F.lit(END))
    last = F.char_length(ended) - SHORTEST
    grams = (words.select("word", "n", F.explode(F.sequence(F.lit(0), last)).alias("start"))
             .withColumn("gram", F.substring(ended, F.col("start") + 1, F.lit(SHORTEST))))
    for size in range(SHORTEST + 1, LONGEST + 1):
        common = (grams.filter(~F.endswith("gram", F.lit(END))).groupBy("gram").agg(F.count(F.lit(1)).alias("uses"))
                  .filter(F.col("uses") > frequent))
        longer = F.substring(ended, F.col("start") + 1, F.lit(size))
        grams = (grams.join(common, "gram", "left")
                 .select("word", "n", "start", F.when(F.col("uses").isNull(), F.col("gram")).otherwise(longer).alias("gram")))
    grams = stored(grams, "word-grams")
    return grams.join(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("uses")), "gram")


def _most_affected(grams: Column) -> Column:
    """The largest number of grams over one place of a word, from its grams in order."""
    def over(_: Column, place: Column) -> Column:
        reaches = [F.coalesce((F.char_length(F.get(grams, place - back)["gram"]) > back).cast("int"), F.lit(0))
                   for back in range(LONGEST)]
        return sum(reaches[1:], reaches[0])
    return F.array_max(F.transform(grams, over))


def near_words(words: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """All pairs of words with exactly one letter inserted, deleted or replaced: ``word``, ``n``, ``near``, ``near_n``.

    ``words`` has distinct ``word`` of at least ``LEAST_LETTERS`` letters, and its number ``n``.
    Each pair is returned both ways.
    """
    lists = (variable_grams(words, frequent).groupBy("word", "n")
             .agg(F.sort_array(F.collect_list(F.struct("start", "gram", "uses"))).alias("grams"))
             .withColumn("affected", _most_affected(F.col("grams")))
             .withColumn("rarest", F.sort_array(F.transform("grams", lambda g: F.struct(g["uses"], g["gram"], g["start"]))))
             .select("word", "n", F.char_length("word").alias("letters"),
                     F.explode(F.slice("rarest", 1, F.col("affected") + 1)).alias("g"))
             .select("word", "n", "letters", "g.gram", "g.start"))
    lists = stored(lists, "rare-grams")
    # Against a word with one letter less, a gram keeps its place before the edit and moves by one after it.
    # So a word is found under its own length, and under the lesser one with either place.
    others = (lists.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "gram", "letters", "start",
                           F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("way"))
              .select("near", "near_n", "gram", (F.col("letters") - F.least("way", F.lit(1))).alias("letters"),
                      (F.col("start") - F.greatest(F.col("way") - 1, F.lit(0))).alias("start")))
    one_way = (lists.join(others, ["gram", "letters", "start"])
               .filter((F.char_length("near") > F.col("letters")) | (F.col("word") < F.col("near")))
               .filter(F.levenshtein("word", "near", 1) == 1)
               .select("word", "n", "near", "near_n").distinct())
    pairs = stored(one_way, "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame, most: int, ratio: int) -> DataFrame:
    """Where the forms lead: ``word``, ``root``.

    Each step leads to a word that is ``ratio`` times as frequent, so the longest
    way follows from the largest number; each round doubles the steps taken.
    """
    steps = math.floor(math.log(most, ratio)) + 1
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return roots


def spelling_variants(words: DataFrame, min_letters: int = LEAST_LETTERS, min_count: int = 2, ratio: int = 10,
                      frequent: int = FREQUENT) -> DataFrame:
    """The likely right form of each word.

    ``words`` has one row per occurrence, in the column ``word``; other columns
    are ignored.  Words of ``min_letters`` letters with ``min_count`` occurrences
    are compared as they are written.  Returns ``word``, ``n`` (occurrences),
    ``n_near`` (words with one edit between), ``form`` and ``form_n`` (the most
    frequent near word, the first in code-point order of equals, if it is
    ``ratio`` times as frequent, else null) and ``root`` (where following the
    forms ends; the word itself if it has none).

    Null and shorter words are left out.  An empty table gives an empty result.
    """
    if min_letters < LEAST_LETTERS:
        raise ValueError(f"words need at least {LEAST_LETTERS} letters")
    counted = stored(words.filter(F.char_length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                     .filter(F.col("n") >= min_count), "word-counts")
    best = (near_words(counted, frequent).groupBy("word", "n")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")))
    best = stored(best.withColumn("is_form", -F.col("best.minus_n") >= ratio * F.col("n"))
                  .select("word", "n_near", F.when(F.col("is_form"), F.col("best.near")).alias("form"),
                          F.when(F.col("is_form"), -F.col("best.minus_n")).alias("form_n")), "forms")
    most = counted.agg(F.max("n")).first()[0] or 1
    roots = _roots(best.filter("form is not null"), most, ratio)
    return (counted.join(best, "word", "left").join(roots, "word", "left")
            .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n", "form",
                    F.coalesce("root", "word").alias("root")))
