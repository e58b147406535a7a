"""Fuzzy lookup implemented as an equi-join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshire.operators.lookup import prepare_lookup

# Join keys for each way a word can match a dictionary entry, computed on both sides.
# "rest" is the string with the character at position "cut" deleted; cut 0 means no deletion.
_KNOWN_KEYS = """if(cut = 0,
    array(concat('whole:', rest)),
    array(concat('shortened:', rest), concat(cut, ':', rest)))"""
_WORD_KEYS = """if(cut = 0,
    map(concat('whole:', rest), 0, concat('shortened:', rest), 1),
    map(concat('whole:', rest), 1, concat(cut, ':', rest), 1))"""


def nearest_within_one_edit(
    df: DataFrame, word: Column, dictionary_df: DataFrame
) -> DataFrame:
    """Add the closest ``suggestion`` for each row's ``word``, along with its edit ``distance``.

    The rows of ``df`` must be distinct. ``dictionary_df`` has the columns ``text`` and
    ``suggestion``. Both output columns are null unless some entry is within one insertion, deletion
    or substitution. Ties go to the suggestion that sorts first.

    Two strings are within one edit if and only if they are equal, or become equal after deleting a
    character from one of them, or from both at the same position (Bocek, Hunt and Stiller, "Fast
    Similarity Search in Large Dictionaries", 2007). Only the best suggestion is kept per join key,
    so the join is many-to-one regardless of how many entries are similar.
    """
    index = (
        _explode_deletion_variants(dictionary_df, F.col("text"))
        .selectExpr("suggestion", f"explode({_KNOWN_KEYS}) AS key")
        .groupBy("key")
        .agg(F.min("suggestion").alias("suggestion"))
    )
    probes = _explode_deletion_variants(df, word).selectExpr(
        "*", f"explode({_WORD_KEYS}) AS (key, distance)"
    )
    match = F.when(F.col("suggestion").isNotNull(), F.struct("distance", "suggestion"))
    return (
        probes.join(prepare_lookup(index), "key", "left")
        .groupBy(*df.columns)
        .agg(F.min(match).alias("best"))
        .select(*df.columns, "best.suggestion", "best.distance")
    )


def _explode_deletion_variants(df: DataFrame, text: Column) -> DataFrame:
    return (
        df.withColumn("_text", text)
        .selectExpr("*", "explode(sequence(0, length(_text))) AS cut")
        .selectExpr(
            "*", "concat(left(_text, cut - 1), substring(_text, cut + 1)) AS rest"
        )
    )
