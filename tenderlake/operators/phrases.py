"""Phrase matching as an equi-join, which scales to any number of texts and phrases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.functions import text
from tenderlake.operators.skew import skew_join
from tenderlake.operators.snapshot import materialize


def find_phrases(
    texts: DataFrame, text_col: str, phrases: DataFrame, phrase_col: str
) -> DataFrame:
    """Return one row per occurrence of a phrase in a text, matching whole consecutive words.

    Matching ignores case, accents and punctuation. The result has the remaining columns of
    both DataFrames. N-grams are generated only at positions that match a phrase's first word,
    and only for the lengths of the phrases that start with that word.
    """
    words = F.col("words")
    phrase_tokens = phrases.withColumn("words", text.words(F.col(phrase_col))).drop(
        phrase_col
    )
    phrase_tokens = materialize(phrase_tokens.where(F.size(words) > 0))
    first_words = materialize(
        phrase_tokens.select(
            words[0].alias("word"), F.size(words).alias("length")
        ).distinct()
    )
    [max_length] = phrase_tokens.agg(F.zeroifnull(F.max(F.size(words)))).first()

    other_cols = [name for name in texts.columns if name != text_col]
    candidates = (
        texts.select(*other_cols, text.words(F.col(text_col)).alias("words"))
        .select("*", F.posexplode(words).alias("at", "word"))
        .select(
            *other_cols,
            "word",
            F.slice(words, F.col("at") + 1, max_length).alias("words")
        )
    )
    ngrams = skew_join(candidates, first_words, ["word"])
    ngrams = ngrams.select(
        *other_cols, F.slice(words, 1, F.col("length")).alias("words")
    )
    return skew_join(ngrams, phrase_tokens, ["words"]).drop("words")
