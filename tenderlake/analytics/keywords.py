"""Keyword alerts and word frequencies for procurement object descriptions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake import schemas
from tenderlake.functions import numbers, text
from tenderlake.operators.phrases import find_phrases
from tenderlake.operators.ranking import top_n_per_group
from tenderlake.operators.skew import null_safe_join
from tenderlake.plans import enrichment


def remove_accents(landing: DataFrame) -> DataFrame:
    """Return the ID and the free-text columns, trimmed and accent-folded for search."""
    normalized_cols = [
        text.fold_accents(text.strip(F.col(name))).alias(name)
        for name in schemas.FREE_TEXT_COLUMNS
    ]
    return landing.select("id", *normalized_cols)


def find_term_matches(
    notices: DataFrame, terms: DataFrame, today: date, *extra_cols: str
) -> DataFrame:
    """Find every occurrence of a watched term in open notices, applying its state filter if set."""
    state = text.upper_trim(F.col("uf"))
    is_candidate = F.col("id").isNotNull() & enrichment.is_open(today)
    texts = notices.where(is_candidate).select(
        "id", *extra_cols, state.alias("uf"), "objeto_compra"
    )
    watched_terms = terms.select(
        "perfil_id", "termo_id", state.alias("watched_uf"), "termo"
    )
    matches = find_phrases(texts, "objeto_compra", watched_terms, "termo")
    state_matches = F.col("watched_uf").isNull() | (F.col("watched_uf") == F.col("uf"))
    return matches.where(state_matches).select(
        "perfil_id", "id", *extra_cols, "termo_id"
    )


def build_alerts(landing: DataFrame, terms: DataFrame, today: date) -> DataFrame:
    """Build one alert per profile and open notice that matches any of the profile's keywords."""
    matches = find_term_matches(landing, terms, today)
    return matches.groupBy("perfil_id", "id").agg(
        F.count_distinct("termo_id").alias("matched_terms"),
        F.min("termo_id").alias("first_termo_id"),
    )


def top_words(landing: DataFrame, count: int = 20, min_length: int = 5) -> DataFrame:
    """Return each method's top words by document frequency, with their share of its notices."""
    keys = ["modalidade_id"]
    words = F.array_distinct(text.words(F.col("objeto_compra"), min_length))
    notice_words = landing.select(*keys, F.explode(words).alias("word"))
    counts = notice_words.groupBy(*keys, "word").agg(F.count("*").alias("notices"))
    ranked_words = top_n_per_group(counts, keys, [F.desc("notices"), "word"], count)
    share = numbers.percentage(F.col("notices"), F.col("count")).alias("pct_of_method")
    with_totals = null_safe_join(ranked_words, landing.groupBy(*keys).count(), keys)
    return with_totals.select(*keys, "position", "word", "notices", share)
