"""Discover procurement topics from the object descriptions.

A description names only one or two items amid boilerplate, which is too sparse for a topic model.
Instead, texts are embedded so that co-occurring items are close together, and then clustered.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.functions import numbers, text
from tenderlake.learning.clustering import assign_clusters
from tenderlake.learning.cooccurrence import embed_texts
from tenderlake.operators.ranking import top_n_per_group
from tenderlake.operators.snapshot import materialize

LABEL_WORDS = 6


def object_topics(landing: DataFrame, topics: int = 12) -> DataFrame:
    """Return one row per topic with its most distinctive words, notice count and total estimate.

    Every notice with at least one word in its object is assigned a topic. The rest are
    aggregated under a null ``topic``.
    """
    full_description = F.when(
        F.col("objeto_compra").rlike(r"[\p{L}\d]"), F.col("objeto_compra")
    )
    words = text.words(F.coalesce(full_description, "objeto", F.lit("")))
    # Deduplicate before embedding, so the words of a repeated text do not look like boilerplate.
    texts = materialize(
        landing.withColumn("words", F.sort_array(F.array_distinct(words)))
        .groupBy("words")
        .agg(
            F.count("*").alias("weight"),
            numbers.total(
                numbers.to_exact_amount(F.zeroifnull("valor_total_estimado"))
            ).alias("estimate"),
        )
    )
    has_words = F.size("words") > 0
    clustered_df = assign_clusters(
        embed_texts(texts.where(has_words), topics), topics, "topic"
    )
    assignments = materialize(
        clustered_df.drop("features").unionByName(
            texts.where(~has_words), allowMissingColumns=True
        )
    )

    [num_notices] = texts.agg(F.zeroifnull(F.sum("weight"))).first()
    topic_totals = assignments.groupBy("topic").agg(
        F.sum("weight").alias("notices"),
        numbers.percentage(F.sum("weight"), F.lit(num_notices)).alias("pct_of_notices"),
        numbers.to_cents(numbers.total("estimate")).alias("estimate_total"),
    )
    labels = _label_topics(assignments, topic_totals.select("topic", "pct_of_notices"))
    return labels.join(topic_totals, "topic", "right").orderBy(
        F.desc("notices"), "topic"
    )


def _label_topics(assignments: DataFrame, topic_shares: DataFrame) -> DataFrame:
    """Label each topic with the words that are both frequent and overrepresented in it."""
    word_counts = assignments.withColumn("word", F.explode("words")).groupBy(
        "topic", "word"
    )
    word_counts = word_counts.agg(F.sum("weight").alias("notices")).join(
        F.broadcast(topic_shares), "topic"
    )
    notices = F.col("notices")
    pct_of_word = numbers.percentage(
        notices, F.sum(notices).over(Window.partitionBy("word"))
    )
    word_scores = word_counts.withColumn(
        "telling", notices * (pct_of_word - F.col("pct_of_notices")) ** 3
    )
    top_words = top_n_per_group(
        word_scores, ["topic"], [F.desc("telling"), "word"], LABEL_WORDS
    )
    label = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", "word")))["word"], ", "
    )
    return top_words.groupBy("topic").agg(label.alias("top_words"))
