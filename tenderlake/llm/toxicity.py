"""Toxicity scoring with a weighted lexicon learned from labelled documents."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tenderlake.llm.corpus import bounded_sample, text_bytes
from tenderlake.llm.lexicon import Matcher, normalize_words
from tenderlake.operators.snapshot import materialize

THRESHOLD = 0.7
EXAMPLES_PER_CLASS = 4_000
MAX_TERMS = 50_000
# Harmless English phrases that contain a word which is an insult on its own.
EXCEPTIONS = (
    "circus clown",
    "dumb waiter",
    "garbage collection",
    "idiot proof",
    "jerk chicken",
    "pathetic fallacy",
    "soap scum",
    "trash bag",
)

_STEM_LENGTHS = range(3, 9)
# Minimum toxic-to-clean frequency ratio and log-likelihood ratio for selecting a term.
_MIN_LIFT = 10.0
_MIN_EVIDENCE = 9.0
# Smoothing added to every text's length, so a single word cannot dominate a short text's score.
_PADDING_WORDS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and a logistic function that maps term density to a score.

    Density is the total weight of the matches, minus a per-word ``allowance``, divided by the
    square root of the text length. The allowance stops incidental matches from accumulating in
    long clean texts, and the square root stops a long text from diluting an abusive passage. The
    logistic function takes the square root of the density, so the first matches contribute most.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    intercept: float = -4.0
    slope: float = 10.0
    allowance: float = 0.0


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and the distinct matched ``terms``.

    Scoring uses the full text and no other column. Null or empty text scores the same as text with
    no matches. Null and duplicate ids are passed through. Empty input returns an empty result.
    """
    matched = docs.select("doc_id", _match_terms(docs, model).alias("found"))
    return matched.select(
        "doc_id", _score(F.col("found"), model).alias("score"), "found.terms"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``, with all their columns. Requires no shuffle."""
    return docs.where(_score(_match_terms(docs, model), model) < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTIONS,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit the lexicon and score calibration on documents in ``labels`` (``doc_id``, ``toxic``).

    Samples at most ``examples_per_class`` documents per class and reads each in full. Selects up
    to ``max_terms`` words and stems that are far more frequent in toxic text, weighted by the log
    of that frequency ratio. The allowance is the geometric mean of the weight per word in clean
    and in toxic text.

    Label rows containing a null are ignored, and a document with conflicting labels is treated as
    toxic. If either class has no examples, the lexicon is empty and every text scores low.
    """
    doc_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = materialize(doc_labels.join(docs.select("doc_id"), "doc_id", "semi"))
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel({}, exceptions)

    def sample_class(toxic: bool) -> DataFrame:
        class_labels = doc_labels.where(F.col("toxic") == toxic)
        return bounded_sample(
            class_labels, F.col("doc_id"), class_counts[toxic], examples_per_class
        )

    sampled_labels = F.broadcast(sample_class(True).union(sample_class(False)))
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = materialize(
        texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )

    model = ToxicityModel(_select_discriminative_terms(examples, max_terms), exceptions)
    if not model.weights:
        return model
    matched = materialize(
        examples.select(_match_terms(examples, model).alias("found"), "toxic")
    )
    rates = (
        matched.groupBy("toxic")
        .agg(F.sum("found.weight") / F.sum("found.words"))
        .collect()
    )
    model = replace(
        model, allowance=round(math.sqrt(math.prod(rate for _, rate in rates)), 9)
    )
    points = matched.select(_sqrt_density(F.col("found"), model), "toxic").collect()
    intercept, slope = _fit_platt_scaling(
        *np.array(sorted(points), float).T, class_counts
    )
    return replace(model, intercept=intercept, slope=slope)


def _match_terms(docs: DataFrame, model: ToxicityModel) -> Column:
    """Return a struct of word count (``words``), total match ``weight`` and matched ``terms``."""
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(
        ({**model.weights}, [*model.exceptions])
    )
    result_type = pa.struct(
        {"words": pa.int64(), "weight": pa.float64(), "terms": pa.list_(pa.string())}
    )

    def compute_match_stats(
        matcher: Matcher, text: bytes
    ) -> tuple[int, float, list[str]]:
        words = normalize_words(text)
        hits = matcher.hits(words)
        return (
            len(words),
            sum(weight for weight, _ in hits),
            sorted({term for _, term in hits}),
        )

    @F.arrow_udf("words long, weight double, terms array<string>")
    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(*lexicon_bc.value)
        for texts in batches:
            yield pa.array(
                [compute_match_stats(matcher, text.as_py()) for text in texts],
                result_type,
            )

    return match_batches(text_bytes())


def _sqrt_density(match_stats: Column, model: ToxicityModel) -> Column:
    excess = F.greatest(
        match_stats["weight"] - model.allowance * match_stats["words"], F.lit(0.0)
    )
    return F.sqrt(excess / F.sqrt(match_stats["words"] + _PADDING_WORDS))


def _score(match_stats: Column, model: ToxicityModel) -> Column:
    return 1 / (
        1 + F.exp(-(model.intercept + model.slope * _sqrt_density(match_stats, model)))
    )


def _select_discriminative_terms(
    examples: DataFrame, max_terms: int
) -> dict[str, float]:
    """Return weights for the words and stems that are significantly more frequent in toxic text."""
    counts = materialize(_count_word_contexts(examples))
    total_toxic, total_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return {}
    word = F.col("word")
    toxic = F.col("toxic")
    clean = F.col("clean")
    prior_odds = total_toxic / total_clean

    def extract_stem(length: int) -> Column:
        return F.when(
            F.length(word) >= length, F.concat(word.substr(1, length), F.lit("*"))
        )

    def log_likelihood_term(observed: Column, expected_share: float) -> Column:
        return F.zeroifnull(
            observed * F.ln(observed / ((toxic + clean) * expected_share))
        )

    llr = log_likelihood_term(
        toxic, prior_odds / (1 + prior_odds)
    ) + log_likelihood_term(clean, 1 / (1 + prior_odds))
    lift = toxic / (clean + 0.5) / prior_odds
    in_multiple_docs = (F.min("first_doc") < F.max("last_doc")).alias("in_several")
    terms = F.array_compact(F.array(word, *map(extract_stem, _STEM_LENGTHS)))
    ranked_terms = (
        counts.withColumn("term", F.explode(terms))
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"), in_multiple_docs)
        .where(F.col("in_several") & (lift >= _MIN_LIFT) & (llr >= _MIN_EVIDENCE))
        .orderBy(llr.desc(), "term")
        .select("term", "toxic", "clean", F.ln(lift).alias("weight"))
    )
    return _prune_redundant_stems(ranked_terms.take(max_terms), prior_odds)


def _prune_redundant_stems(terms: list[Row], prior_odds: float) -> dict[str, float]:
    """Keep a stem only if its occurrences not covered by longer terms still indicate toxicity."""
    weights = {}
    covered_counts = defaultdict(lambda: np.zeros(2))
    for row in sorted(
        terms, key=lambda row: (-len(row.term.rstrip("*")), len(row.term))
    ):
        residual = (row.toxic, row.clean) - covered_counts[row.term]
        if residual[0] > _MIN_LIFT / 2 * prior_odds * residual[1]:
            weights[row.term] = row.weight
            for stem in {f"{row.term[:length]}*" for length in _STEM_LENGTHS}:
                covered_counts[stem] += residual
    return weights


def _count_word_contexts(examples: DataFrame) -> DataFrame:
    """Count each ``word``'s distinct neighbour pairs per class, so duplicate text counts once."""

    @F.arrow_udf("array<string>")
    def normalize_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [normalize_words(text.as_py()) for text in texts], pa.list_(pa.string())
        )

    words = F.col("word")
    prev_words = F.array_prepend(words, "").alias("before")
    next_words = F.slice(words, 2, F.size(words)).alias("after")
    contexts = (
        examples.select("doc_id", "toxic", normalize_texts(text_bytes()).alias("word"))
        .select(
            "doc_id", "toxic", F.inline(F.arrays_zip(prev_words, words, next_words))
        )
        .where(words.isNotNull())
        .groupBy("word", "toxic", F.xxhash64("before", "after"))
        .agg(F.min(F.when(F.col("toxic"), F.col("doc_id"))).alias("toxic_doc"))
    )
    return contexts.groupBy("word").agg(
        F.count_if("toxic").alias("toxic"),
        F.count_if(~F.col("toxic")).alias("clean"),
        F.min("toxic_doc").alias("first_doc"),
        F.max("toxic_doc").alias("last_doc"),
    )


def _fit_platt_scaling(
    density: np.ndarray, toxic: np.ndarray, class_counts: Mapping[bool, int]
) -> list[float]:
    """Fit Platt scaling by Newton's method, reweighting classes to the full label distribution."""
    positives = toxic.sum()
    negatives = (1 - toxic).sum()
    target = np.where(toxic, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    sample_weight = np.where(
        toxic, class_counts[True] / positives, class_counts[False] / negatives
    )
    features = np.column_stack([np.ones_like(density), density])

    def log_loss(coefs: np.ndarray) -> float:
        return sample_weight @ (
            np.logaddexp(0, features @ coefs) - target * (features @ coefs)
        )

    coefs = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = features.T * (sample_weight * probs * (1 - probs)) @ features
        step = np.linalg.lstsq(
            hessian, features.T @ (sample_weight * (target - probs))
        )[0]
        coefs = min(
            (coefs + step * step_size for step_size in (0, 1, 0.5, 0.1)), key=log_loss
        )
    return coefs.tolist()
