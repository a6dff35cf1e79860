"""Remove duplicate substrings with prefix-partitioned suffix trees.

The full suffix tree of the corpus is never built. Suffixes are partitioned by their leading words,
and a prefix with too many suffixes is extended until each group fits in memory. Each group is a
subtree that one task searches independently (see ``suffix_trees``).
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.llm.batches import slice_by_size, map_groups
from tenderlake.llm.corpus import (
    WHITE_SPACE,
    WORD,
    text_or_empty,
    word_count,
    split_words,
)
from tenderlake.llm.suffix_trees import build_anchored_runs, search_subtrees
from tenderlake.operators.sieve import flag_probable_matches, prefilter_by_keys
from tenderlake.operators.skew import skew_join
from tenderlake.operators.snapshot import materialize
from tenderlake.session import overridden

WINDOW_WORDS = 50
MAX_SUFFIXES = 2_000

# Identify a suffix's source document by its id (null maps to the largest value) and text hash.
_DOCUMENT_KEYS = ["owner", "content"]
_RUN_SCHEMA = "owner long, content long, start int, windows int, lead int, prefix long"
_BYTES_PER_BATCH = 2**20
# Shuffle files are no longer needed once a step has been materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, max_suffixes: int = MAX_SUFFIXES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns, for every row, ``doc_id``, ``n_words``, ``n_removed``, the maximal ``removed`` spans
    (``start`` and ``end`` as zero-based word offsets) and the remaining ``text``, in which each
    word keeps its trailing whitespace. Windows are compared on the original input, and the result
    is exact. Subtrees are limited to roughly ``max_suffixes`` leaves, however common a passage is.

    Duplicates within a document, or between rows with the same id, are kept. A null id is treated
    as the largest. Null text is treated as empty, and text shorter than a window is never
    changed. Duplicate rows are preserved, and empty input returns an empty result.
    """
    texts = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("owner"),
        F.xxhash64("text").alias("content"),
        text_or_empty().alias("text"),
    )
    with overridden(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        spans = materialize(
            _merge_spans(_find_duplicate_spans(texts, window, max_suffixes))
        )

    # Most texts have nothing to remove, so keep them out of the join to avoid shuffling them.
    texts = flag_probable_matches(texts, spans, ["owner"], "affected")
    affected = texts.where("affected").join(spans, _DOCUMENT_KEYS, "left")
    removed = F.coalesce("removed", F.array())
    n_removed = F.aggregate(
        removed, F.lit(0), lambda acc, span: acc + (span.end - span.start)
    )
    return affected.unionByName(
        texts.where("NOT affected"), allowMissingColumns=True
    ).select(
        "doc_id",
        word_count(F.col("text")).alias("n_words"),
        n_removed.cast("long").alias("n_removed"),
        removed.alias("removed"),
        F.when(F.isnull("removed"), F.col("text"))
        .otherwise(_remove_spans(removed))
        .alias("text"),
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, max_suffixes: int
) -> DataFrame:
    """Return the duplicate spans, which may overlap.

    Extending a prefix cannot separate copies of the same passage, so a hot prefix is first salted
    and searched per bucket, which resolves all but one copy in each bucket. If the prefix is still
    hot, it is extended. Once it reaches the window length, each group is a single tree node.
    """
    min_prefix_words = max(1, window // 3)
    runs = materialize(_build_runs(texts, window, min_prefix_words))
    suffixes = _with_excerpts(_filter_shared_prefixes(runs), texts, window)
    duplicates = []
    for next_prefix_words in (min_prefix_words, max(1, 2 * window // 3), window):
        results = materialize(
            _search_subtrees(suffixes, window, next_prefix_words, max_suffixes)
        )
        duplicates.append(results.where(F.isnull("excerpt")))
        unresolved = results.where(F.isnotnull("excerpt"))
        if not unresolved.count():
            break
        suffixes = _filter_shared_prefixes(unresolved)
    else:
        min_owners = suffixes.groupBy("excerpt").agg(F.min("owner").alias("earliest"))
        duplicates.append(
            skew_join(suffixes, materialize(min_owners), ["excerpt"]).where(
                "owner > earliest"
            )
        )
    end = (F.col("start") + F.col("windows") + (window - 1)).alias("end")
    return reduce(
        DataFrame.union, [df.select(*_DOCUMENT_KEYS, "start", end) for df in duplicates]
    )


def _build_runs(texts: DataFrame, window: int, prefix_words: int) -> DataFrame:
    """Group the windows of every text into anchored runs, without excerpts."""

    def build_run_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(batch["text"], _BYTES_PER_BATCH):
                runs = build_anchored_runs(
                    batch["text"][rows].to_pylist(), window, prefix_words
                )
                doc_keys = batch[rows].select(_DOCUMENT_KEYS).take(runs.pop("row"))
                yield pa.record_batch(
                    dict(zip(_DOCUMENT_KEYS, doc_keys.columns), **runs)
                )

    return texts.select(*_DOCUMENT_KEYS, F.col("text").cast("binary")).mapInArrow(
        build_run_batches, _RUN_SCHEMA
    )


def _filter_shared_prefixes(runs: DataFrame) -> DataFrame:
    """Keep runs whose prefix occurs in multiple documents, and add the prefix's ``count``."""
    is_shared = (F.min("owner") < F.max("owner")).alias("is_shared")
    prefixes = runs.groupBy("prefix").agg(F.count("*").alias("count"), is_shared)
    shared_prefixes = materialize(prefixes.where("is_shared").drop("is_shared"))
    return skew_join(runs, shared_prefixes, ["prefix"], counts=shared_prefixes)


def _with_excerpts(runs: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Add the words each run covers as ``excerpt``. Texts without a run are not shuffled."""

    def with_excerpt(run: Column) -> Column:
        excerpt = F.slice("words", run.start + 1, run.windows + (window - 1))
        return run.withField("excerpt", F.concat_ws(" ", excerpt).cast("binary"))

    distinct_runs = F.collect_set(
        F.struct("start", "windows", "lead", "prefix", "count")
    )
    runs_by_doc = materialize(
        runs.groupBy(*_DOCUMENT_KEYS).agg(distinct_runs.alias("runs"))
    )
    return (
        prefilter_by_keys(texts, runs_by_doc, ["owner"])
        .join(runs_by_doc, _DOCUMENT_KEYS)
        .select(*_DOCUMENT_KEYS, "runs", split_words(F.col("text")).alias("words"))
        .select(*_DOCUMENT_KEYS, F.inline(F.transform("runs", with_excerpt)))
    )


def _search_subtrees(
    suffixes: DataFrame, window: int, next_prefix_words: int, max_suffixes: int
) -> DataFrame:
    """Build and search one subtree per prefix, or per salt bucket for hot prefixes."""
    salted = suffixes.withColumn("parts", F.ceil(F.col("count") / max_suffixes)).drop(
        "count"
    )
    salted = salted.withColumn(
        "part", F.pmod(F.xxhash64(*_DOCUMENT_KEYS, "start"), "parts")
    )
    search = partial(
        search_subtrees, window=window, next_prefix_words=next_prefix_words
    )
    return map_groups(
        salted, ["prefix", "part"], search, f"{_RUN_SCHEMA}, excerpt binary"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted ``removed`` array."""
    window_spec = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("passage", F.count_if("after_gap").over(window_spec))
        .groupBy(*_DOCUMENT_KEYS, "passage")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_list("span")).alias("removed"))
    )


def _remove_spans(spans: Column) -> Column:
    """Return the text with the given spans removed."""

    def concat_remaining(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(words))
        gaps = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.concat_ws("", F.flatten(gaps))

    # Bind the words to a lambda argument so the text is split once rather than once per gap.
    words_with_spaces = F.regexp_extract_all(
        "text", F.lit(f"{WORD}[{WHITE_SPACE}]*"), 0
    )
    return F.transform(F.array(words_with_spaces), concat_remaining)[0]
