"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the dataset directory, and processes the
full output of the previous stage. All but the last return rows of ``documents``, preserving any
extra columns. Null text is treated as empty throughout, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tenderlake.llm import mixing, toxicity
from tenderlake.llm.exact_dedup import drop_exact_duplicates
from tenderlake.llm.queries import SOURCE_WEIGHTS, compute_packed_digests, table
from tenderlake.llm.simhash import drop_near_duplicates
from tenderlake.operators.snapshot import temporary_snapshots
from tenderlake.sources.folder import ScratchFolder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on the dataset's labels. Empty texts are kept."""
    model = toxicity.fit_toxicity(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows by text, ignoring whitespace differences. IDs need not be unique."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each SimHash near-duplicate cluster, nulls last."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole rows so that each source, including null, has its target share of words."""
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.round_robin_weights(SOURCE_WEIGHTS))
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every chunk into a sequence. Upsampled documents are packed once per copy."""
    return compute_packed_digests(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("simhash_dedup", without_near_copies),
    ("source_mix", mixed),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents, through Parquet files under ``spark.checkpoint.dir``.

    A stage's files are discarded once the next stage has been written, so the scratch space never
    holds more than two copies of the corpus, and in the end only the result.
    """
    docs = table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = ScratchFolder(spark, name)
        with temporary_snapshots():
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(folder.path)
        if previous_folder:
            previous_folder.discard()
        docs = spark.read.schema(stage_df.schema).parquet(folder.path)
        previous_folder = folder
    return docs
