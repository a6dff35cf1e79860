"""Queries that run each corpus operator with production settings on a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm import language, mixing, packing, sharding, tokens, toxicity, urls
from tenderlake.llm.corpus import text_bytes, text_or_empty, split_words
from tenderlake.llm.embeddings import find_embedding_duplicates
from tenderlake.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from tenderlake.llm.simhash import find_simhash_duplicates
from tenderlake.llm.substrings import remove_duplicate_substrings
from tenderlake.operators.skew import skew_join
from tenderlake.operators.snapshot import materialize

SOURCE_WEIGHTS = (1, 2, 3)
VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
SHARDS = sharding.ShardTree.even(regions=2, racks_per_region=3, shards_per_rack=4)
SITE_RULES = (
    urls.SiteRule(urls.ALLOW, "com"),
    urls.SiteRule(urls.BLOCK, "example.com", "/en/"),
    urls.SiteRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.SiteRule(urls.BLOCK, "net", "/es/"),
    urls.SiteRule(urls.BLOCK, "net", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def compute_packed_digests(docs: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with a checksum."""
    tokenizer_path = tokens.resolve_tokenizer_path(VOCABULARY)
    pieces = tokens.tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a mix the same size as the corpus."""
    docs = table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.round_robin_weights(SOURCE_WEIGHTS)).drop("key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third from training for evaluation."""
    docs = table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    model = toxicity.fit_toxicity(
        docs, table(spark, data_dir, "labels").where(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.array_join("terms", " ").alias("terms"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster."""
    return find_embedding_duplicates(table(spark, data_dir, "embeddings"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and a digest for cross-corpus matching."""
    digest = F.sha2(remove_whitespace(text_or_empty()), 256).alias("text_sha256")
    return find_exact_duplicates(table(spark, data_dir, "documents"), digest)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training for evaluation."""
    docs = table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    preds = language.identify_languages(
        docs, language.fit_language_model(docs.where(~held_out))
    )
    return preds.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document piece."""
    return compute_packed_digests(table(spark, data_dir, "documents"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate cluster."""
    clusters = find_simhash_duplicates(table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def hash_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more shard were added."""
    last = SHARDS.shards[-1]
    expanded_tree = SHARDS.grown(
        sharding.Shard(last.number + 1, last.region, last.rack)
    )
    sharded = sharding.assign_shards(
        table(spark, data_dir, "documents"),
        SHARDS,
        # Stored size is the text length plus an 8-byte id.
        (F.octet_length(text_bytes()).cast("long") + 8).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        expanded_tree.shard_of(F.col("doc_id")).alias("grown_shard"),
    )
    strategy = F.lit("key").alias("law")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", "grown_shard"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and a digest of the remaining text."""
    digest = F.sha2(F.concat_ws(" ", split_words(F.col("text"))), 256).alias(
        "kept_sha256"
    )
    cleaned = remove_duplicate_substrings(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by site rule, falling back to rules mined from labelled pages."""
    pages = table(spark, data_dir, "pages")
    token_rules = urls.mine_token_rules(
        _label_pages(pages, table(spark, data_dir, "labels"))
    )
    return urls.classify_urls(pages, SITE_RULES, token_rules)


def _label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Label each ``url`` with its site rule's ``verdict``, falling back to its document's labels.

    Pages are joined to labels on the document id at the end of the URL path. Toxic or low-quality
    documents are blocked. The verdict is null for pages with neither a site rule nor a label.
    """
    should_block = (F.col("toxic") == 1) | (F.col("quality") == 0)
    flags = (
        labels.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.max(should_block).alias("unfit"))
    )
    doc_id = (
        F.regexp_extract("path", r"/(\d{1,19})(\.\w+|/)?\z", 1)
        .try_cast("long")
        .alias("doc_id")
    )
    site_verdicts = urls.apply_site_rules(pages, SITE_RULES).select(
        "url", "verdict", doc_id
    )
    label_verdict = F.when(F.col("unfit"), urls.BLOCK).when(~F.col("unfit"), urls.ALLOW)
    labelled = skew_join(site_verdicts, materialize(flags), ["doc_id"], "left")
    return labelled.select("url", F.coalesce("verdict", label_verdict).alias("verdict"))


def _assign_fold(num_folds: int) -> Column:
    """Assign a deterministic fold by hashing ``doc_id``. Null ids go to fold zero."""
    return (
        F.zeroifnull(F.crc32(F.col("doc_id").cast("string").cast("binary"))) % num_folds
    )
