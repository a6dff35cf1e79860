"""Tests for the LLM queries and the corpus pipeline against the dataset."""

import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tenderlake import plain_sql
from tenderlake.llm import queries
from tenderlake.llm.simhash import fingerprint
from tenderlake.llm.tokens import resolve_tokenizer_path
from tenderlake.operators.snapshot import materialize
from tenderlake.session import new_scratch_path
from tenderlake.sources.folder import Folder
from tests.comparison import assert_matches_sql
from tests.llm.corpora import make_documents, make_edge_case_documents, words_of
from tests.rows import create_df, values

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def docs(data_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/documents.parquet")


def join_to_documents(result_df, docs: pd.DataFrame) -> pd.DataFrame:
    result = result_df.toPandas()
    assert sorted(result.doc_id) == sorted(docs.doc_id)
    return result.merge(docs)


def assign_folds(df: pd.DataFrame, num_folds: int) -> pd.Series:
    return df.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.mark.parametrize("query", [queries.exact_dedup, queries.substring_dedup])
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), plain_sql.of(query), data_dir)


def test_source_mix_meets_targets(spark, data_dir, docs):
    result = join_to_documents(queries.source_mix(spark, data_dir), docs)
    assert (result["size"] == result.text.map(words_of).map(len)).all()
    sources = result.groupby("source").agg({"taken": "sum", "target": "first"})
    weights = np.resize([1, 2, 3], len(sources))
    assert sources.target.to_numpy() == pytest.approx(
        result["size"].sum() * weights / weights.sum()
    )
    assert sources.taken.to_numpy() == pytest.approx(
        sources.target.to_numpy(), rel=0.05
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, data_dir, docs
):
    result = join_to_documents(queries.toxicity_scores(spark, data_dir), docs)
    assert (result.held_out == (assign_folds(result, 3) == 1)).all()
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.7)).all()
    )
    held_out = result[result.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    rejection_rate = held_out.groupby("toxic").predicted.mean()
    assert rejection_rate[0] <= 0.01 and rejection_rate[1] >= 0.75


def test_language_id_accuracy_on_held_out_documents(spark, data_dir, docs):
    result = join_to_documents(queries.language_id(spark, data_dir), docs)
    assert (result.held_out == (assign_folds(result, 4) == 2)).all()
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.98


def test_packing_preserves_token_ids_and_fills_sequences(spark, data_dir, docs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.VOCABULARY))
    expected = []
    for doc_id, text in zip(docs.doc_id, docs.text):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected += [
            (doc_id, start, zlib.crc32(ids[start:][:2048]))
            for start in range(0, len(ids), 2048)
        ]
    result = queries.best_fit_packing(spark, data_dir).toPandas()
    assert sorted(zip(result.doc_id, result.start, result.ids_crc32)) == sorted(
        expected
    )
    assert result.length.sum() >= 0.995 * 2048 * result.sequence_id.nunique()


def test_fingerprints_are_hex_encoded(spark, data_dir, docs):
    result = join_to_documents(queries.simhash_dedup(spark, data_dir), docs)
    expected = [f"{fingerprint(text.encode()) % 2**64:016x}" for text in result.text]
    assert list(result.fingerprint) == expected


def test_adding_shard_moves_rows_only_to_new_shard(spark, data_dir, docs):
    result = join_to_documents(queries.hash_tree_shards(spark, data_dir), docs)
    encoded = result.text.map(str.encode)
    assert (result["size"] == encoded.map(len) + 8).all()
    assert (result.text_crc32 == encoded.map(zlib.crc32)).all()
    assert set(result.shard) == set(range(24))
    assert set(result.grown_shard[result.grown_shard != result.shard]) == {24}


def test_embedding_link_counts_match_brute_force(spark, data_dir):
    embeddings = pd.read_parquet(f"{data_dir}/embeddings.parquet").sort_values("vec_id")
    vectors = np.stack(embeddings.embedding).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = list(
        zip(embeddings.vec_id, (vectors @ vectors.T >= 0.9).sum(axis=1) - 1)
    )
    assert (
        values(queries.embedding_dedup(spark, data_dir), "vec_id", "n_links")
        == expected
    )


def test_token_rules_are_mined_from_site_rules_without_labels(
    spark, data_dir, tmp_path
):
    queries.table(spark, data_dir, "pages").write.parquet(f"{tmp_path}/pages.parquet")
    create_df(LABEL_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    result = queries.url_verdicts(spark, str(tmp_path)).toPandas()
    assert sorted(result.page_id) == sorted(
        pd.read_parquet(f"{data_dir}/pages.parquet").page_id
    )
    mined = result.dropna(subset="token_rule")
    assert mined.rule.isna().all() and set(mined.verdict) == set(result.verdict) == {
        "allow",
        "block",
    }


def test_mined_rules_rarely_block_clean_pages(spark, data_dir):
    result = queries.url_verdicts(spark, data_dir).toPandas()
    assert sorted(result.page_id) == sorted(
        pd.read_parquet(f"{data_dir}/pages.parquet").page_id
    )
    result["doc_id"] = result.path.str.extract(r"(\d+)").astype(int)
    clean = pd.read_parquet(f"{data_dir}/labels.parquet").query(
        "quality == 1 and toxic == 0"
    )
    assert (result[result.rule.isna()].merge(clean).verdict == "block").mean() <= 0.01


def test_rules_mined_from_labels_generalize_to_unlabelled_pages(spark, tmp_path):
    # The sites and their labels are synthetic.
    sites = {
        "cheap-pills": (0, 0),
        "cheap-maps": (1, 0),
        "angry-forum": (1, 1),
        "pills": (1, 0),
    }
    doc_sites = list(enumerate([*sites] * 12))
    pages = [
        (-n, f"http://{site}.org/a/{n}{('', '/', '.html')[n % 3]}")
        for n, site in doc_sites
    ]
    pages += [(1, None), (2, f"http://other.org/{'9' * 19}"), (3, "http://other.org/")]
    labels = [(n, *sites[site]) for n, site in doc_sites[:32]] * 2 + [
        (None, 0, 1),
        (33, None, None),
    ]
    create_df("page_id long, url string", pages).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    create_df(LABEL_SCHEMA, labels).write.parquet(f"{tmp_path}/labels.parquet")
    blocked_df = queries.url_verdicts(spark, str(tmp_path)).where("verdict = 'block'")
    assert values(blocked_df, "page_id") == sorted(
        -n for n, site in doc_sites if sites[site] != (1, 0)
    )


def test_each_pipeline_stage_transforms_its_input(spark, data_dir, docs):
    near_duplicates = docs.nlargest(3, "n_chars").assign(
        doc_id=[10**6 + n for n in range(3)]
    )
    docs = pd.concat(
        [docs, near_duplicates.assign(text=near_duplicates.text + " postscript")]
    )
    df, outputs = spark.createDataFrame(docs), []
    for _, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, data_dir))
        outputs.append(df.toPandas())
    clean, exact_deduped, near_deduped, mixed, packed = outputs
    for before, after in zip([docs, clean, exact_deduped, near_deduped], outputs):
        assert list(after.columns) == list(docs.columns)
        assert set(after.itertuples(index=False)) < set(before.itertuples(index=False))

    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    retention_rate = labels.doc_id.isin(clean.doc_id).groupby(labels.toxic).mean()
    assert retention_rate[0] >= 0.99 and retention_rate[1] <= 0.15
    assert len(exact_deduped) == clean.text.map(words_of).map("".join).nunique()
    assert near_deduped.text.map(str.encode).map(fingerprint).is_unique
    assert mixed.doc_id.duplicated().any()
    assert sorted(packed.doc_id[packed.piece == 0]) == sorted(mixed.doc_id)


@pytest.mark.parametrize("odd", [True, False], ids=["odd rows", "no rows"])
def test_pipeline_completes_and_cleans_up_intermediate_output(spark, tmp_path, odd):
    docs_df = make_edge_case_documents() if odd else make_documents([])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    create_df("doc_id long, toxic int", [(4, None)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    scratch = Folder(spark, new_scratch_path(spark, "unused").rpartition("/")[0])
    entries_before = scratch.names()
    packed_ids = set(values(corpus_pipeline.run(spark, str(tmp_path)), "doc_id"))
    assert packed_ids == ({None, -(2**63), 4} if odd else set())
    assert len(scratch.names()) == len(entries_before) + 1
