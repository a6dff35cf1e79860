"""Tests for the ML models, evaluated on held-out notices against naive baselines."""

import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import functions as F

from tenderlake.learning import cooccurrence, predictors, queries, segments, topics
from tenderlake.session import overridden
from tenderlake.sources import dataset
from tests.rows import create_df, landing, values


@pytest.fixture(scope="module")
def notices(rough_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{rough_dir}/raw_licitacoes.parquet")


@pytest.fixture(scope="module")
def early(notices) -> pd.DataFrame:
    return notices[notices.data_publicacao_pncp < pd.Timestamp(queries.HELD_OUT_FROM)]


def test_imputed_estimates_beat_median_baseline(spark, rough_dir, notices, early):
    scored = queries.impute_estimates(spark, rough_dir).toPandas()
    training = early.valor_total_estimado[early.valor_total_estimado > 0]
    assert len(scored) == len(notices) - len(training)
    assert scored.predicted_estimate.between(0, np.inf, inclusive="neither").all()

    labelled = scored[scored.valor_total_estimado > 0]
    error = (
        np.log(labelled.predicted_estimate / labelled.valor_total_estimado).abs().mean()
    )
    assert (
        error
        <= 0.75 * np.log(training.median() / labelled.valor_total_estimado).abs().mean()
    )


def test_predicted_awards_beat_median_ratio_baseline(spark, rough_dir, notices, early):
    scored = queries.predict_award_value(spark, rough_dir).toPandas()
    held_out = notices[
        notices.data_publicacao_pncp >= pd.Timestamp(queries.HELD_OUT_FROM)
    ]
    assert len(scored) == (held_out.valor_total_estimado > 0).sum()
    assert scored.predicted_award.between(0, np.inf, inclusive="neither").all()

    training = early.query("valor_total_estimado > 0 and valor_total_homologado > 0")
    ratio = (training.valor_total_homologado / training.valor_total_estimado).median()
    labelled = scored[scored.valor_total_homologado > 0]
    error, baseline_error = (
        np.log(predicted / labelled.valor_total_homologado).abs().median()
        for predicted in (
            labelled.predicted_award,
            labelled.valor_total_estimado * ratio,
        )
    )
    assert error <= 0.85 * baseline_error


def test_predicted_methods_beat_majority_class_baseline(
    spark, rough_dir, notices, early
):
    scored = queries.predict_method(spark, rough_dir).toPandas()
    training = early.modalidade_id.dropna()
    assert len(scored) == len(notices) - len(training)
    assert (
        scored.predicted_id.isin(training).all()
        and scored.confidence.between(0, 1).all()
    )

    labelled = scored.dropna(subset="modalidade_id")
    error = (labelled.predicted_id != labelled.modalidade_id).mean()
    assert error <= 0.6 * (training.mode()[0] != labelled.modalidade_id).mean()


def test_inferred_spheres_beat_majority_class_baseline(
    spark, rough_dir, notices, early
):
    scored = queries.infer_agency_sphere(spark, rough_dir).toPandas()
    training = early.orgao_esfera[early.orgao_esfera.isin(["E", "F", "M"])]
    assert len(scored) == len(notices) - len(training)
    assert scored.predicted_esfera.isin(training).all()

    labelled = scored[scored.orgao_esfera.isin(training)]
    error = (labelled.predicted_esfera != labelled.orgao_esfera).mean()
    assert error <= 0.3 * (training.mode()[0] != labelled.orgao_esfera).mean()


def test_results_are_independent_of_held_out_awards_and_partitioning(
    spark, rough_dir, tmp_path
):
    is_held_out = F.col("data_publicacao_pncp") >= str(queries.HELD_OUT_FROM)
    awards = F.when(is_held_out, 1.0).otherwise(F.col("valor_total_homologado"))
    altered_df = dataset.landing(spark, rough_dir).withColumn(
        "valor_total_homologado", awards
    )
    altered_df.repartition(7).write.parquet(dataset.landing_path(tmp_path))

    def run_queries(input_dir: str) -> tuple[list, list]:
        predicted = values(
            queries.predict_award_value(spark, input_dir), "predicted_award"
        )
        return predicted, values(queries.agency_segments(spark, input_dir))

    predicted, segmented = run_queries(rough_dir)
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert run_queries(str(tmp_path)) == (
            pytest.approx(predicted, rel=1e-9),
            segmented,
        )


def test_saved_model_normalizes_text_and_handles_unseen_names(spark, tmp_path):
    names = {f"Câmara de {town}": "M" for town in "ABCDE"} | {
        f"União {n}": "F" for n in range(3)
    }
    train_df = landing(
        *({"orgao_razao_social": n, "orgao_esfera": e} for n, e in names.items())
    )
    predictors.SpherePredictor().train(train_df, str(tmp_path / "model"))

    expected = {
        " UNIAO ": "F",
        "unia\u0303o": "F",
        "camara": "M",
        "Nunca visto": "M",
        None: "M",
    }
    test_df = landing(*({"orgao_razao_social": name} for name in expected))
    scored = predictors.SpherePredictor().score(test_df, str(tmp_path / "model"))
    assert dict(values(scored, "orgao_razao_social", "predicted_esfera")) == expected


def train_and_score(
    predictor: predictors.Predictor, train_rows: list, test_rows: list, path
):
    predictor.train(landing(*train_rows), f"{path}/model")
    return predictor.score(landing(*test_rows), f"{path}/model")


@pytest.mark.parametrize(
    ("predictor", "expected"),
    [
        (predictors.EstimatePredictor(), 1.0),
        (predictors.AwardPredictor(), pytest.approx(80.0)),
        (predictors.SpherePredictor(), "M"),
    ],
)
def test_predicts_constant_without_training_data(spark, tmp_path, predictor, expected):
    scored = train_and_score(
        predictor, [{}], [{"valor_total_estimado": 80.0}], tmp_path
    )
    assert values(scored, scored.columns[-1]) == [expected]


def test_method_predictor_raises_without_labelled_notices(spark, tmp_path):
    with pytest.raises(ValueError, match="no notices"):
        predictors.MethodPredictor().train(
            landing({"valor_total_estimado": 1.0}), str(tmp_path)
        )


def test_method_predictor_learns_large_vocabulary(spark, tmp_path):
    rows = [
        {"objeto": f"Compra de item{n}", "modalidade_id": n % 4} for n in range(4000)
    ]
    scored = train_and_score(predictors.MethodPredictor(), rows * 2, rows, tmp_path)
    assert scored.where("predicted_id <> modalidade_id").count() <= 0.15 * len(rows)


@pytest.mark.parametrize(
    ("predictor", "part"),
    [
        (predictors.SpherePredictor(), "coefficientMatrix"),
        (predictors.EstimatePredictor(), "coefficients"),
    ],
)
def test_coefficients_are_dense_to_avoid_sparse_lookups(
    spark, tmp_path, predictor, part
):
    rows = [
        dict.fromkeys(["orgao_razao_social", "objeto"], f"nome{n}")
        | {"orgao_esfera": "EFM"[n % 3], "valor_total_estimado": n + 1.0}
        for n in range(60)
    ]
    predictor.train(landing(*rows), f"{tmp_path}/model")
    coefficients = getattr(PipelineModel.load(f"{tmp_path}/model").stages[-1], part)
    assert isinstance(coefficients, DenseMatrix | DenseVector)


def test_empty_vocabulary_predicts_most_frequent_sphere(spark, tmp_path):
    train_rows = [{"orgao_esfera": sphere} for sphere in "FFE"]
    test_rows = [{"orgao_razao_social": "Nova"}]
    scored = train_and_score(
        predictors.SpherePredictor(), train_rows, test_rows, tmp_path
    )
    assert values(scored, "predicted_esfera") == ["F"]


def test_training_uses_at_most_one_partition_per_core(spark, tmp_path, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    fit = Pipeline.fit
    partition_counts = []

    def spy_fit(pipeline, train_df):
        partition_counts.append(train_df.rdd.getNumPartitions())
        return fit(pipeline, train_df)

    monkeypatch.setattr(Pipeline, "fit", spy_fit)
    monkeypatch.setattr(predictors, "_EXAMPLES_PER_TASK", 1)
    rows = [
        {"objeto": f"tipo{n % 2} item{n}", "modalidade_id": n % 2}
        for n in range(4 * cores)
    ]
    scored = train_and_score(predictors.MethodPredictor(), rows, rows, tmp_path)
    assert (
        partition_counts == [cores]
        and scored.where("predicted_id <> modalidade_id").isEmpty()
    )


def test_award_predictor_learns_large_discounts_and_ignores_outliers(spark, tmp_path):
    rng = random.Random(3)
    test_rows = [
        {"modalidade_id": method, "valor_total_estimado": 100.0} for method in (6, 8)
    ]
    train_rows = [
        notice
        | {
            "valor_total_homologado": award
            * rng.gauss(1, 0.05)
            * (1000 if n < 9 else 1)
        }
        for notice, award in zip(test_rows, (30, 100))
        for n in range(300)
    ]
    scored = train_and_score(
        predictors.AwardPredictor(), train_rows, test_rows, tmp_path
    )
    assert values(scored, "predicted_award") == pytest.approx([30, 100], rel=0.05)


def test_segments_are_compact(spark, rough_dir, notices):
    agencies = (
        queries.agency_segments(spark, rough_dir).toPandas().set_index("orgao_cnpj")
    )
    notice_counts = notices.orgao_cnpj.value_counts()
    assert agencies.notices.to_dict() == notice_counts[notice_counts >= 5].to_dict()

    shares = agencies.filter(like="_share")
    centroids = shares.groupby(agencies.segment).mean()
    distances = ((shares.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == agencies.segment).mean() >= 0.9
    total_sum_of_squares = ((shares - shares.mean()) ** 2).values.sum()
    assert (
        distances[range(len(agencies)), agencies.segment].sum()
        <= total_sum_of_squares / 2
    )


@pytest.mark.parametrize("auctions", [[], [1, 1], [0, 0, 1, 2, 3, 40]])
def test_distinct_buying_profiles_get_separate_segments_up_to_k(spark, auctions):
    rows = [
        {"orgao_cnpj": str(agency), "modalidade_id": 6 if notice < count else None}
        for agency, count in enumerate(auctions)
        for notice in range(40)
    ]
    result = set(
        values(segments.agency_segments(landing(*rows)), "auction_share", "segment")
    )
    assert len(result) == len({segment for _, segment in result}) == len(set(auctions))


def test_topics_group_cooccurring_words(spark):
    categories = ("comida", "obra", "remedio")
    rows = [
        {
            "objeto_compra": f"Aquisição de {category}{a} e {category}{b}",
            "valor_total_estimado": 2.0,
        }
        for category in categories
        for a in range(20)
        for b in range(a)
    ]
    result = topics.object_topics(landing(*rows, {}), topics=3).collect()
    assert [(row.notices, row.estimate_total) for row in result] == [
        (190, 380.0)
    ] * 3 + [(1, 0.0)]
    topic_labels = [set(re.findall("[a-z]+", row.top_words)) for row in result[:3]]
    assert sorted(topic_labels, key=min) == [{category} for category in categories]


def discover_categories(
    sizes: list[int], num_words: int, num_phrases: int
) -> list[tuple[int, set[str]]]:
    """Return each topic's size and categories, using notices of three category words plus boilerplate."""
    rng, rows = random.Random(12), []
    for category, size in zip("abcdefghijkl", sizes):
        for _ in range(size):
            items = ", ".join(
                f"item{category}{n}" for n in rng.sample(range(num_words), 3)
            )
            suffix = rng.choice(
                ["com entrega imediata", "em lote único", "para a sede"][:num_phrases]
            )
            rows.append({"objeto_compra": f"Aquisição de {items} {suffix}"})
    result = topics.object_topics(landing(*rows), topics=len(sizes)).collect()
    summaries = [
        (row.notices, set(re.findall("item(.)", row.top_words))) for row in result
    ]
    return sorted(summaries, key=lambda topic: min(topic[1]))


@pytest.mark.parametrize(
    ("sizes", "words", "phrases"),
    [([500] * 12, 100, 3), ([2400] + [400] * 9, 100, 3), ([6, 4], 5, 1)],
    ids=["rare words", "a large category", "ten rows"],
)
def test_topics_recover_categories_of_any_size(spark, sizes, words, phrases):
    expected = [(size, {category}) for category, size in zip("abcdefghijkl", sizes)]
    assert discover_categories(sizes, words, phrases) == expected


@pytest.mark.parametrize(
    ("texts", "expected"), [([], []), (["TV", "?"], [(None, 1), (0, 1)])]
)
def test_topic_is_assigned_when_text_has_any_word(spark, texts, expected):
    result = topics.object_topics(landing(*({"objeto_compra": text} for text in texts)))
    assert values(result, "topic", "notices") == expected


def test_embeddings_are_independent_of_block_size_and_collect_only_results(
    spark, monkeypatch
):
    rows = [
        (n, [f"kind{n % 3}", f"size{n % 7 // 5}", f"town{n // 2}"]) for n in range(4000)
    ]
    texts_df = create_df("id long, words array<string>", rows)
    collected = []
    to_arrow = type(texts_df).toArrow

    def spy_to_arrow(df):
        collected.append(to_arrow(df))
        return collected[-1]

    def compute_embeddings(**options) -> np.ndarray:
        embedded = (
            cooccurrence.embed_texts(texts_df, 2, **options).orderBy("id").collect()
        )
        return np.array([row.features.toArray() for row in embedded])

    monkeypatch.setattr(type(texts_df), "toArrow", spy_to_arrow)
    single_block_embeddings = compute_embeddings()
    # Each of the 2,000 words needs a count, a degree and two coordinates, for any iteration count.
    assert sum(table.nbytes for table in collected) < 2000 * 80
    assert np.array_equal(compute_embeddings(block_words=3000), single_block_embeddings)


def test_topics_account_for_every_notice(spark, rough_dir, notices):
    result = queries.object_topics(spark, rough_dir).toPandas()
    assert result.notices.sum() == len(notices)
    assert result.estimate_total.sum() == pytest.approx(
        notices.valor_total_estimado.sum()
    )
    assert result.topic.nunique() == 12 and result.pct_of_notices.max() < 25
