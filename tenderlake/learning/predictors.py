"""Predict a missing or future column of a notice from its other columns.

Every predictor represents a notice as a set of tokens and fits a linear model using feature
hashing. This uses every token, bounds the model size, and needs no special handling for nulls
or unseen values.
"""

from abc import ABC, abstractmethod

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizer,
    CountVectorizerModel,
    HashingTF,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake import rules
from tenderlake.functions import text
from tenderlake.operators.ranking import median_bounds
from tenderlake.operators.skew import skew_join
from tenderlake.operators.snapshot import materialize

MAX_FEATURES = 2**18

_MIN_FEATURES = 2**11
_FEATURES_PER_TOKEN = 4
_EXAMPLES_PER_TASK = 50_000
# The classifier allocates a model-sized matrix for each block of examples.
_BLOCK_MEGABYTES = 4.0


class Predictor(ABC):
    """Base class for predictors. Subclasses define the features, target and estimators.

    Tokens are hashed into about four times as many buckets to limit collisions. The model has
    a coefficient for each class and used bucket, and ``max_features`` bounds its size.
    """

    # Default prediction when there is no training data. If None, training raises instead.
    FALLBACK: float | str | None = None

    def __init__(self, max_features: int = MAX_FEATURES):
        self.max_features = max_features

    @abstractmethod
    def tokens(self) -> Column:
        """Return a notice's feature tokens as an array of strings."""

    @abstractmethod
    def target(self) -> Column:
        """Return the training target, which is null for unlabelled notices."""

    @abstractmethod
    def outputs(self, model: PipelineModel) -> dict[str, Column]:
        """Return the columns that scoring adds, keyed by name."""

    @abstractmethod
    def estimators(self, total_weight: float) -> list[Estimator]:
        """Return the pipeline stages to fit on the ``features`` column."""

    def examples(self, tokenized_df: DataFrame) -> DataFrame:
        """Aggregate identical rows into weighted examples, which train the same model."""
        return tokenized_df.groupBy("tokens", "target").agg(
            F.count("*").alias("weight")
        )

    def train(self, training_df: DataFrame, path: str) -> None:
        """Fit on the notices with a non-null target and save the model to a new directory."""
        labelled_df = training_df.where(self.target().isNotNull())
        tokenized_df = labelled_df.select(
            self._token_set().alias("tokens"), self.target().alias("target")
        )
        examples = materialize(self.examples(tokenized_df))
        num_examples, total_weight = examples.agg(
            F.count("*"), F.ceil(F.sum("weight"))
        ).first()
        if not num_examples:
            if self.FALLBACK is None:
                raise ValueError(f"{type(self).__name__} has no notices to learn from")
            fallback_cols = F.lit([""]), F.lit(self.FALLBACK), F.lit(1)
            examples = (
                training_df.sparkSession.range(1)
                .select(*fallback_cols)
                .toDF(*examples.columns)
            )
        [num_tokens] = (
            examples.select(F.explode("tokens"))
            .agg(F.approx_count_distinct("col"))
            .first()
        )
        num_features = min(
            _MIN_FEATURES + _FEATURES_PER_TOKEN * num_tokens, self.max_features
        )
        hashing_tf = HashingTF(
            numFeatures=num_features, inputCol="tokens", outputCol="_hashed"
        )
        vectorizer = _fit_bucket_vectorizer(examples, hashing_tf)
        # Each task sends a model-sized gradient per iteration, so use at most one task per core.
        num_cores = training_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(1 + num_examples // _EXAMPLES_PER_TASK, num_cores)
        # The solvers sum in row order, which must not depend on the input file layout.
        examples = examples.repartition(num_partitions, "tokens", "target")
        examples = _with_buckets(
            examples.sortWithinPartitions("tokens", "target"), hashing_tf
        )
        fitted = Pipeline(stages=[vectorizer, *self.estimators(total_weight or 1)]).fit(
            examples
        )
        PipelineModel([hashing_tf, *fitted.stages]).save(path)

    def score(self, notices: DataFrame, path: str) -> DataFrame:
        """Add prediction columns using the model saved at ``path``."""
        model = PipelineModel.load(path)
        hashing_tf, *remaining_stages = model.stages
        hashed_df = _with_buckets(
            notices.withColumn("tokens", self._token_set()), hashing_tf
        )
        scored_df = PipelineModel(remaining_stages).transform(hashed_df)
        outputs = [value.alias(name) for name, value in self.outputs(model).items()]
        return scored_df.select(*notices.columns, *outputs)

    def _token_set(self) -> Column:
        return F.sort_array(F.array_distinct(self.tokens()))


class Regressor(Predictor):
    """Ridge regression on a log-transformed target."""

    FALLBACK = 0.0
    # Regularization strength: the penalty on a coefficient weighs about as much as this many notices.
    PRIOR_NOTICES = 5

    def estimators(self, total_weight: float) -> list[Estimator]:
        ridge = LinearRegression(
            labelCol="target",
            weightCol="weight",
            regParam=self.PRIOR_NOTICES / total_weight,
            standardization=False,
            solver="l-bfgs",
            maxIter=30,
        )
        return [ridge]


class Classifier(Predictor):
    """Multinomial logistic regression."""

    # Each example is also included at this weight with no tokens, so the model learns
    # to fall back on the majority class when all tokens are unseen.
    BLANK_WEIGHT = 0.05

    def examples(self, tokenized_df: DataFrame) -> DataFrame:
        is_blank = F.grouping("tokens") == 1
        weight = F.count("*") * F.when(is_blank, self.BLANK_WEIGHT).otherwise(1.0)
        groups = tokenized_df.groupingSets(
            [["tokens", "target"], ["target"]], "tokens", "target"
        )
        tokens = F.coalesce("tokens", F.array())
        return groups.agg(weight.alias("weight")).withColumn("tokens", tokens)

    def estimators(self, total_weight: float) -> list[Estimator]:
        regression = LogisticRegression(
            weightCol="weight",
            regParam=0.01,
            family="multinomial",
            maxIter=20,
            maxBlockSizeInMB=_BLOCK_MEGABYTES,
        )
        return [StringIndexer(inputCol="target", outputCol="label"), regression]

    @staticmethod
    def predicted_class(model: PipelineModel) -> Column:
        *_, indexer, _ = model.stages
        return F.get(
            F.lit(list(indexer.labelsArray[0])), F.col("prediction").cast("int")
        )


class EstimatePredictor(Regressor):
    """Predict a notice's estimate from its object, method, agency and state, using no amounts."""

    def tokens(self) -> Column:
        categorical_tokens = _build_categorical_tokens(
            "modalidade_id", "orgao_esfera", "orgao_cnpj", "uf"
        )
        return F.concat(
            _tokenize_columns("objeto", "objeto_compra"), categorical_tokens
        )

    def target(self) -> Column:
        return F.log("valor_total_estimado")

    def outputs(self, model: PipelineModel) -> dict[str, Column]:
        return {"predicted_estimate": _amount_from_log(F.col("prediction"))}


class AwardPredictor(Regressor):
    """Predict a notice's award value by modelling its ratio to the estimate."""

    # Log ratios further than this from their method's median have their influence capped.
    HUBER_LIMIT = 0.2

    def examples(self, tokenized_df: DataFrame) -> DataFrame:
        """Apply Huber weights to make the fit robust to outliers such as mistyped amounts."""
        method = F.filter("tokens", lambda token: token.rlike(r"^modalidade_id=\S*$"))[
            0
        ]
        examples = materialize(
            super().examples(tokenized_df).withColumn("method", method)
        )
        medians = materialize(median_bounds(examples, ["method"], F.col("target")))
        scaled_deviation = (
            F.abs(F.col("target") - F.col("lower_middle")) / self.HUBER_LIMIT
        )
        weight = (F.col("weight") / F.greatest(scaled_deviation, F.lit(1))).alias(
            "weight"
        )
        return skew_join(examples, medians, ["method"]).select(
            "tokens", "target", weight
        )

    def tokens(self) -> Column:
        # The bidding discount depends on the method, so cross each categorical feature with it.
        method = _build_categorical_tokens("modalidade_id")
        categorical_tokens = _build_categorical_tokens(
            "srp", "orgao_esfera", "orgao_cnpj", "modo_disputa_nome"
        )
        crossed_tokens = F.transform(
            categorical_tokens, lambda token: F.concat_ws(" ", method, token)
        )
        return F.concat(method, crossed_tokens, _tokenize_columns("objeto_compra"))

    def target(self) -> Column:
        return F.log("valor_total_homologado") - F.log("valor_total_estimado")

    def outputs(self, model: PipelineModel) -> dict[str, Column]:
        log_award = F.log("valor_total_estimado") + F.col("prediction")
        return {"predicted_award": _amount_from_log(log_award)}


class MethodPredictor(Classifier):
    """Predict the procurement method from the object and the magnitude of the estimate."""

    # The law ties methods to value thresholds, so the estimate is binned instead of continuous.
    STEPS_PER_DECADE = 5

    def tokens(self) -> Column:
        estimate_bin = F.floor(F.log10("valor_total_estimado") * self.STEPS_PER_DECADE)
        estimate_tokens = F.array(F.concat_ws("", F.lit("estimate="), estimate_bin))
        return F.concat(_tokenize_columns("objeto", "objeto_compra"), estimate_tokens)

    def target(self) -> Column:
        return F.col("modalidade_id").cast("string")

    def outputs(self, model: PipelineModel) -> dict[str, Column]:
        return {
            "predicted_id": self.predicted_class(model).cast("int"),
            "confidence": F.array_max(vector_to_array(F.col("probability"))),
        }


class SpherePredictor(Classifier):
    """Predict an agency's level of government from its name alone."""

    # Most of Brazil's public buyers are municipal.
    FALLBACK = "M"

    def tokens(self) -> Column:
        return _tokenize_columns("orgao_razao_social")

    def target(self) -> Column:
        return F.when(F.col("orgao_esfera").isin(*rules.SPHERES), F.col("orgao_esfera"))

    def outputs(self, model: PipelineModel) -> dict[str, Column]:
        return {"predicted_esfera": self.predicted_class(model)}


def _with_buckets(tokenized_df: DataFrame, hashing_tf: HashingTF) -> DataFrame:
    """Add a ``_buckets`` column holding the hash bucket of each of the ``tokens`` as a string."""
    hashed = F.unwrap_udt(hashing_tf.getOutputCol())

    def repeat_bucket(bucket: Column, token_count: Column) -> Column:
        return F.array_repeat(bucket.cast("string"), token_count.cast("int"))

    buckets = F.flatten(F.zip_with(hashed["indices"], hashed["values"], repeat_bucket))
    return hashing_tf.transform(tokenized_df).withColumn("_buckets", buckets)


def _fit_bucket_vectorizer(
    examples: DataFrame, hashing_tf: HashingTF
) -> CountVectorizerModel:
    """Fit a vectorizer with one feature per hash bucket used by the examples.

    Unused buckets would only get zero coefficients. With that many zeros, MLlib stores the model
    in sparse form and then scans all of it for each notice it scores.
    """
    # The solvers need at least one feature, even if no example has a token.
    hashed_df = _with_buckets(examples, hashing_tf).withColumn(
        "_buckets", F.array_append("_buckets", "0")
    )
    num_buckets = hashing_tf.getNumFeatures()
    vectorizer = CountVectorizer(
        vocabSize=num_buckets, inputCol="_buckets", outputCol="features"
    )
    return vectorizer.fit(hashed_df)


def _tokenize_columns(*columns: str) -> Column:
    return text.words(F.concat_ws(" ", *columns))


def _build_categorical_tokens(*columns: str) -> Column:
    return F.array(
        *[F.concat_ws("", F.lit(f"{name}="), F.col(name)) for name in columns]
    )


def _amount_from_log(log_amount: Column) -> Column:
    """Exponentiate a log amount, clipped so that the result is a finite, positive double."""
    return F.exp(_clip(log_amount, 700.0))


def _clip(value: Column, limit: float) -> Column:
    return F.when(value < -limit, -limit).when(value > limit, limit).otherwise(value)
