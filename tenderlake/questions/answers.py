"""Answer natural-language questions in Portuguese using the published marts."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, ge, gt, le, lt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.functions import numbers, readable, text
from tenderlake.operators.snapshot import materialize
from tenderlake.plans.marts import AGENCY, MARTS, METHOD, STATE, Mart
from tenderlake.questions.adhoc import InvalidQuestion
from tenderlake.questions.intents import Intent, Names, parse_intent, possible_names
from tenderlake.rules import NOT_STATED, STATE_NAMES


@dataclass(frozen=True)
class Measure:
    """A measure's formatter, sentence templates and supporting marts (smallest first)."""

    spell: Callable[[Column], Column]
    sentence: str
    marts: Sequence[Mart] = tuple(MARTS.values())
    singular: str | None = None


MEASURES = {
    "notices": Measure(readable.count, "%s licitações", singular="%s licitação"),
    "active": Measure(
        readable.count, "%s licitações ativas", singular="%s licitação ativa"
    ),
    "high_value": Measure(
        readable.count,
        "%s licitações de alto valor",
        singular="%s licitação de alto valor",
    ),
    "value": Measure(readable.reais, "%s em valor estimado"),
    "mean": Measure(readable.reais, "%s por licitação, em média"),
    "share": Measure(readable.percent, "%s de todas as licitações"),
    "active_share": Measure(readable.percent, "%s das licitações estão ativas"),
    "largest": Measure(readable.reais, "%s na maior licitação", [STATE]),
    "agencies": Measure(
        readable.count, "%s órgãos", [AGENCY, METHOD], singular="%s órgão"
    ),
    # The mart also counts mistyped codes, so the template says "state codes", not "states".
    "states": Measure(
        readable.count, "%s siglas de UF", [METHOD], singular="%s sigla de UF"
    ),
    "first": Measure(readable.day, "primeira publicação em %s", [AGENCY]),
    "last": Measure(readable.day, "última publicação em %s", [AGENCY]),
}
NO_RESULTS_MESSAGE = "Nenhuma licitação encontrada."

_NAME_COLUMNS = ("municipio", "orgao_razao_social")
_COMPARISONS = {">": gt, ">=": ge, "<": lt, "<=": le}


def ask(spark: SparkSession, question: str) -> DataFrame:
    """Answer a question with rows of ``subject``, ``value`` and ``answer`` text, in rank order.

    Rankings are limited only if the question specifies how many results it wants, and ties are
    kept. For dates, ``value`` is in epoch seconds. Raises ``InvalidQuestion`` if the question
    is not understood.
    """
    answers_df, errors = _answer_questions(spark, [question])
    if errors:
        raise InvalidQuestion(errors[0])
    return answers_df.drop("question")


def ask_all(spark: SparkSession, questions: Sequence[str | None]) -> DataFrame:
    """Answer all distinct questions in one pass per mart; invalid ones get an error message."""
    return _answer_questions(spark, list(dict.fromkeys(questions)))[0]


def _answer_questions(
    spark: SparkSession, questions: list
) -> tuple[DataFrame, dict[int, str]]:
    known_names = _collect_mentioned_names(spark, questions)
    intents_by_mart, errors = defaultdict(dict), {}
    for question_id, question in enumerate(questions):
        try:
            intent = parse_intent(question, known_names)
            intents_by_mart[_select_mart(intent).name][question_id] = intent
        except InvalidQuestion as error:
            errors[question_id] = str(error)

    def lookup_by_question(values: list) -> Column:
        return F.lit(values).cast("array<string>")[F.col("number")]

    fallback_messages = [
        errors.get(question_id, NO_RESULTS_MESSAGE)
        for question_id in range(len(questions))
    ]
    result_df = spark.range(0, len(questions), numPartitions=1).selectExpr(
        "int(id) AS number",
        "string(NULL) AS subject",
        "double(NULL) AS value",
        "0D AS standing",
    )
    result_df = result_df.withColumn("answer", lookup_by_question(fallback_messages))
    if intents_by_mart:
        answers = [
            _answer_from_mart(spark, MARTS[name], intents)
            for name, intents in intents_by_mart.items()
        ]
        answers = materialize(reduce(DataFrame.union, answers))
        result_df = result_df.join(
            answers.select("number").distinct(), "number", "anti"
        ).unionByName(answers)
    result_df = result_df.orderBy("number", "standing", "subject")
    question = lookup_by_question(questions).alias("question")
    return result_df.select(question, "subject", "value", "answer"), errors


def _collect_mentioned_names(spark: SparkSession, questions: list) -> Names:
    """Collect to the driver only the municipality and agency names that the questions mention."""
    candidates = sorted(set().union(*map(possible_names, questions)))
    names_df = (
        spark.table(AGENCY.name).unpivot([], _NAME_COLUMNS, "kind", "name").distinct()
    )
    keys_df = names_df.select("kind", text.match_key(F.col("name")).alias("key"))
    candidates_df = spark.range(1).select(
        F.explode(F.split(F.lit(" ".join(candidates)), " ")).alias("key")
    )
    matches = keys_df.join(candidates_df, "key", "semi").distinct().collect()
    return {
        column: {row.key for row in matches if row.kind == column}
        for column in _NAME_COLUMNS
    }


def _select_mart(intent: Intent) -> Mart:
    required_columns = {*intent.filters, intent.subject} - {None}
    if intent.measure == "share" and len(required_columns) > 1:
        raise InvalidQuestion(
            "Só sei o percentual sobre o total de todas as licitações."
        )
    for mart in MEASURES[intent.measure].marts:
        if required_columns.issubset(mart.keys):
            return mart
    raise InvalidQuestion(
        f"Nenhum mart cruza essa medida com {' e '.join(sorted(required_columns))}."
    )


def _answer_from_mart(
    spark: SparkSession, mart: Mart, intents: Mapping[int, Intent]
) -> DataFrame:
    """Explode each mart row per matching question, then aggregate by question and group key."""

    def case_by_question(
        key_fn: Callable[[Intent], object], build_expr: Callable[..., Column]
    ) -> Column:
        ids_by_key = defaultdict(list)
        for question_id, intent in intents.items():
            ids_by_key[key_fn(intent)].append(question_id)
        return F.coalesce(
            *[
                F.when(F.col("number").isin(ids), build_expr(key))
                for key, ids in ids_by_key.items()
            ]
        )

    mart_df = spark.table(mart.name)
    value = F.col("value")
    name_columns = [
        column for column in (*_NAME_COLUMNS, "modalidade_nome") if column in mart.keys
    ]
    keyed_df = mart_df.withColumns(
        {f"{name}_key": text.match_key(F.col(name)) for name in name_columns}
    )
    matching_groups = F.array_compact(
        F.array(*[_group_for_intent(*item) for item in intents.items()])
    )
    most_common_label = F.max_by(
        "label", F.struct(F.col("label").isNotNull(), "total_licitacoes", "label")
    )
    aggregates = _measure_aggregates(mart, mart_df)
    grouped = keyed_df.select("*", F.inline(matching_groups)).groupBy(
        "number", "identity"
    )
    grouped = grouped.agg(
        F.coalesce(most_common_label, F.lit(NOT_STATED)).alias("subject"),
        case_by_question(lambda intent: intent.measure, aggregates.get)
        .cast("double")
        .alias("value"),
        F.count("*").alias("mart_rows"),
    )

    def meets_threshold(threshold: tuple[str, float] | None) -> Column:
        return (
            _COMPARISONS[threshold[0]](value, threshold[1])
            if threshold
            else value.isNotNull()
        )

    def format_answer(measure_name: str) -> Column:
        measure = MEASURES[measure_name]
        formatted_value = measure.spell(value)
        # The method mart has one row per spelling, and distinct counts are not additive.
        if mart is METHOD and measure_name in ("agencies", "states"):
            formatted_value = F.concat_ws(
                " ", F.when(F.col("mart_rows") > 1, "pelo menos"), formatted_value
            )
        template = F.coalesce(
            F.when(value == 1, measure.singular), F.lit(measure.sentence)
        )
        return F.format_string(
            "%s: %s.", "subject", F.printf(template, formatted_value)
        )

    sort_sign = case_by_question(lambda intent: 1 if intent.ascending else -1, F.lit)
    answers_df = materialize(
        grouped.where(
            case_by_question(lambda intent: intent.threshold, meets_threshold)
        ).select(
            "number",
            "subject",
            value,
            (sort_sign * value).alias("standing"),
            case_by_question(lambda intent: intent.measure, format_answer).alias(
                "answer"
            ),
        )
    )
    limit = case_by_question(lambda intent: intent.limit or 0, F.lit)
    # An extra literal bound on the rank lets Spark apply a window group limit before the shuffle.
    max_limit = max(intent.limit or 0 for intent in intents.values())
    rank = F.rank().over(Window.partitionBy("number").orderBy("standing"))
    ranked_df = answers_df.where(limit > 0).withColumn("rank", rank)
    top_n_df = ranked_df.where(
        (F.col("rank") <= max_limit) & (F.col("rank") <= limit)
    ).drop("rank")
    return answers_df.where(limit == 0).union(top_n_df)


def _measure_aggregates(mart: Mart, mart_df: DataFrame) -> dict[str, Column]:
    """Return the aggregate expression for each measure over the rows of a mart."""
    notice_count = F.sum("total_licitacoes")
    total_value = numbers.total(numbers.to_exact_amount("valor_total"))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return {
        "notices": notice_count,
        "active": F.sum("total_ativas"),
        "high_value": F.sum("total_alto_valor"),
        "value": numbers.to_cents(total_value),
        "mean": numbers.mean_to_cents(total_value, notice_count),
        "share": numbers.percentage(
            notice_count, F.lit(mart_df.agg(notice_count).first()[0])
        ),
        "active_share": numbers.percentage(F.sum("total_ativas"), notice_count),
        "largest": F.max("valor_maximo"),
        "agencies": (
            F.max("total_orgaos") if mart is METHOD else F.count_distinct("orgao_cnpj")
        ),
        "states": F.max("total_ufs"),
        "first": F.timestamp_diff("SECOND", epoch, F.min("primeira_publicacao")),
        "last": F.timestamp_diff("SECOND", epoch, F.max("ultima_publicacao")),
    }


def _group_for_intent(question_id: int, intent: Intent) -> Column:
    """Return a mart row's grouping struct for a question, or null if the row is filtered out."""
    label = F.col(intent.subject) if intent.subject else F.lit("Total")
    # Spellings vary and municipality names repeat across states, so don't group by the raw name.
    group_key = {
        "modalidade_nome": F.col("modalidade_id").cast("string"),
        "orgao_razao_social": F.col("orgao_cnpj"),
        "municipio": F.concat_ws(
            "/", "municipio_key", F.when(label.isNotNull(), F.col("uf"))
        ),
    }.get(intent.subject, label)

    conditions = [
        F.lit(True),
        *[_matches_filter(*item) for item in intent.filters.items()],
    ]
    if intent.limit or intent.threshold:
        # Unknown subjects appear in full breakdowns, but not in top-N or threshold results.
        is_known = ~group_key.isin("", NOT_STATED)
        conditions.append(
            label.isin(*STATE_NAMES) if intent.subject == "uf" else is_known
        )
    if intent.subject == "municipio":
        label = F.coalesce(F.concat(label, F.lit("/"), "uf"), label)
    group_fields = (
        F.lit(question_id).alias("number"),
        group_key.alias("identity"),
        label.alias("label"),
    )
    return F.when(reduce(and_, conditions), F.struct(*group_fields))


def _matches_filter(column: str, values: list[str]) -> Column:
    if column == "modalidade_nome":
        return F.col(f"{column}_key").rlike("|".join(values))
    if column == "orgao_cnpj":
        return F.regexp_replace(column, r"\D", "").isin(values)
    return F.col(f"{column}_key" if column in _NAME_COLUMNS else column).isin(values)
