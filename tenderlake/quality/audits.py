"""Landing table audits that complement the declarative data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake import rules, schemas
from tenderlake.functions import dates, text
from tenderlake.operators.keyed import find_duplicate_values
from tenderlake.operators.skew import skew_join
from tenderlake.operators.snapshot import materialize
from tenderlake.plans.landing import to_landing
from tenderlake.plans.staging import CODE_MAPPINGS, stage

_DIGEST_LENGTH = 64


def summarize_load(landing: DataFrame) -> DataFrame:
    """Return one row with the row count, distinct id count and latest collection time."""
    return landing.agg(
        F.count("*").alias("table_rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.max("data_coleta").alias("last_collected"),
    )


def repeated_control_numbers(landing: DataFrame) -> DataFrame:
    """Find duplicate control numbers. Multiple ids mean that a notice was ingested twice."""
    key_column = "numero_controle_pncp"
    notices_df = landing.select(key_column, "id", "data_coleta")
    duplicate_keys_df = materialize(find_duplicate_values(notices_df, key_column))
    duplicates_df = skew_join(
        notices_df,
        duplicate_keys_df.select(key_column),
        [key_column],
        "semi",
        counts=duplicate_keys_df,
    )
    return duplicates_df.groupBy(key_column).agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("id").alias("lowest_id"),
        F.min("data_coleta").alias("first_collected"),
        F.max("data_coleta").alias("last_collected"),
    )


def unknown_codes(landing: DataFrame) -> DataFrame:
    """Find unmapped level, branch and state codes that would silently become ``NOT_STATED``."""
    known_codes = {**CODE_MAPPINGS, "uf": rules.STATE_TO_REGION}
    unknown_exprs = [
        F.when(~F.col(c).isin(*codes), F.col(c)).alias(c)
        for c, codes in known_codes.items()
    ]
    codes_df = landing.withColumn("uf", text.upper_trim(F.col("uf"))).select(
        "orgao_cnpj", *unknown_exprs
    )
    return (
        codes_df.unpivot("orgao_cnpj", list(known_codes), "column_name", "value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("orgao_cnpj").alias("agencies"),
        )
    )


def contradictions(landing: DataFrame) -> DataFrame:
    """For each consistency rule, count the rows with non-null inputs and the violations."""
    estimate = F.col("valor_total_estimado")
    award = F.col("valor_total_homologado")
    tax_id = F.col("orgao_cnpj")
    control_number = F.col("numero_controle_pncp")
    has_both_amounts = estimate.isNotNull() & award.isNotNull()
    # Each condition evaluates to null if any of its input columns is null.
    violations = {
        "deadline_before_opening": F.col("data_encerramento")
        < F.col("data_abertura_proposta"),
        "collected_before_publication": F.col("data_coleta")
        < F.col("data_publicacao_pncp"),
        "negative_estimate": estimate < 0,
        "award_without_estimate": F.when(
            has_both_amounts, (award > 0) & (estimate == 0)
        ),
        "cnpj_format": ~tax_id.rlike(r"\A[0-9]{14}\z"),
        "control_number_agency": ~control_number.startswith(
            F.concat(tax_id, F.lit("-"))
        ),
    }
    rule_counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count(condition).alias("tested"),
            F.count_if(condition).alias("failures"),
        )
        for rule, condition in violations.items()
    ]
    return landing.agg(F.array(*rule_counts).alias("rules")).select(F.inline("rules"))


def profile(rows: DataFrame) -> DataFrame:
    """Profile each column: null, blank and exact distinct counts, top frequency and max length.

    Value counts for all columns are computed in one pass, and the statistics derive from them.
    Long strings are hashed before the shuffle.
    """
    column_names = rows.columns
    string_positions = [
        i for i, (_, dtype) in enumerate(rows.dtypes) if dtype == "string"
    ]

    def cast_to_string(name: str, dtype: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0, so they count as the same value.
        return (F.col(name) + 0.0 if dtype == "double" else F.col(name)).cast("string")

    cells_df = rows.select(
        F.posexplode(F.array(*[cast_to_string(*column) for column in rows.dtypes]))
    )
    cell = F.col("col")
    counts_df = cells_df.groupBy(
        "pos",
        F.when(F.length(cell) < _DIGEST_LENGTH, cell)
        .otherwise(F.sha2(cell, 256))
        .alias("value"),
        F.length(cell).alias("length"),
        (text.strip(cell) == "").alias("is_blank"),
    ).count()
    # Add a zero count per column so that every column is reported even if the table is empty.
    zeros_df = rows.sparkSession.range(0, len(column_names), numPartitions=1)
    zeros_df = zeros_df.select(
        F.col("id").cast("int").alias("pos"), F.lit(0).alias("count")
    )
    counts_df = counts_df.unionByName(zeros_df, allowMissingColumns=True)

    value = F.col("value")
    is_string = F.col("pos").isin(string_positions)

    def count_where(condition: Column) -> Column:
        return F.when(condition, F.col("count")).otherwise(0)

    profile_df = counts_df.groupBy("pos").agg(
        F.get(F.lit(column_names), "pos").alias("column_name"),
        F.sum("count").alias("total_rows"),
        F.sum(count_where(value.isNull())).alias("null_rows"),
        F.count(value).alias("distinct_values"),
        F.max(count_where(value.isNotNull())).alias("top_value_rows"),
        F.when(is_string, F.sum(count_where(F.col("is_blank")))).alias("blank_rows"),
        F.when(is_string, F.max("length")).cast("long").alias("max_length"),
    )
    return profile_df.drop("pos")


def reconcile(source_df: DataFrame, landing: DataFrame) -> DataFrame:
    """Compare source and landing by id to find rows that insert-only loads missed or left stale.

    An id present on both sides is ``same`` if any of its landing rows matches the source on
    all amendable columns. The sides are unioned and aggregated instead of joined, so skewed
    ids are partially aggregated before the shuffle.
    """

    def tag_origin(df: DataFrame, is_landing: bool) -> DataFrame:
        return df.select(
            "id", *rules.AMENDABLE_COLUMNS, F.lit(is_landing).alias("landed")
        )

    target_df = landing.dropna(subset=["id"]).fillna(
        0.0, schemas.leaf_columns_of_type(schemas.AMOUNT)
    )
    versions_df = (
        tag_origin(target_df, is_landing=True)
        .union(tag_origin(to_landing(source_df), is_landing=False))
        .groupBy("id", *rules.AMENDABLE_COLUMNS)
        .agg(
            F.count_if("landed").alias("rows"),
            F.bool_or(~F.col("landed")).alias("in_source"),
        )
    )
    status = (
        F.when(F.sum("rows") == 0, "source_only")
        .when(~F.bool_or("in_source"), "landing_only")
        .when(F.bool_or(F.col("in_source") & (F.col("rows") > 0)), "same")
        .otherwise("stale")
    )
    return versions_df.groupBy("id").agg(
        status.alias("status"), F.sum("rows").alias("landing_rows")
    )


def collection_lag(landing: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Summarize the days from publication to collection, by state and collection month."""
    collected_at = F.col("data_coleta")
    lag_days = dates.days_between(F.col("data_publicacao_pncp"), collected_at)
    dated_df = stage(landing).where(lag_days.isNotNull())
    return dated_df.groupBy("uf", dates.month_start(collected_at).alias("month")).agg(
        F.count("*").alias("notices"),
        F.count_if(lag_days > late_after_days).alias("late_notices"),
        (F.sum(lag_days) / F.count("*")).alias("mean_lag_days"),
        F.max(lag_days).alias("max_lag_days"),
    )
