"""Entity resolution for purchases that were re-collected or reissued under new ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake import rules
from tenderlake.functions import dates, numbers
from tenderlake.operators.components import assign_components
from tenderlake.operators.keyed import latest_per_key
from tenderlake.operators.ordered import OrderedGroups
from tenderlake.operators.skew import skew_join
from tenderlake.plans.staging import stage


def families(landing: DataFrame) -> DataFrame:
    """Group ids into connected components by shared control number, tender code or agency case."""
    notices_df = landing.where(F.col("id").isNotNull()).withColumnRenamed(
        "id", "member"
    )

    def build_link_key(link_type: str, *columns: str) -> Column:
        # Length-prefix each value so that different combinations cannot collide.
        values = [F.nullif(name, F.lit("")) for name in columns]
        return F.concat(
            F.lit(link_type), *[F.concat(F.length(v), F.lit(":"), v) for v in values]
        )

    link_keys = F.array(
        build_link_key("number", "numero_controle_pncp"),
        build_link_key("tender", "identificador_certame"),
        F.when(_has_case_number(), build_link_key("case", "orgao_cnpj", "processo")),
    )
    links_df = notices_df.select("member", F.explode(link_keys).alias("link")).dropna()
    components_df = assign_components(
        notices_df.select("member").distinct(), links_df, family_size=F.lit(1)
    )
    return components_df.withColumnsRenamed({"member": "id", "root": "family_id"})


def counted_once(landing: DataFrame) -> DataFrame:
    """Compare the count and value of notices with those of deduplicated purchases, by state.

    The marts count a purchase again whenever it is reissued or re-collected. Here each family
    is represented by its latest notice. A row with a null id counts as a separate purchase.
    """
    order_cols = ["data_publicacao_pncp", "data_coleta", "id", "estimate", "uf"]
    notices_df = stage(landing).withColumnsRenamed(
        {"licitacao_id": "id", "valor_total_estimado": "estimate"}
    )
    # Deduplicate by id first to avoid hot keys in the join.
    latest_df = latest_per_key(
        notices_df.select(order_cols).dropna(subset=["id"]), ["id"], order_cols
    )
    purchases_df = latest_per_key(
        latest_df.join(families(landing), "id"), ["family_id"], order_cols
    )

    is_notice = F.col("is_notice")
    is_purchase = F.col("id").isNull() | ~F.col("is_notice")
    combined_df = notices_df.select(*order_cols, F.lit(True).alias("is_notice"))
    combined_df = combined_df.union(purchases_df.select(*order_cols, F.lit(False)))

    def sum_estimates_if(condition: Column) -> Column:
        estimate = F.when(condition, F.col("estimate")).otherwise(0)
        return numbers.to_cents(numbers.total(numbers.to_exact_amount(estimate)))

    return combined_df.groupBy("uf").agg(
        F.count_if(is_notice).alias("notices"),
        sum_estimates_if(is_notice).alias("notice_total"),
        F.count_if(is_purchase).alias("purchases"),
        sum_estimates_if(is_purchase).alias("purchase_total"),
    )


def reissues(landing: DataFrame) -> DataFrame:
    """Match each cancelled notice to the next one with the same agency and case but another id.

    This is a forward as-of join, implemented as a lookahead over each case's timeline to avoid
    a self-join. If the next notice has the same id as the cancelled one, the match is the first
    notice after the id changes.
    """
    case_keys = ["orgao_cnpj", "processo"]
    published_col = "data_publicacao_pncp"
    is_cancelled = F.col("situacao_compra_nome").isin(*rules.CANCELLED_STATUSES)
    notices_df = landing.where(_has_case_number()).dropna(
        subset=["id", *case_keys, published_col]
    )
    notices_df = notices_df.select(
        "id", *case_keys, published_col, is_cancelled.alias("cancelled")
    )
    notices_df = (
        skew_join(
            notices_df,
            notices_df.where("cancelled").select(*case_keys).distinct(),
            case_keys,
            "semi",
        )
        .groupBy("id", *case_keys, published_col)
        .agg(F.bool_or("cancelled").alias("cancelled"))
    )
    # Add a probe row ("asks") per cancelled notice, sorted after all notices with its timestamp.
    probe_flags = F.when(F.col("cancelled"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    timeline_df = notices_df.withColumn("asks", F.explode(probe_flags)).drop(
        "cancelled"
    )

    is_notice = ~F.col("asks")
    next_notice = F.col("following")
    next_id_differs = next_notice["id"] != F.col("id")
    with_lookahead = (
        OrderedGroups.of(timeline_df, case_keys, [published_col, "asks", "id"])
        .min_after(following=F.when(is_notice, F.struct(published_col, "id")))
        .min_after(after_change=F.when(is_notice & next_id_differs, next_notice))
    )
    successor = F.when(next_id_differs, next_notice).otherwise(F.col("after_change"))
    return with_lookahead.rows.where("asks").select(
        "id",
        *case_keys,
        published_col,
        successor["id"].alias("next_id"),
        successor[published_col].alias("next_publication"),
        dates.days_between(F.col(published_col), successor[published_col]).alias(
            "days_between"
        ),
    )


def _has_case_number() -> Column:
    """Check for a nonzero digit in the case number, excluding placeholders like 'S/N' and '0'."""
    return F.col("processo").rlike("[1-9]")
