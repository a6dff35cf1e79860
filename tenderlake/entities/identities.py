"""Entity resolution for agencies across name variants, municipalities and tax ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.functions import numbers, text
from tenderlake.operators.components import assign_components
from tenderlake.operators.edit_distance import find_similar_pairs
from tenderlake.plans.staging import stage

SIGNATURE = ("uf", "municipio", "orgao_razao_social")


def master_records(landing: DataFrame) -> DataFrame:
    """Return each tax id's most frequent name, distinct name and municipality counts, and totals."""
    name = F.col("name")
    notices_df = stage(landing).where(F.col("orgao_cnpj").isNotNull())
    notices_df = notices_df.withColumn(
        "name", F.nullif("orgao_razao_social", F.lit(""))
    )
    subtotals_df = notices_df.groupingSets(
        [["orgao_cnpj", "name"], ["orgao_cnpj", "municipio"]],
        "orgao_cnpj",
        "name",
        "municipio",
    ).agg(
        (F.grouping("name") == 0).alias("by_name"),
        F.count("*").alias("rows"),
        numbers.unrounded_sum("valor_total_estimado").alias("estimate"),
    )
    most_frequent_name = F.min_by(
        name, F.when(name.isNotNull(), F.struct(-F.col("rows"), name))
    )
    estimate_total = numbers.total(F.when(F.col("by_name"), F.col("estimate")))
    return subtotals_df.groupBy("orgao_cnpj").agg(
        most_frequent_name.alias("orgao_razao_social"),
        F.count(name).alias("name_variants"),
        F.count("municipio").alias("towns"),
        F.sum(F.when(F.col("by_name"), F.col("rows"))).alias("notices"),
        numbers.to_double(estimate_total).alias("estimate_total"),
    )


def name_matches(landing: DataFrame) -> DataFrame:
    """Find pairs of normalized agency names at edit distance 1 or 2 within a municipality."""
    names_df = (
        _build_signatures(landing)
        .groupBy(*SIGNATURE)
        .agg(F.sum("count").alias("notices"))
    )
    return find_similar_pairs(
        names_df, ["uf", "municipio"], "orgao_razao_social"
    ).select(
        "uf",
        "municipio",
        F.col("a.orgao_razao_social").alias("name_a"),
        F.col("b.orgao_razao_social").alias("name_b"),
        "distance",
        F.col("a.notices").alias("notices_a"),
        F.col("b.notices").alias("notices_b"),
    )


def identity_groups(landing: DataFrame) -> DataFrame:
    """Group tax ids into connected components, linked by a shared name within a municipality."""
    notices_df = landing.where(F.col("orgao_cnpj") != "").withColumnRenamed(
        "orgao_cnpj", "member"
    )
    link_key = F.concat_ws("/", *SIGNATURE).alias("link")
    links_df = _build_signatures(notices_df, "member").select("member", link_key)
    members_df = notices_df.groupBy("member").agg(F.count("*").alias("notices"))
    components_df = assign_components(
        members_df, links_df, group_size=F.lit(1), group_notices=F.col("notices")
    )
    components_df = components_df.withColumnsRenamed(
        {"member": "orgao_cnpj", "root": "group_cnpj"}
    )
    return components_df.select(
        "orgao_cnpj", "group_cnpj", "group_size", "group_notices"
    )


def resolved_agencies(landing: DataFrame) -> DataFrame:
    """Aggregate each agency across its tax ids, labeled with its most used tax id and name."""
    records_df = master_records(landing).join(identity_groups(landing), "orgao_cnpj")
    most_notices_first = F.struct(-F.col("notices"), "orgao_cnpj")
    name = F.col("orgao_razao_social")
    return records_df.groupBy("group_cnpj").agg(
        F.min_by("orgao_cnpj", most_notices_first).alias("main_cnpj"),
        F.min_by(name, F.when(name.isNotNull(), most_notices_first)).alias(
            "orgao_razao_social"
        ),
        F.count("*").alias("tax_ids"),
        F.sum("notices").alias("notices"),
        numbers.to_double(numbers.unrounded_sum("estimate_total")).alias(
            "estimate_total"
        ),
    )


def _build_signatures(landing: DataFrame, *extra_cols: str) -> DataFrame:
    """Normalize state, municipality and name to match keys, dropping rows that lack any of them.

    Rows are aggregated first so that normalization runs once per spelling, not once per notice.
    """
    variants_df = landing.groupBy(*extra_cols, *SIGNATURE).count()
    normalized_df = variants_df.withColumns(
        {name: text.match_key(F.col(name)) for name in SIGNATURE}
    )
    state, municipality, name = map(F.col, SIGNATURE)
    return normalized_df.where((state != "") & (municipality != "") & (name != ""))
