"""Regression tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tenderlake.analytics import queries as analytics
from tenderlake.jobs import models, refresh
from tenderlake.jobs.ingest import INCREMENTAL, LoadReport, ingest
from tenderlake.operators.keyed import filter_new_rows
from tenderlake.operators.sieve import (
    build_new_id_bitmap,
    flag_in_bitmap,
    flag_probably_new,
    prefilter_by_keys,
)
from tenderlake.operators.skew import skew_join
from tenderlake.operators.snapshot import materialize
from tenderlake.plans import marts
from tenderlake.plans.landing import to_landing
from tenderlake.plans.staging import stage
from tenderlake.session import overridden
from tenderlake.sources import dataset
from tenderlake.sources import queries as sources
from tests.rows import TODAY, collected, create_df, landing, source, values


def get_query_plan(df: DataFrame) -> str:
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def get_node_inputs(node: str, plan: str) -> list[str]:
    return re.findall(rf"\) {node}\nInput \[\d+\]: (.*)", plan)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every subsequent Parquet write."""
    plans, write = [], DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


def test_payload_is_parsed_once_without_python_udf_or_shuffle(spark, data_dir):
    plan = get_query_plan(to_landing(dataset.source(spark, data_dir)))
    assert plan.count("explode(array(from_json(") == 1
    assert plan.count("StructField(numeroControlePNCP") == 1
    assert not re.search("Exchange|Python", plan)


def test_filters_are_pushed_down_to_scan(spark, data_dir):
    assert "EqualTo(uf,SP)" in get_query_plan(sources.scan_by_uf(spark, data_dir))
    pushed_filters = re.search(
        "PushedFilters: .*", get_query_plan(analytics.closing_soon(spark, data_dir))
    )[0]
    assert "GreaterThanOrEqual(valor_total_estimado" in pushed_filters
    assert "LessThan(data_encerramento" in pushed_filters


@pytest.mark.parametrize("mart", marts.MARTS.values(), ids=marts.MARTS)
def test_mart_prunes_text_columns_and_aggregates_before_shuffle(spark, data_dir, mart):
    plan = get_query_plan(
        models.build_mart(dataset.landing(spark, data_dir), mart, TODAY)
    )
    assert "partial_sum" in plan
    assert plan.count("ReadSchema") == 1 and not re.search("objeto|Join", plan)
    assert all(
        "total_licitacoes" in columns for columns in get_node_inputs("Window", plan)
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, data_dir):
    assert "row_number(), 20, Partial" in get_query_plan(
        analytics.top_object_words(spark, data_dir)
    )


def test_existing_ids_are_not_broadcast_above_threshold(spark, data_dir, as_if_large):
    new_df = filter_new_rows(
        dataset.source(spark, data_dir), dataset.landing(spark, data_dir), ["id"]
    )
    id_bitmap, range_bitmap = get_node_inputs(
        "BroadcastExchange", get_query_plan(new_df)
    )
    for bounded_bitmap in (id_bitmap, range_bitmap):
        assert re.fullmatch(r"\[_word#\w+, _bits#\w+\]", bounded_bitmap)


def test_most_existing_rows_are_filtered_out_when_bitmap_is_saturated(spark):
    incoming_df = spark.range(-1_000_000, 1_000_000)
    is_new = "id >= 950000 OR id IN (-999999, 7)"
    flagged_df = flag_probably_new(
        incoming_df, incoming_df.where(is_new), ["id"], "likely", words=64
    )
    new_count, flagged_count = (
        flagged_df.where("likely").selectExpr(f"count_if({is_new})", "count(*)").first()
    )
    assert new_count == 50_002 and flagged_count < 75_000


def test_new_id_bitmap_is_exact_and_packs_sequential_ids(spark, either_size):
    boundary_ids = [None, -(2**63), -65, -64, -1, 0, 63, 63, 64, 2**63 - 1]
    incoming_df = create_df("id long", [(n,) for n in boundary_ids]).union(
        spark.range(6400, 12_800)
    )
    existing_df = create_df(
        "id int", [(None,), (-64,), (0,), (0,), (5,), (64,), (6463,)]
    )
    bitmap = build_new_id_bitmap(incoming_df, existing_df, F.col("id"))
    flagged_df = flag_in_bitmap(incoming_df, bitmap, F.col("id"), "new")
    assert values(flagged_df.where("NOT new"), "id") == [None, -64, 0, 64, 6463]
    assert (flagged_df.where("new").count(), bitmap.count()) == (6405, 105)


def test_incremental_load_writes_new_rows_once(warehouse, written_plans):
    warehouse.landing.replace(landing({"id": 1}))
    written_plans.clear()
    assert ingest(
        source(*map(collected, (1, 2))), warehouse, INCREMENTAL
    ) == LoadReport(1, 0, 2)
    assert sum("orgao_razao_social" in plan for plan in written_plans) == 1


def test_large_but_highly_compressible_table_is_not_broadcast(spark):
    keys_df = spark.range(0, 200_000, numPartitions=1).selectExpr(
        "id % 2 AS a", "id div 9999 AS b"
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "Broadcast" not in get_query_plan(
            skew_join(keys_df, materialize(keys_df), ["a", "b"], "semi")
        )


def test_load_of_mostly_existing_ids_does_not_shuffle_payloads(
    warehouse, either_size, written_plans
):
    warehouse.landing.replace(landing(*({"id": n} for n in range(990))))
    incoming_df = source(*map(collected, range(1, 1000)), collected(0, srp="maybe"))
    assert ingest(incoming_df, warehouse, INCREMENTAL) == LoadReport(10, 1, 1000)
    assert values(warehouse.quarantine.read(), "id") == [0]

    shuffle_inputs = get_node_inputs("Exchange", "".join(written_plans))
    assert shuffle_inputs and not re.search(
        "dados_json|original", "".join(shuffle_inputs)
    )
    assert (
        prefilter_by_keys(incoming_df, incoming_df.where("id >= 990"), ["id"]).count()
        == 10
    )


def test_marts_and_checks_scan_landing_table_three_times_in_total(
    spark, data_dir, warehouse, written_plans
):
    models.run_models(dataset.landing(spark, data_dir), warehouse, TODAY)
    refresh.record_checks(stage(dataset.landing(spark, data_dir)), warehouse)
    assert len(re.findall("Location: .*raw_licitacoes", "".join(written_plans))) == 3
