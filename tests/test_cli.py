"""Tests for the CLI. Notices, questions and credentials are synthetic."""

import pytest

from tenderlake.cli import main
from tests.rows import collected, make_deliveries_df, source, values


@pytest.fixture
def run(warehouse, capsys):
    def run_cli(*args) -> tuple[int, str]:
        common_args = ["--warehouse", warehouse.path, "--today", "2026-03-01"]
        exit_code = main([*common_args, *map(str, args)])
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return run_cli


def test_load_and_query_end_to_end(run, tmp_path):
    states = ["BA", "BA", "AC"]
    rows = [
        collected(n, valorTotalEstimado=1e6) | {"uf": uf} for n, uf in enumerate(states)
    ]
    source(*rows).write.parquet(str(tmp_path / "source"))
    assert run("run", tmp_path / "source")[0] == 0

    assert "BA: R$ 2,00 milhões" in run("ask", "Qual estado gastou mais?")[1]
    query = "SELECT regiao FROM mart_por_uf WHERE total_licitacoes = :n"
    assert "Norte" in run("sql", query, "--parameters", '{"n": 1}')[1]
    assert "Nordeste" in run("show", "mart_por_uf", "--limit", 1)[1]
    assert "added" in run("changes", "mart_por_uf")[1]

    exit_code, output = run("check")
    assert exit_code == 1 and "not_null_orgao_cnpj" in output


def test_reports_and_predictions_on_adopted_table(run, warehouse, data_dir, tmp_path):
    assert run("adopt", f"{data_dir}/raw_licitacoes.parquet")[0] == 0
    assert "dias_para_encerramento" in run("report", "closing_soon")[1]
    assert run("predict", "award", tmp_path / "model", "--train")[0] == 0
    assert (
        warehouse.table("predictions/award").read().count()
        == warehouse.landing.read().count()
    )


def test_stream_processes_available_input_and_stops(run, warehouse, tmp_path):
    make_deliveries_df([collected(1, "2026-03-02")]).write.parquet(
        str(tmp_path / "inbox" / "1")
    )
    assert run("stream", "hourly", tmp_path / "inbox")[0] == 0
    assert warehouse.table("hourly_volume").read().count() == 1


def test_models_command_fails_before_first_load(run):
    exit_code, output = run("models")
    assert exit_code == 1 and "nothing has been loaded" in output
