"""End-to-end CLI tests, from input files to query results. All data is synthetic."""

from ratebook.cli import main
from tests.compare import collect_sorted_rows
from tests.samples import document, make_input_df, rate, rate_line, segment, write_files


def test_load_and_query_feeds(spark, tmp_path, capsys):
    files = {
        "stage/north/rates/a.csv": f"{rate_line('10')}\n{rate_line('30')}\n",
        "stage/north/providers/a.csv": "1.1,ein,[9000000001],00-1\n",
        "payers.csv": "north,NORTH\n",
    }
    write_files(tmp_path, files)
    query = """SELECT reporting_entity_name, npi, avg(negotiated_rate), (SELECT count(*) FROM current_rates)
                  FROM rates JOIN providers USING (provider_group_id) GROUP BY 1, 2"""
    for command, *args in [
        ["load-feeds", f"{tmp_path}/stage", "--payers", f"{tmp_path}/payers.csv"],
        ["refresh"],
        ["merge-current"],
        ["cluster", "rates", "billing_code"],
        ["sql", query, "--output", f"{tmp_path}/answer"],
        ["superseded"],
    ]:
        assert (
            main(
                [command, f"{tmp_path}/tables", *args, "--namespace", "cli_feeds"],
                spark,
            )
            == 0
        )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/answer")) == [
        ("NORTH", "9000000001", 20, 1)
    ]
    assert "/tables/rates/0000000001-" in capsys.readouterr().out


def test_ingest_and_query_documents(spark, tmp_path):
    stage = write_files(
        tmp_path / "stage", {"a.json.gz": document(segment(records=3)), "bad.json": "{"}
    )
    query = "SELECT (SELECT sum(negotiated_rate) FROM negotiated_prices) a, count(*) b FROM document_npi_prices"
    commands = [
        ["ingest", stage],
        ["resume"],
        ["build-prices"],
        ["sql", query, "--output", f"{tmp_path}/answer"],
    ]
    exit_codes = [
        main(
            [command, f"{tmp_path}/tables", *args, "--namespace", "cli_documents"],
            spark,
        )
        for command, *args in commands
    ]
    assert exit_codes == [1, 0, 0, 0]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/answer")) == [(6.0, 3)]


def test_documents_converted_to_feeds_load_without_rejects(spark, tmp_path, capsys):
    stage = write_files(
        tmp_path / "stage",
        {"a.json": document(segment(records=3), reporting_entity_name='A, "B"')},
    )
    for command, *args in [
        ["to-feeds", stage, f"{tmp_path}/feeds/converted"],
        ["load-feeds", f"{tmp_path}/feeds"],
        ["count-payer", 'A, "B"'],
    ]:
        assert (
            main(
                [command, f"{tmp_path}/tables", *args, "--namespace", "cli_converted"],
                spark,
            )
            == 0
        )
    assert capsys.readouterr().out.splitlines()[-1] == "3"


def test_role_based_masking_on_clone_of_streamed_table(spark, tmp_path, capsys):
    def run_cli(command: str, *args: str) -> str:
        assert (
            main(
                [command, f"{tmp_path}/tables", *args, "--namespace", "cli_masks"],
                spark,
            )
            == 0
        )
        return capsys.readouterr().out

    make_input_df(spark, "raw_rates", [rate()]).write.parquet(f"{tmp_path}/inbox")
    run_cli("stream", "payer-averages", f"{tmp_path}/inbox")
    run_cli("clone", "payer_code_averages", "shared")
    run_cli("mask", "shared", "reporting_entity_name")
    assert "NORTH" in run_cli("sql", "SELECT * FROM shared", "--role", "ANALYST_ROLE")
    for table, *role_args in (
        ["shared", "--role", "PUBLIC"],
        ["cli_masks.shared", "--role", "PUBLIC"],
        ["shared"],
    ):
        output = run_cli("sql", f"SELECT * FROM {table}", *role_args)
        assert "**MASKED**" in output and "NORTH" not in output


def test_built_in_queries_run_by_name(spark, small_tables, capsys):
    assert main(["list-queries"]) == 0
    query_names = [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert (
        "avg_rate_by_payer" in query_names and "warehouse_with_rates" not in query_names
    )
    assert main(["query", "avg_rate_by_payer", small_tables], spark) == 0
    assert "reporting_entity_name" in capsys.readouterr().out
