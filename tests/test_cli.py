"""Test the CLI in-process using the shared test SparkSession."""

from __future__ import annotations

import json
from datetime import date

from ledgerload.cli import main
from tests.comparison import assert_rows_equal
from tests.rows import put


def test_load_export_import_and_show_log(tmp_path, warehouse, capsys):
    def run_cli(*args):
        return main(
            [*args, "--warehouse", warehouse.root, "--prefix", warehouse.prefix]
        )

    path = put(tmp_path / "f.csv", "day;name\n31.01.2024;Вклад\n".encode("cp1251"))
    csv_args = ["--separator", ";", "--encoding", "windows-1251", "--coerce-dates"]
    assert run_cli("load-table", path, "dm.things", *csv_args) == 1
    assert run_cli("load-table", path, "dm.things", *csv_args, "--append") == 0
    for command in ("export-report", "import-report"):
        assert run_cli(command, str(tmp_path / "out"), "--table", "dm.things") == 0
    assert (
        run_cli(
            "export-report",
            str(tmp_path),
            "--table",
            "dm.things",
            "--file-name",
            "1.csv",
        )
        == 0
    )
    assert run_cli("show-log") == 0

    assert_rows_equal(
        warehouse.table("dm.things").read(), [(date(2024, 1, 31), "Вклад")]
    )
    assert (tmp_path / "1.csv").read_bytes() == "day,name\n2024-01-31,Вклад\n".encode()
    assert "Импорт данных завершен успешно" in capsys.readouterr().out


def test_route_inbox_routes_by_file_name(tmp_path, warehouse):
    put(tmp_path / "in" / "5.rd_product.csv", b"product_rk\n1\n")
    put(tmp_path / "in" / "6.rd_product.csv", b"")
    directories = [str(tmp_path / name) for name in ("in", "checkpoint")]
    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    assert main(["route-inbox", *directories, *warehouse_args]) == 0
    products_df = warehouse.table("landing.rd_product").read()
    assert_rows_equal(products_df.select("file_id", "product_rk"), [(5, 1)])
    files_df = warehouse.table("landing.files").read()
    assert_rows_equal(
        files_df.select("file_id", "status"), [(5, "sound"), (6, "no_header")]
    )


def test_query_writes_output_and_leaves_namespaces_unchanged(
    spark, tmp_path, sample_dir
):
    output_path = str(tmp_path / "result")
    namespaces_before = spark.sql("SHOW NAMESPACES").collect()
    assert main(["query", "quarantine_postings", sample_dir, output_path]) == 0
    assert "reasons" in spark.read.parquet(output_path).columns
    assert_rows_equal(spark.sql("SHOW NAMESPACES"), namespaces_before)
