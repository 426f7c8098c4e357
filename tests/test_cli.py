from datetime import date
from pathlib import Path

import pytest

from tests.support import to_sorted_rows
from tokentide.cli import build_parser, main, discover_queries


def test_every_query_is_a_documented_command(capsys):
    parser = build_parser()
    for name, query in discover_queries().items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert query.__doc__.split()[0] in capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert all(
        name in parser.format_help() and f"`{name}`" in readme
        for name in discover_queries()
    )


def test_daily_forecast_accepts_input_day_output_and_training_options(
    spark, awkward, output, capsys
):
    options = [
        "--day",
        "2024-06-10",
        "--hidden-units",
        "3",
        "--features",
        "filled_price,volume",
        "--no-anneal",
    ]
    main(["forecast_today_median", "--input", awkward, "--output", output, *options])
    assert "steady" in capsys.readouterr().out
    models_df = (
        spark.read.parquet(f"{output}/models")
        .select("cutoff", "hidden_units", "features")
        .distinct()
    )
    assert to_sorted_rows(models_df) == [
        (date(2024, 6, 10), 3, ["filled_price", "volume"])
    ]


def test_writes_result_but_does_not_overwrite_existing_directory(
    spark, awkward, output
):
    options = [
        "--contracts",
        "free",
        "single",
        "--cutoff",
        "2024-05-14",
        "--allow-zero",
        "--result",
        output,
    ]
    main(["watched_trade_history", "--input", awkward, *options])
    assert to_sorted_rows(
        spark.read.parquet(output).select("contract_id", "price")
    ) == [("free", 0.0), ("free", 0.0)]
    with pytest.raises(Exception, match="already exists"):
        main(["watched_trade_history", "--input", awkward, *options])


def test_missing_table_prints_one_line_error_and_exits_nonzero(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["daily_activity", "--input", str(tmp_path)])
    assert (
        capsys.readouterr().err
        == f"tokentide: There is no table token_trades in {tmp_path}.\n"
    )


def test_reads_csv_input_tables(spark, tmp_path, output):
    lines = [
        "tx_id,contract_id,token_id,ts,price,buyer,indexed_at",
        "t1,A,1,2024-06-01 23:00:00,2.5,ann,2024-06-02",
    ]
    (tmp_path / "token_trades.csv").write_text("\n".join(lines))
    main(["daily_median_table", "--input", str(tmp_path), "--result", output])
    assert to_sorted_rows(spark.read.parquet(output)) == [
        ("A", date(2024, 6, 1), 1, 2.5)
    ]
