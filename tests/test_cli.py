"""End-to-end CLI tests, from JSON input to CSV output, on a small, readable synthetic dataset."""

import csv
import json
from datetime import datetime

import pytest

from chartrhyme.cli import build_parser, main
from chartrhyme.sources.catalog import SCHEMAS
from tests.support import create_df


def make_wide_json(symb, month, prices):
    bars = {f"2024{month:02}{day:02}": price for day, price in enumerate(prices, 1)}
    return json.dumps(bars | {"symb": symb})


@pytest.fixture
def options(spark, tmp_path):
    history = [
        make_wide_json("A", 1, [10, 12, 11, 15, 14, 18, 13, 12]),
        make_wide_json("B", 1, [50, 48, 45, 47, 44, 40, 41, 43]),
    ]
    names = [{"symb": "A", "name": "가나다"}, {"symb": "B", "name": "Beta, Inc"}]
    payload = f"{make_wide_json('A', 2, [100, 130, 120, 170])},{make_wide_json('B', 2, [9, 7, 4, 5])}"
    (tmp_path / "hist-path").write_text("\n".join(history))
    (tmp_path / "names-path").write_text(json.dumps(names))
    message = (0, 0, "bars", datetime(2024, 2, 4, 15), None, payload)
    create_df(spark, SCHEMAS["snapshot_messages"], [message]).write.parquet(
        f"{tmp_path}/messages"
    )
    path_options = ("hist-path", "names-path", "messages", "output-dir")
    return [
        *(f"--{name}={tmp_path}/{name}" for name in path_options),
        "--topic=bars",
        "--rt-size=4",
    ]


def read_report_rows(output_dir):
    lines = "".join(
        path.read_text("utf-8") for path in output_dir.rglob("*.csv")
    ).splitlines()
    return sorted([*row[:7], f"{float(row[7]):.12f}"] for row in csv.reader(lines))


@pytest.mark.parametrize("command", ["report", "replay"])
def test_report_pairs_live_and_matched_bars(options, tmp_path, command):
    main([command, *options])
    assert read_report_rows(tmp_path) == [
        [
            "A",
            "가나다",
            "20240201",
            "100.0",
            "20240101",
            "10.0",
            "20240204",
            "0.995870623109",
        ],
        [
            "A",
            "가나다",
            "20240202",
            "130.0",
            "20240102",
            "12.0",
            "20240204",
            "0.995870623109",
        ],
        [
            "A",
            "가나다",
            "20240203",
            "120.0",
            "20240103",
            "11.0",
            "20240204",
            "0.995870623109",
        ],
        [
            "A",
            "가나다",
            "20240204",
            "170.0",
            "20240104",
            "15.0",
            "20240204",
            "0.995870623109",
        ],
        [
            "B",
            "Beta, Inc",
            "20240201",
            "9.0",
            "20240104",
            "47.0",
            "20240204",
            "0.998303629299",
        ],
        [
            "B",
            "Beta, Inc",
            "20240202",
            "7.0",
            "20240105",
            "44.0",
            "20240204",
            "0.998303629299",
        ],
        [
            "B",
            "Beta, Inc",
            "20240203",
            "4.0",
            "20240106",
            "40.0",
            "20240204",
            "0.998303629299",
        ],
        [
            "B",
            "Beta, Inc",
            "20240204",
            "5.0",
            "20240107",
            "41.0",
            "20240204",
            "0.998303629299",
        ],
    ]


def test_reads_history_from_wide_table_with_overlapping_exports(
    spark, options, tmp_path
):
    def append_export(days, *rows):
        date_columns_ddl = ", ".join(f"`2024010{day}` long" for day in days)
        df = create_df(spark, f"symb string, {date_columns_ddl}", rows)
        df.write.mode("append").parquet(f"{tmp_path}/history.parquet")

    append_export("123", ("A", 10, 12, 11), ("B", 90, 1, 70), (None, 1, 2, 3))
    append_export("2345", ("A", 12, None, 15, 14), ("B", 2, 70, 40, 50))
    main(["report", f"--hist-path={tmp_path}/history.parquet", *options[1:]])
    assert [row[4] for row in read_report_rows(tmp_path)] == [
        f"2024010{day}" for day in "12341345"
    ]


def test_replay_loads_saved_index_and_accepts_multiple_topics(options, tmp_path):
    main(["index", options[0], "--rt-size=4", f"--output-dir={tmp_path}/index"])
    (tmp_path / "hist-path").unlink()
    for _ in range(2):
        main(
            [
                "replay",
                f"--index-path={tmp_path}/index",
                *options[1:],
                "--topic=other,bars",
            ]
        )
    assert [row[4] for row in read_report_rows(tmp_path)] == [
        f"2024010{day}" for day in "12344567"
    ]


def test_hist_size_excludes_older_windows(options, tmp_path):
    main(["report", *options, "--hist-size=6"])
    assert read_report_rows(tmp_path)[0][4:] == [
        "20240103",
        "11.0",
        "20240204",
        "0.980580717931",
    ]


def test_run_writes_result_alongside_stored_tables(spark, market, tmp_path):
    main(["run", "resampled_bars", f"--data-dir={market}", f"--output-dir={tmp_path}"])
    stored_df = spark.read.parquet(f"{tmp_path}/stored/resampled_bars.parquet")
    assert spark.read.parquet(f"{tmp_path}/result").count() == stored_df.count() > 0


def test_nightly_initializes_archive_and_computes_matches_for_trade_date(
    spark, market, tmp_path
):
    main(["nightly", "2024-03-18", f"--data-dir={market}", f"--archive-dir={tmp_path}"])
    trade_dates = spark.sql(
        "SELECT DISTINCT string(trade_date) FROM minutes_matches"
    ).collect()
    assert trade_dates == [("2024-03-18",)]


def test_replay_rejects_output_dir_from_previous_run(options, tmp_path):
    (tmp_path / "output-dir" / "_checkpoint").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="not empty"):
        main(["replay", *options])


def test_rejects_rt_size_below_two(options, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["report", *options, "--rt-size=1"])
    assert "must be at least 2" in capsys.readouterr().err
