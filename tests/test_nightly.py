"""Tests for archive catalog tables: load correctness, idempotency, recovery and the search plan."""

import random
import uuid
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import input_file_name, regexp_extract

from chartrhyme import cli
from chartrhyme.operators.nightly import MinuteArchive
from chartrhyme.sources import warehouse
from tests import brute_force
from tests.market import random_walk
from tests.support import (
    get_executed_operators,
    create_df,
    collect_sorted_rows,
    settings,
)

WINDOW_SIZE = 5
BARS_SCHEMA = "symb string, ts timestamp_ntz, price double"


def make_bars_for_day(day, seed, **counts):
    rng = random.Random(seed)
    start = datetime(2024, 1, day, 9)
    return [
        (symb, start + timedelta(minutes=minute), price)
        for symb, count in counts.items()
        for minute, price in enumerate(random_walk(rng, count))
    ]


INITIAL_BARS = make_bars_for_day(1, 1, HOT=150, SLOW=4) + make_bars_for_day(
    2, 2, HOT=150, SLOW=5, GONE=9
)
INCREMENTAL_BARS_BY_DAY = {
    3: make_bars_for_day(3, 3, HOT=40, SLOW=2, NEW=3),
    4: make_bars_for_day(4, 4, HOT=3, SLOW=1, NEW=9),
    5: make_bars_for_day(5, 5, SLOW=7, NEW=5),
}


def brute_force_matches(loads):
    price_by_key = {bar[:2]: bar[2] for bars in (INITIAL_BARS, *loads) for bar in bars}
    rows = []
    loaded_keys = {bar[:2] for bars in loads for bar in bars}
    for symb, day in sorted({(symb, ts.date()) for symb, ts in loaded_keys}):
        timestamps = sorted(
            ts for bar_symb, ts in price_by_key if bar_symb == symb and ts.date() <= day
        )
        scores = brute_force.score_past_windows(
            [price_by_key[symb, ts] for ts in timestamps], WINDOW_SIZE
        )
        scores = {
            start: score
            for start, score in scores.items()
            if timestamps[start + WINDOW_SIZE - 1].date() < day
        }
        loaded_count = sum(s == symb and ts.date() == day for s, ts in loaded_keys)
        match = [None] * 3
        if scores:
            best_start = brute_force.find_best_start(scores)
            match = (
                timestamps[best_start],
                timestamps[best_start + WINDOW_SIZE - 1],
                pytest.approx(scores[best_start]),
            )
        rows.append((day, symb, loaded_count, len(timestamps), len(scores), *match))
    return sorted(rows)


def collect_matches(archive):
    matches_df = archive.matches.read()
    return collect_sorted_rows(matches_df, "trade_date", *matches_df.columns[:-1])


def load(spark, archive, day, bars=None):
    archive.load(
        date(2024, 1, day),
        create_df(spark, BARS_SCHEMA, bars or INCREMENTAL_BARS_BY_DAY[day]),
    )


@pytest.fixture
def name():
    return f"minutes_{uuid.uuid4().hex}"


@pytest.fixture
def archive(spark, tmp_path, name, as_if_large):
    return MinuteArchive.create(
        create_df(spark, BARS_SCHEMA, INITIAL_BARS),
        name,
        str(tmp_path),
        WINDOW_SIZE,
        4,
        40,
    )


def test_load_adds_only_its_date_partition_and_is_idempotent(
    spark, tmp_path, name, archive
):
    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    for day in INCREMENTAL_BARS_BY_DAY:
        mtimes_before = get_file_mtimes()
        load(spark, archive, day)
        assert mtimes_before.items() < get_file_mtimes().items()
        assert {
            path.parent.name[-10:] for path in get_file_mtimes().keys() - mtimes_before
        } == {f"2024-01-0{day}"}
    mtimes_before = get_file_mtimes()
    load(spark, archive, 4)
    assert get_file_mtimes() == mtimes_before
    assert collect_matches(archive) == brute_force_matches(
        INCREMENTAL_BARS_BY_DAY.values()
    )
    assert spark.table(f"{name}_bars").count() == len(INITIAL_BARS) + sum(
        map(len, INCREMENTAL_BARS_BY_DAY.values())
    )


def test_restating_earlier_day_recomputes_later_days(spark, name, archive):
    restated_bars = make_bars_for_day(2, 9, HOT=150, SLOW=6, NEW=4)
    load(spark, archive, 4)
    load(spark, archive, 2, restated_bars)
    assert collect_matches(archive) == brute_force_matches(
        [INCREMENTAL_BARS_BY_DAY[4], restated_bars]
    )
    assert (
        spark.table(f"{name}_bars")
        .groupBy("symb", "ts")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


@pytest.mark.parametrize("table", ["bars", "windows", "matches"])
def test_interrupted_load_recovers_in_new_catalog(
    spark, tmp_path, monkeypatch, name, archive, table
):
    write_json = warehouse.write_json

    def crash_before_commit(spark, path, value):
        if f"/{table}/" in path:
            raise OSError("simulated crash")
        write_json(spark, path, value)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(warehouse, "write_json", crash_before_commit)
        load(spark, archive, 3)
    reopened_archive = MinuteArchive(spark, f"{name}_reopened", str(tmp_path))
    load(spark, reopened_archive, 3)
    assert collect_matches(reopened_archive) == brute_force_matches(
        [INCREMENTAL_BARS_BY_DAY[3]]
    )


def test_search_uses_bucketed_join_without_shuffling_index(spark, tmp_path, archive):
    live = {
        "ts": [datetime(2024, 1, 3)] * WINDOW_SIZE,
        "price": [1.0, 3.0, 2.0, 5.0, 4.0],
    }
    live_type = "struct<ts array<timestamp_ntz>, price array<double>>"
    schema = f"symb string, stored_bars long, live {live_type}"
    snapshots_df = create_df(
        spark, schema, [(symb, 300, live) for symb in ("HOT", "SLOW", "OTHER")]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_executed_operators(
            archive.search(snapshots_df, before=date(2024, 1, 3))
        )
    join_idx, scan_idx = (
        next(i for i, line in enumerate(plan) if line.startswith(operator))
        for operator in ("ShuffledHashJoin", "FileScan")
    )
    assert "_windows" in plan[scan_idx] and "Bucketed: true" in plan[scan_idx]
    assert not any(
        line.startswith(("Exchange", "Sort")) for line in plan[join_idx:scan_idx]
    )
    assert not any("Broadcast" in line for line in plan)

    bucket_id = regexp_extract(input_file_name(), r"_(\d+)\.", 1)
    assert (
        archive.windows.read()
        .filter("symb = 'HOT'")
        .select(bucket_id)
        .distinct()
        .count()
        > 2
    )


def test_create_rejects_existing_archive_name(spark, tmp_path, name, archive):
    with pytest.raises(ValueError, match="already has"):
        MinuteArchive.create(
            create_df(spark, BARS_SCHEMA, INITIAL_BARS), name, f"{tmp_path}/other"
        )


def test_rebucketed_archive_preserves_data_and_accepts_new_loads(
    spark, tmp_path, tmp_path_factory, name, archive
):
    restated_bars = make_bars_for_day(2, 9, HOT=150, SLOW=6)
    output_dir = tmp_path_factory.mktemp("copy")
    load(spark, archive, 2, restated_bars)
    with pytest.raises(FileExistsError):
        archive.rebucketed(f"{name}_copy", str(tmp_path), 7)
    source_args = ["--archive-dir", str(tmp_path), "--name", name]
    target_args = [
        "--output-dir",
        str(output_dir),
        "--new-name",
        f"{name}_copy",
        "--buckets",
        "7",
    ]
    cli.main(["rebucket", *source_args, *target_args])

    archive_copy = MinuteArchive(spark, f"{name}_copy", str(output_dir))
    assert collect_sorted_rows(archive_copy.windows.read()) == collect_sorted_rows(
        archive.windows.read()
    )
    assert len(list(output_dir.glob("bars/*/*2024-01-02"))) == 1
    assert ("Num Buckets", "7", "") in collect_sorted_rows(
        spark.sql(f"DESC EXTENDED {archive_copy.windows.name}")
    )
    load(spark, archive_copy, 3)
    assert collect_matches(archive_copy) == brute_force_matches(
        [restated_bars, INCREMENTAL_BARS_BY_DAY[3]]
    )
    assert collect_matches(archive) == brute_force_matches([restated_bars])
