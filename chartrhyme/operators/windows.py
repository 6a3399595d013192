"""Row-level views of windows and snapshots, for inspection and downstream tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    desc,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from chartrhyme.defaults import RT_SIZE
from chartrhyme.functions.columns import min_max_scale, array_range, array_slice
from chartrhyme.functions.shapes import ScaledWindows
from chartrhyme.operators.series import Series, start_idx, window_positions
from chartrhyme.operators.skew import top_per_key


def sliding_windows(series: Series, size: int = RT_SIZE) -> DataFrame:
    """Return one row per window of `size` bars, with keys, `start_idx`, `prices`, `lo` and `span`.

    The first and last values of every other series field become `start_<field>` and `end_<field>`.
    Rows are exploded after the last shuffle, so the expansion adds no network or disk I/O.
    """
    boundary_cols = [
        col(name)[col("pos") + offset].alias(f"{prefix}_{name}")
        for prefix, offset in (("start", 0), ("end", size - 1))
        for name in series.fields
        if name != "price"
    ]
    window_starts = series.window_blocks(size).select("*", window_positions())
    windows = window_starts.select(
        *series.keys,
        start_idx(),
        *boundary_cols,
        array_slice("price", "pos", size).alias("prices"),
    )
    return windows.withColumns(
        {"lo": array_min("prices"), "span": array_range(col("prices"))}
    )


def latest_bars(bars: DataFrame, count: int, min_count: int = 1) -> DataFrame:
    """Return the latest `count` bars as `live`, for each symbol with at least `min_count` bars.

    Cheaper than `Series.snapshots` when the earlier bars are not needed.
    """
    grouped = top_per_key(bars, ["symb"], [desc("ts")], count).groupBy("symb")
    symbol_bars = grouped.agg(
        sort_array(collect_list(struct("ts", "price"))).alias("bars")
    )
    live_expr = "struct(bars.ts AS ts, bars.price AS price) AS live"
    return symbol_bars.filter(F.size("bars") >= min_count).selectExpr("symb", live_expr)


def scaled_snapshot_bars(snapshots: DataFrame) -> DataFrame:
    """Explode `live` into one row per bar, with `pos`, `ts`, `price` and min-max `scaled` price."""
    passthrough_cols = [name for name in snapshots.columns if name != "live"]
    prices = col("live.price")
    bars = snapshots.withColumns(
        {"lo": array_min(prices), "span": array_range(prices)}
    ).select("*", posexplode(prices).alias("pos", "price"))
    return bars.select(
        *passthrough_cols,
        "pos",
        col("live.ts")[col("pos")].alias("ts"),
        "price",
        min_max_scale(col("price"), col("lo"), col("span")).alias("scaled"),
    )


def sample_shapes(
    df: DataFrame,
    prices_col: str,
    id_cols: Sequence[str],
    size: int,
    count: int,
    total_rows: int,
) -> ScaledWindows:
    """Collect scaled prices from up to `count` of `total_rows` rows, to seed a model or an index.

    Sampling uses a hash of `id_cols`, so every run returns the same rows in the same order.
    """
    id_hash = xxhash64(*id_cols)
    candidates = df.filter(pmod(id_hash, max(total_rows, 1)) < 2 * count + 32)
    sample = (
        candidates.orderBy(id_hash)
        .limit(count)
        .select(prices_col)
        .toArrow()[prices_col]
    )
    return ScaledWindows.from_prices(
        sample.combine_chunks().flatten().to_numpy().reshape(-1, size)
    )
