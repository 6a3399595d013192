"""Back-adjust prices so that splits and dividends do not appear as price moves."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    inline,
    lead,
    lit,
    nvl,
    product,
    sort_array,
    struct,
    translate,
    try_element_at,
    zip_with,
)

from chartrhyme.defaults import RT_SIZE
from chartrhyme.functions.columns import is_valid_price
from chartrhyme.operators.probes import match_snapshots
from chartrhyme.operators.series import Series
from chartrhyme.sources.scratch import materialize


def adjustment_steps(actions: DataFrame, as_of: date) -> DataFrame:
    """Return each symbol's cumulative adjustment `steps`, latest first.

    A step holds the `factor` and `action_count` for bars `before` an effective date, and combines
    all corporate actions on that date. Actions are deduplicated and must have a symbol, a positive
    finite factor and an effective date no later than `as_of`. Factors are multiplied in reverse
    chronological order, so floating-point results are deterministic.
    """
    day = col("effective_date")
    factor = col("price_factor")
    valid_actions = actions.filter(
        col("symb").isNotNull() & is_valid_price(factor) & (day <= as_of)
    )
    latest_first = Window.partitionBy("symb").orderBy(day.desc(), desc("action_id"))
    step = struct(
        translate(day.cast("string"), "-", "").alias("before"),
        count("*").over(latest_first).alias("action_count"),
        product(factor).over(latest_first).alias("factor"),
    )
    is_last_of_day = ~lead(day).over(latest_first).eqNullSafe(day)
    deduped = valid_actions.select("action_id", "symb", day, factor).distinct()
    daily_steps = deduped.select(
        "symb", step.alias("step"), is_last_of_day.alias("ends_day")
    ).filter("ends_day")
    steps = sort_array(collect_list("step"), asc=False).alias("steps")
    return materialize(daily_steps.groupBy("symb").agg(steps))


def _step_at(label: Column) -> Column:
    return try_element_at(F.filter("steps", lambda step: label < step.before), lit(-1))


def _adjust_prices(labels_col: str, prices_col: str) -> Column:
    adjusted = zip_with(
        labels_col, prices_col, lambda ts, p: p * nvl(_step_at(ts).factor, lit(1.0))
    )
    return adjusted.alias("price")


def adjusted_bars(history: Series, steps: DataFrame) -> DataFrame:
    """Return every bar with its raw `price`, `action_count`, `factor` and `adjusted_price`."""
    runs = history.runs.join(steps, "symb", "left")
    bars = runs.select("symb", "steps", inline(arrays_zip("ts", "price")))
    bars_with_step = bars.withColumn("step", _step_at(col("ts")))
    return bars_with_step.selectExpr(
        "symb",
        "ts AS label",
        "price",
        "nvl(step.action_count, 0) AS action_count",
        "nvl(step.factor, 1) AS factor",
    ).withColumn("adjusted_price", col("price") * col("factor"))


def raw_and_adjusted_matches(
    history: Series, snapshots: DataFrame, steps: DataFrame, size: int = RT_SIZE
) -> DataFrame:
    """Find each symbol's best match on raw and on adjusted prices, and flag whether they differ."""
    filtered_history = replace(
        history, runs=history.runs.join(snapshots.select("symb"), "symb", "semi")
    )
    blocks = materialize(filtered_history.window_blocks(size))
    live = struct("live.ts", _adjust_prices("live.ts", "live.price")).alias("live")
    searches = {
        "raw": (blocks, snapshots),
        "adjusted": (
            blocks.join(steps, "symb", "left").withColumn(
                "price", _adjust_prices("ts", "price")
            ),
            materialize(snapshots.join(steps, "symb", "left").select("symb", live)),
        ),
    }
    raw, adjusted = (
        match_snapshots(*search).selectExpr(
            "symb",
            f"start_ts AS {basis}_start_label",
            f"end_ts AS {basis}_end_label",
            f"similarity AS {basis}_similarity",
        )
        for basis, search in searches.items()
    )
    changed = ~col("raw_start_label").eqNullSafe(col("adjusted_start_label"))
    return raw.join(adjusted, "symb", "full").withColumn("match_changed", changed)
