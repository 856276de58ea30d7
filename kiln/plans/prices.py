"""Daily price jobs: current bars, split series, per-ticker scaling and lookback windows.

The vendor delivers overlapping fetches, so a (ticker, trade_date) repeats and
the row with the greatest ``fetched_at`` is current. After that reduction each
ticker holds at most one row per session over a fixed span, so per-ticker
windows stay bounded however many tickers or fetches arrive; the reduction
itself limits rows per key inside each map task, which absorbs a ticker that is
fetched far more often than the rest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.dedup import latest_rows
from kiln.operators.features import minmax_inverse, minmax_scale, minmax_stats
from kiln.operators.splits import time_split
from kiln.operators.windows import lookback_windows, prepend_context, tail_rows, window_coverage as coverage
from kiln.plans import _sql
from kiln.sources.tables import read_price_bars
from kiln.storage import new_output_dir, shared_root

LOOKBACK = 30
KEYS = ["ticker"]


# ---------------------------------------------------------------- shared steps


def current_bars(spark: SparkSession, base: str, start: dt.date | None = None, end: dt.date | None = None,
                 tickers: Sequence[str] | None = None) -> DataFrame:
    """Per (ticker, trade_date) the bar of the latest fetch, all columns.

    Filters on ticker and date are key filters, so they are applied before the
    reduction and reach the Parquet scan.
    """
    bars = read_price_bars(spark, base)
    if start is not None:
        bars = bars.filter(F.col("trade_date") >= F.lit(start))
    if end is not None:
        bars = bars.filter(F.col("trade_date") < F.lit(end))
    if tickers is not None:
        bars = bars.filter(F.col("ticker").isin(list(tickers)))
    return latest_rows(bars, ["ticker", "trade_date"], "fetched_at")


def close_series(spark: SparkSession, base: str, start: dt.date | None = None, end: dt.date | None = None,
                 tickers: Sequence[str] | None = None) -> DataFrame:
    """Current bars that have a close (neither null nor NaN): ticker, trade_date, close."""
    cur = current_bars(spark, base, start, end, tickers)
    return cur.filter(F.col("close").isNotNull() & ~F.isnan("close")).select("ticker", "trade_date", "close")


def split_series(spark: SparkSession, base: str) -> DataFrame:
    """Usable closes with their split: train 2015-2021, validation 2022-2023, test 2024 on."""
    return time_split(close_series(spark, base, start=dt.date(2015, 1, 1)), "trade_date")


def stored_series(spark: SparkSession, base: str) -> DataFrame:
    """The rows of ``split_series``, written once: scaling and windows read them several times."""
    shared_root(spark)
    return split_series(spark, base).checkpoint(eager=True)


def scaled_series(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Split closes scaled with their ticker's training min and max, and those statistics."""
    return scale_series(stored_series(spark, base))


def scale_series(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``scaled_series`` of given split closes."""
    stats = minmax_stats(rows.filter(F.col("split") == "train"), KEYS, "close")
    return minmax_scale(rows, stats, KEYS, "close", "scaled"), stats


def train_tail(scaled: DataFrame, n: int = LOOKBACK) -> DataFrame:
    """Last ``n`` training rows of each ticker."""
    return tail_rows(scaled.filter(F.col("split") == "train"), KEYS, "trade_date", n)


def context_rows(scaled: DataFrame, n: int = LOOKBACK) -> DataFrame:
    """For validation and for test: the ticker's training tail, then that split's rows."""
    tail = train_tail(scaled, n).drop("from_end")
    parts = []
    for split in ("validation", "test"):
        own = scaled.filter(F.col("split") == split)
        parts.append(
            prepend_context(tail.withColumn("split", F.lit(split)), own, ["ticker", "split"])
        )
    return parts[0].unionByName(parts[1])


def windows(scaled: DataFrame, n: int = LOOKBACK) -> DataFrame:
    """Supervised windows for all three splits, with the target's close kept alongside."""
    train = scaled.filter(F.col("split") == "train").withColumn("is_context", F.lit(False))
    seqs = train.unionByName(context_rows(scaled, n))
    w = lookback_windows(seqs, ["ticker", "split"], "trade_date", "scaled", n)
    return w.select(
        "ticker", "split", F.col("trade_date").alias("target_date"), "window", "target", "close"
    )


def latest_windows(scaled: DataFrame, n: int = LOOKBACK) -> DataFrame:
    """The newest ``n`` scaled closes of each ticker, oldest first, with its last date and close."""
    newest = tail_rows(scaled, KEYS, "trade_date", n)
    ordered = F.sort_array(F.collect_list(F.struct("trade_date", "scaled", "close")))
    return newest.groupBy("ticker").agg(ordered.alias("rows")).filter(F.size("rows") == n).select(
        "ticker",
        F.element_at("rows", -1)["trade_date"].alias("last_date"),
        F.element_at("rows", -1)["close"].alias("last_close"),
        F.col("rows.scaled").alias("window"),
    )


# ---------------------------------------------------------------- jobs


def load_close_series(
    spark: SparkSession,
    base: str,
    tickers: Sequence[str] | None = None,
    start: dt.date = dt.date(2015, 1, 1),
    end: dt.date = dt.date(2027, 1, 1),
) -> DataFrame:
    """Closes of the listed tickers (all when ``None``) with ``start <= trade_date < end``."""
    return close_series(spark, base, start, end, tickers)


def current_price_bars(spark: SparkSession, base: str) -> DataFrame:
    """One current bar per ticker and session, written to storage and read back."""
    out = new_output_dir(spark, "current_price_bars") + "/bars"
    current_bars(spark, base).write.parquet(out)
    return spark.read.parquet(out)


def price_time_split(spark: SparkSession, base: str) -> DataFrame:
    """Each usable close with its split."""
    return split_series(spark, base).select("ticker", "trade_date", "close", "split")


def price_split_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and date range per ticker and split."""
    return split_series(spark, base).groupBy("ticker", "split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def price_scaler_stats(spark: SparkSession, base: str) -> DataFrame:
    """Training min, max and row count per ticker, saved for scoring."""
    rows = split_series(spark, base)
    stats = minmax_stats(rows.filter(F.col("split") == "train"), KEYS, "close")
    out = new_output_dir(spark, "price_scaler_stats") + "/stats"
    stats.write.parquet(out)
    return spark.read.parquet(out)


def scale_prices(spark: SparkSession, base: str) -> DataFrame:
    """Every split's closes scaled with the ticker's training statistics."""
    scaled, _ = scaled_series(spark, base)
    return scaled.select("ticker", "trade_date", "split", "close", "scaled")


def unscale_prices(spark: SparkSession, base: str) -> DataFrame:
    """Scaled values mapped back to price units."""
    scaled, stats = scaled_series(spark, base)
    back = minmax_inverse(scaled.select("ticker", "trade_date", "scaled"), stats, KEYS, "scaled", "price")
    return back.select("ticker", "trade_date", "scaled", "price")


def price_train_tail(spark: SparkSession, base: str) -> DataFrame:
    """The last 30 training rows of each ticker."""
    scaled, _ = scaled_series(spark, base)
    return train_tail(scaled).select("ticker", "trade_date", "close", "scaled", F.col("from_end").cast("int"))


def price_context_rows(spark: SparkSession, base: str) -> DataFrame:
    """Training tails put before each ticker's validation and test rows."""
    scaled, _ = scaled_series(spark, base)
    return context_rows(scaled).select("ticker", "split", "trade_date", "scaled", "is_context")


def price_lookback_windows(spark: SparkSession, base: str) -> DataFrame:
    """Windows of 30 scaled closes with the next one as target, written to storage."""
    scaled, _ = scaled_series(spark, base)
    out = new_output_dir(spark, "price_lookback_windows") + "/windows"
    windows(scaled).select("ticker", "split", "target_date", "window", "target").write.parquet(out)
    return spark.read.parquet(out)


def window_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Whether each validation and test row of a ticker has exactly one window."""
    rows = stored_series(spark, base)
    scaled, _ = scale_series(rows)
    w = windows(scaled).filter(F.col("split") != "train")
    return coverage(rows.filter(F.col("split") != "train"), w, ["ticker", "split"]).select("ticker", "split", "n_rows", "n_windows", "covered")


def last_value_baseline_rmse(spark: SparkSession, base: str) -> DataFrame:
    """RMSE of repeating the window's newest close, per ticker and split, in price units."""
    scaled, stats = scaled_series(spark, base)
    return last_value_error(windows(scaled), stats)


def last_value_error(w: DataFrame, stats: DataFrame) -> DataFrame:
    """Per ticker and split, the error of forecasting each validation and test window's newest close."""
    w = w.filter(F.col("split") != "train").withColumn("last", F.element_at("window", -1))
    back = minmax_inverse(w, stats, KEYS, "last", "forecast")
    return back.groupBy("ticker", "split").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.sqrt(F.avg(F.pow(F.col("forecast") - F.col("close"), 2))).alias("rmse"),
    )


# ---------------------------------------------------------------- reference SQL

_STATS = """
stats AS (
  SELECT ticker, min(close) AS train_min, max(close) AS train_max, count(*) AS n_train
  FROM price_splits WHERE split = 'train' GROUP BY ticker
),
scaled AS (
  SELECT s.ticker, s.trade_date, s.split, s.close,
         (s.close - t.train_min) / CASE WHEN t.train_max = t.train_min THEN 1 ELSE t.train_max - t.train_min END AS scaled
  FROM price_splits s JOIN stats t USING (ticker)
),
tail AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS from_end
    FROM scaled WHERE split = 'train') WHERE from_end <= 30
),
ctx AS (
  SELECT t.ticker, p.split, t.trade_date, t.scaled, t.close, true AS is_context
  FROM tail t JOIN (SELECT DISTINCT ticker, split FROM scaled WHERE split <> 'train') p USING (ticker)
  UNION ALL
  SELECT ticker, split, trade_date, scaled, close, false FROM scaled WHERE split <> 'train'
),
seqs AS (
  SELECT ticker, split, trade_date, scaled, close, false AS is_context FROM scaled WHERE split = 'train'
  UNION ALL SELECT * FROM ctx
),
wins AS (
  SELECT * FROM (
    SELECT ticker, split, trade_date AS target_date, scaled AS target, close, is_context,
           list(scaled) OVER (PARTITION BY ticker, split ORDER BY trade_date
                              ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS "window"
    FROM seqs) WHERE len("window") = 30 AND NOT is_context
)"""

LOAD_CLOSE_SERIES_SQL = (
    _sql.with_(_sql.CURRENT_BARS)
    + "SELECT ticker, trade_date, close FROM current_bars WHERE trade_date >= DATE '2015-01-01' "
    "AND trade_date < DATE '2027-01-01' AND close IS NOT NULL AND NOT isnan(close)"
)

CURRENT_PRICE_BARS_SQL = _sql.with_(_sql.CURRENT_BARS) + "SELECT * FROM current_bars"

PRICE_TIME_SPLIT_SQL = _sql.with_(_sql.CURRENT_BARS, _sql.PRICE_SPLITS) + "SELECT * FROM price_splits"

PRICE_SPLIT_COUNTS_SQL = (
    _sql.with_(_sql.CURRENT_BARS, _sql.PRICE_SPLITS)
    + "SELECT ticker, split, count(*) AS n_rows, min(trade_date) AS first_date, max(trade_date) AS last_date "
    "FROM price_splits GROUP BY ticker, split"
)

PRICE_SCALER_STATS_SQL = _sql.with_(_sql.CURRENT_BARS, _sql.PRICE_SPLITS, _STATS) + "SELECT * FROM stats"

SCALE_PRICES_SQL = (
    _sql.with_(_sql.CURRENT_BARS, _sql.PRICE_SPLITS, _STATS)
    + "SELECT ticker, trade_date, split, close, scaled FROM scaled"
)

UNSCALE_PRICES_SQL = (
    _sql.with_(_sql.CURRENT_BARS, _sql.PRICE_SPLITS, _STATS)
    + "SELECT s.ticker, s.trade_date, s.scaled, s.scaled * CASE WHEN t.train_max = t.train_min THEN 1 "
    "ELSE t.train_max - t.train_min END + t.train_min AS price FROM scaled s JOIN stats t USING (ticker)"
)

PRICE_TRAIN_TAIL_SQL = (
    _sql.with_(_sql.CURRENT_BARS, _sql.PRICE_SPLITS, _STATS)
    + "SELECT ticker, trade_date, close, scaled, from_end::INTEGER AS from_end FROM tail"
)

PRICE_CONTEXT_ROWS_SQL = (
    _sql.with_(_sql.CURRENT_BARS, _sql.PRICE_SPLITS, _STATS)
    + "SELECT ticker, split, trade_date, scaled, is_context FROM ctx"
)

PRICE_LOOKBACK_WINDOWS_SQL = (
    _sql.with_(_sql.CURRENT_BARS, _sql.PRICE_SPLITS, _STATS)
    + 'SELECT ticker, split, target_date, "window", target FROM wins'
)

WINDOW_COVERAGE_SQL = (
    _sql.with_(_sql.CURRENT_BARS, _sql.PRICE_SPLITS, _STATS)
    + """SELECT r.ticker, r.split, r.n_rows, coalesce(w.n_windows, 0) AS n_windows,
       r.n_rows = coalesce(w.n_windows, 0) AS covered
FROM (SELECT ticker, split, count(*) AS n_rows FROM price_splits WHERE split <> 'train' GROUP BY 1, 2) r
LEFT JOIN (SELECT ticker, split, count(*) AS n_windows FROM wins WHERE split <> 'train' GROUP BY 1, 2) w
USING (ticker, split)"""
)

LAST_VALUE_BASELINE_RMSE_SQL = (
    _sql.with_(_sql.CURRENT_BARS, _sql.PRICE_SPLITS, _STATS)
    + """SELECT w.ticker, w.split, count(*) AS n_windows,
       sqrt(avg(power(w."window"[30] * CASE WHEN t.train_max = t.train_min THEN 1 ELSE t.train_max - t.train_min END
                      + t.train_min - w.close, 2))) AS rmse
FROM wins w JOIN stats t USING (ticker) WHERE w.split <> 'train' GROUP BY 1, 2"""
)


# ---------------------------------------------------------------- fixed-weight forecasts

FORECAST_MODEL = 3


def fixed_lstm_forecasts(spark: SparkSession, base: str, model_id: int = FORECAST_MODEL) -> DataFrame:
    """Validation and test windows scored with a stored LSTM, in scaled and price units."""
    from kiln.operators.neural.scoring import lstm_output, lstm_spec_from_params
    from kiln.sources.tables import read_model_params
    from kiln.sources.weights import to_arrays

    params = to_arrays(read_model_params(spark, base), model_id)
    spec = lstm_spec_from_params(params)
    scaled, stats = scaled_series(spark, base)
    # The recurrent pass is the costly step and the windows table is small, so
    # spread it over every core instead of the few partitions its size implies.
    w = windows(scaled).filter(F.col("split") != "train").repartition(
        spark.sparkContext.defaultParallelism, "ticker", "target_date"
    )
    out = w.withColumn("output", lstm_output(spark, params, spec, "window"))
    return minmax_inverse(out, stats, KEYS, "output", "predicted").withColumnRenamed("close", "actual")


def lstm_fixed_weight_forecast(spark: SparkSession, base: str) -> DataFrame:
    """One-step forecasts of the stored LSTM next to the actual close; written per ticker and date."""
    out = new_output_dir(spark, "lstm_fixed_weight_forecast") + "/forecasts"
    fixed_lstm_forecasts(spark, base).select(
        "ticker", "split", "target_date", "actual", "predicted"
    ).write.parquet(out)
    return spark.read.parquet(out)


def lstm_fixed_weight_rmse(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker and split: windows, scaled MSE and price RMSE of the stored LSTM."""
    f = fixed_lstm_forecasts(spark, base)
    return f.groupBy("ticker", "split").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.avg(F.pow(F.col("output") - F.col("target"), 2)).alias("mse_scaled"),
        F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("actual"), 2))).alias("rmse"),
    )
