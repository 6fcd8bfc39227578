"""Price-history jobs: load, the latest-per-day view and per-stock analytics.

The per-stock analytics run on :func:`latest_view`, which holds one row per
stock and trading day.  Their windows are partitioned by stock, and a
stock's partition holds one row per listed day, so its size is bounded by the
calendar, not by how often the stock was downloaded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.operators import prices
from marketpulse.sources.tables import Tables


def price_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily price rows from every usable price-history reply."""
    t = Tables(spark, data_dir)
    return prices.typed_prices(prices.price_rows(prices.history_cells(t.history_payloads)))


def price_history_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-history elements that gave no row, with the reason."""
    t = Tables(spark, data_dir)
    return prices.quarantine(prices.history_cells(t.history_payloads))


def latest_view(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return prices.latest_per_day(prices.price_rows(prices.history_cells(t.history_payloads)))


def price_history_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current price per stock and trading day, the newest download winning."""
    return latest_view(spark, data_dir).select(
        "stock_name", "date", "price", "request_id", "n_payloads", "year", "month")


def price_history_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-days whose price differs between downloads."""
    t = Tables(spark, data_dir)
    rows = prices.price_rows(prices.history_cells(t.history_payloads))
    order = F.struct("fetched_at", "request_id")
    return (rows.groupBy("stock_name", "date").agg(
        F.countDistinct("price").alias("n_prices"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.min_by("request_id", order).alias("first_request_id"),
        F.max_by("request_id", order).alias("last_request_id"))
        .where(F.col("n_prices") >= 2))


def price_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each stock's day was known to have cost at any time, for backtests that see no later corrections."""
    t = Tables(spark, data_dir)
    return prices.price_versions(prices.price_rows(prices.history_cells(t.history_payloads)))


def _by_stock() -> Window:
    return Window.partitionBy("stock_name").orderBy("date")


def daily_returns_frame(latest: DataFrame) -> DataFrame:
    w = _by_stock()
    d = latest.select("stock_name", "date", "price",
                      F.lag("date").over(w).alias("prev_date"), F.lag("price").over(w).alias("prev_price"))
    ret = F.when(F.col("prev_price") != 0, F.col("price") / F.col("prev_price") - 1)
    return (d.where(F.col("prev_date").isNotNull())
            .select("stock_name", "date", "prev_date", "price", "prev_price", ret.alias("daily_return")))


def price_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple return between consecutive listed trading days of each stock."""
    return daily_returns_frame(latest_view(spark, data_dir))


def price_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 5- and 20-row moving averages of each stock's price."""
    latest = latest_view(spark, data_dir)
    out = latest.select("stock_name", "date", "price")
    for n in (5, 20):
        w = _by_stock().rowsBetween(-(n - 1), 0)
        out = out.withColumn(f"ma{n}", F.when(F.count("price").over(w) == n, F.avg("price").over(w)))
    return out


#: Trading days per year used to annualize daily volatility.
TRADING_DAYS = 252


def price_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of the last 20 log returns, daily and annualized."""
    latest = latest_view(spark, data_dir)
    w = _by_stock()
    prev = F.lag("price").over(w)
    lr = F.when((F.col("price") > 0) & (prev > 0), F.log(F.col("price") / prev))
    d = latest.select("stock_name", "date", "price").withColumn("log_return", lr)
    w20 = _by_stock().rowsBetween(-19, 0)
    full = (F.count(F.lit(1)).over(w20) == 20) & (F.count("log_return").over(w20) == 20)
    vol = F.when(full, F.stddev_samp("log_return").over(w20))
    return (d.withColumn("vol20", vol)
            .select("stock_name", "date", "log_return", "vol20",
                    (F.col("vol20") * float(np.sqrt(TRADING_DAYS))).alias("annual_vol")))


#: Span of the exponential moving average; alpha = 2 / (span + 1).
EMA_SPAN = 20


def _ema_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    alpha = 2.0 / (EMA_SPAN + 1)
    values = pdf["price"].to_numpy(dtype="float64")
    out = np.empty_like(values)
    acc = 0.0
    for i, p in enumerate(values):
        acc = p if i == 0 else alpha * p + (1 - alpha) * acc
        out[i] = acc
    return pd.DataFrame({"stock_name": pdf["stock_name"].to_numpy(), "date": pdf["date"].to_numpy(),
                         "price": values, "ema20": out})


def price_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive 20-day exponential moving average over each stock's listed days.

    The recursion is sequential within a stock, so each stock's listed days
    (one row per day) are processed in one Arrow batch.
    """
    latest = latest_view(spark, data_dir).select("stock_name", "date", "price")
    return latest.groupBy("stock_name").applyInPandas(
        _ema_group, "stock_name string, date date, price double, ema20 double")


def price_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running peak, the day it was first reached, and drawdown from it."""
    latest = latest_view(spark, data_dir)
    w = _by_stock().rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max(F.struct(F.col("price").alias("p"), (-F.unix_date("date")).alias("nd"))).over(w)
    d = latest.select("stock_name", "date", "price", peak.alias("_peak"))
    running_max = F.col("_peak.p")
    return d.select("stock_name", "date", "price", running_max.alias("running_max"),
                    F.date_from_unix_date(-F.col("_peak.nd")).alias("peak_date"),
                    F.when(running_max > 0, F.col("price") / running_max - 1).alias("drawdown"))


def price_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price summary per stock, with per-stock and overall subtotals."""
    latest = latest_view(spark, data_dir)
    g = (latest.rollup("stock_name", "year", "month")
         .agg(F.grouping_id().alias("_gid"),
              F.count(F.lit(1)).alias("n_days"),
              # Ties on a date (only possible in the overall row) go to the smaller,
              # respectively larger, stock name, so the result is deterministic.
              F.min_by("price", F.struct("date", "stock_name")).alias("first_price"),
              F.max_by("price", F.struct("date", "stock_name")).alias("last_price"),
              F.min("price").alias("min_price"), F.max("price").alias("max_price"),
              F.avg("price").alias("avg_price")))
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 3, "stock").when(F.col("_gid") == 7, "all")
    return (g.withColumn("level", level).where(F.col("level").isNotNull())
            .select("level", "stock_name", "year", "month", "n_days", "first_price", "last_price",
                    "min_price", "max_price", "avg_price"))


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays missing from each stock's history between its first and last listed date."""
    latest = latest_view(spark, data_dir)
    w = _by_stock()
    d = latest.select("stock_name", F.col("date").alias("prev_listed"),
                      F.lead("date").over(w).alias("next_listed"))
    gaps = d.where(F.datediff("next_listed", "prev_listed") > 1)
    days = F.sequence(F.date_add("prev_listed", 1), F.date_sub("next_listed", 1))
    out = gaps.select("stock_name", F.explode(days).alias("missing_date"), "prev_listed", "next_listed")
    # dayofweek: 1 = Sunday ... 7 = Saturday.
    return (out.where(~F.dayofweek("missing_date").isin(1, 7))
            .select("stock_name", "missing_date", "prev_listed", "next_listed"))


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trading day, the five largest gainers and five largest losers by daily return."""
    r = daily_returns_frame(latest_view(spark, data_dir)).where(F.col("daily_return").isNotNull())
    up = Window.partitionBy("date").orderBy(F.col("daily_return").desc(), "stock_name")
    down = Window.partitionBy("date").orderBy(F.col("daily_return").asc(), "stock_name")
    a = r.select("date", F.lit("up").alias("direction"), F.row_number().over(up).alias("rank"),
                 "stock_name", "daily_return")
    b = r.select("date", F.lit("down").alias("direction"), F.row_number().over(down).alias("rank"),
                 "stock_name", "daily_return")
    return (a.unionByName(b).where(F.col("rank") <= 5)
            .select("date", "direction", F.col("rank").cast("int").alias("rank"), "stock_name", "daily_return"))


#: Stocks and days of one block of the correlation.
STOCKS_PER_BLOCK = 512
DAYS_PER_BLOCK = 4096
#: What the sums over the days that two stocks share are of: days, returns, their squares and product, and value numbers.
PAIR_SUMS = ["n_days", "sum_a", "sum_b", "square_a", "square_b", "product", "code_a", "code_b", "code2_a", "code2_b"]


def _pair_sums(table: pa.Table) -> pa.Table:
    """Sums over the common days of all pairs of stocks from two blocks, by matrix products."""
    day = table["day"].to_numpy() % DAYS_PER_BLOCK
    sides = []
    for wanted in (table["block"][0].as_py(), table["other"][0].as_py()):
        mine = table["own"].to_numpy() == wanted
        names, place = np.unique(table["stock_name"].to_numpy()[mine].astype(str), return_inverse=True)
        there, values, codes = (np.zeros((len(names), DAYS_PER_BLOCK)) for _ in range(3))
        for matrix, column in ((there, np.ones(mine.sum())), (values, table["value"].to_numpy()[mine]), (codes, table["code"].to_numpy()[mine])):
            matrix[place, day[mine]] = column
        sides.append((names, there, values, codes))
    (a, there_a, x, code_a), (b, there_b, y, code_b) = sides
    sums = [there_a @ there_b.T, x @ there_b.T, there_a @ y.T, x ** 2 @ there_b.T, there_a @ (y ** 2).T, x @ y.T,
            code_a @ there_b.T, there_a @ code_b.T, code_a ** 2 @ there_b.T, there_a @ (code_b ** 2).T]
    kept = (a[:, None] != b[None, :]) & (sums[0] > 0)
    if table["block"][0].as_py() == table["other"][0].as_py():
        kept &= np.arange(len(a))[:, None] < np.arange(len(b))[None, :]
    i, j = np.nonzero(kept)
    return pa.table({"a": pa.array(a[i], pa.string()), "b": pa.array(b[j], pa.string()), **{name: total[i, j] for name, total in zip(PAIR_SUMS, sums)}})


def return_correlations(returns: DataFrame) -> DataFrame:
    """Pearson correlation of ``daily_return`` for each pair of stocks, over the days that both have.

    ``returns`` has one row per ``stock_name`` and ``date``.  Stocks are dealt to blocks, and each pair of blocks
    adds up its stocks' products, a block of days at a time.  Null where a stock's returns are all equal.
    """
    stock = Window.partitionBy("stock_name")
    # Distances from a stock's own mean keep the sums exact enough.  Equal returns have equal numbers, and
    # with whole numbers n * sum(c^2) = sum(c)^2 holds only if all are equal.
    rows = returns.where("daily_return is not null").select(
        "stock_name", F.unix_date("date").alias("day"), (F.col("daily_return") - F.avg("daily_return").over(stock)).alias("value"),
        F.dense_rank().over(stock.orderBy("daily_return")).alias("code"))
    blocks = returns.agg(F.greatest(F.lit(1), F.ceil(F.countDistinct("stock_name") / STOCKS_PER_BLOCK)).cast("int")).scalar()
    dealt = (rows.withColumn("own", F.pmod(F.xxhash64("stock_name"), blocks).cast("int"))
             .withColumn("met", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumns({"block": F.least("own", "met"), "other": F.greatest("own", "met"), "days": F.floor(F.col("day") / DAYS_PER_BLOCK)}))
    sums = dealt.groupBy("block", "other", "days").applyInArrow(_pair_sums, "a string, b string, " + ", ".join(f"{c} double" for c in PAIR_SUMS))
    total = sums.groupBy(F.least("a", "b").alias("stock_a"), F.greatest("a", "b").alias("stock_b")).agg(
        F.sum("n_days").alias("n_days"), F.sum("product").alias("product"),
        # Blocks come in one order and names in another.
        *(F.sum(F.when(F.col("a") < F.col("b"), F.col(f"{c}_{x}")).otherwise(F.col(f"{c}_{y}"))).alias(f"{c}_{x}")
          for c in ("sum", "square", "code", "code2") for x, y in ("ab", "ba")))
    n = F.col("n_days")
    spread = lambda x: F.col(f"square_{x}") - F.col(f"sum_{x}") ** 2 / n
    varies = lambda x: n * F.col(f"code2_{x}") > F.col(f"code_{x}") ** 2
    found = (F.col("product") - F.col("sum_a") * F.col("sum_b") / n) / F.sqrt(spread("a") * spread("b"))
    return total.where(n >= 2).select("stock_a", "stock_b", n.cast("long").alias("n_days"),
                                      F.when(varies("a") & varies("b"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found))).alias("correlation"))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each pair of stocks moves together."""
    return return_correlations(daily_returns_frame(latest_view(spark, data_dir)))
