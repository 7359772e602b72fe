"""Jobs over vendor signals: sorts, screens, composite scores and premia."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorfold.operators.portfolios import holding_returns, quantile_portfolios, screen_top_k
from factorfold.operators.ranking import rank_correlation
from factorfold.operators.regression import factor_premium, trailing_regression
from factorfold.operators.scores import factor_scores, winsorized_zscores
from factorfold.plans import panels
from factorfold.session import materialize
from factorfold.sources.tables import read_table

# Exchanges of Korean listings (Korea Exchange main board and KOSDAQ).
KOREAN_EXCHANGES = ("XKRX", "XKOS")


def value_quintiles(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """``period, asset_id, portfolio_id, weight``: monthly sorts on the value signal."""
    value = panels.signal_panel(spark, root, ["value"])
    return quantile_portfolios(value, "value", n)


def value_quintile_returns(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Next-month equal-weighted return of each value quintile, priced by monthly VWAP."""
    holdings = value_quintiles(spark, root, n)
    fwd = panels.monthly_return_panel(spark, root).select("asset_id", "period", "fwd_ret")
    return holding_returns(holdings, fwd, weight=None)


def composite_factor_scores(spark: SparkSession, root: str, clip: float = 0.01) -> DataFrame:
    """Equal-weighted composite of the five signals, each winsorized and z-scored per month."""
    return factor_scores(panels.signal_panel(spark, root), panels.FACTOR_SIGNALS, clip)


def top_value_screen(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each month, equal weights on the `k` highest-value Korean listings that traded."""
    listings = (read_table(spark, root, "assets")
                .where(F.col("exchange").isin(list(KOREAN_EXCHANGES)))
                .select("asset_id"))
    value = panels.signal_panel(spark, root, ["value"]).select("asset_id", "period", "value")
    eligible = (value.join(listings, "asset_id", "left_semi")
                .join(panels.traded_months(spark, root), ["asset_id", "period"], "left_semi"))
    return screen_top_k(eligible, "value", k).select("period", "asset_id", "rank", "weight")


def factor_premia(spark: SparkSession, root: str) -> DataFrame:
    """Per signal, mean monthly cross-sectional slope of next-month returns and its t-statistic."""
    sig = panels.signal_panel(spark, root)
    fwd = panels.monthly_return_panel(spark, root).select("asset_id", "period", "fwd_ret")
    panel = sig.join(fwd, ["asset_id", "period"])
    return factor_premium(panel, "value", "fwd_ret", by=["signal"])


def signal_decay(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """How well each signal ranks assets by their return in each of the `months` months after it.

    Values are rounded to 9 decimals before they are ranked, so that noise makes no order.
    """
    horizons = F.explode(F.sequence(F.lit(1), F.lit(months))).alias("horizon")
    signals = panels.signal_panel(spark, root).select(
        "signal", "asset_id", "period", F.round("value", 9).alias("x"), horizons)
    returns = panels.monthly_return_panel(spark, root).where("ret is not null").select(
        "asset_id", F.col("period").alias("realized"), F.round("ret", 9).alias("y"))
    pairs = signals.withColumn("realized", F.col("period") + F.col("horizon")).join(
        returns, ["asset_id", "realized"])
    monthly = rank_correlation(pairs, ["signal", "horizon", "period"], "x", "y").withColumn(
        "ic", F.round("ic", 12))
    spread = F.when(F.count("ic") >= 2, F.stddev_samp("ic"))
    found = monthly.groupBy("signal", "horizon").agg(
        F.count("ic").alias("n_periods"), F.avg("ic").alias("mean_ic"),
        F.when(spread > 0, F.avg("ic") * F.sqrt(F.count("ic")) / spread).alias("t_stat"))
    every = spark.createDataFrame([(name,) for name in panels.FACTOR_SIGNALS], "signal string").select(
        "signal", horizons)
    return every.join(found, ["signal", "horizon"], "left").na.fill(0, ["n_periods"])


def sector_neutral_scores(spark: SparkSession, root: str, clip: float = 0.01) -> DataFrame:
    """Composite of the five signals, winsorized and z-scored within sector and month.

    Standardizing inside each sector removes the sector's own tilt from
    the score, so a screen on it picks the cheapest or best-quality names
    of every industry rather than whole industries.  Assets without a
    sector in the security master are left out.
    """
    sectors = (read_table(spark, root, "assets").where(F.col("sector").isNotNull())
               .select("asset_id", "sector"))
    signals = panels.signal_panel(spark, root).join(sectors, "asset_id")
    return factor_scores(signals, panels.FACTOR_SIGNALS, clip, within=["sector"])


def return_forecasts(spark: SparkSession, root: str, months: int = 36) -> DataFrame:
    """Next-month return forecasts from the five signals, refitted monthly on the past alone.

    The signals are standardized as for the composite score.  A month's linear model is fitted
    to all asset-months of the `months` before it whose next-month return is known; forecasts
    begin once the history is that long, and are null where it does not determine the model.

    Output: ``asset_id, period, forecast, n_train, fwd_ret``.
    """
    names = panels.FACTOR_SIGNALS
    z = winsorized_zscores(panels.signal_panel(spark, root), "value", ["period", "signal"], "asset_id")
    fwd = panels.monthly_return_panel(spark, root).select("asset_id", "period", "fwd_ret")
    rows = materialize(
        z.groupBy("asset_id", "period")
        .agg(*[F.max(F.when(F.col("signal") == name, F.col("z"))).alias(name) for name in names])
        .na.drop(subset=list(names)).join(fwd, ["asset_id", "period"], "left"))
    known = rows.where("fwd_ret is not null")
    first = known.agg(F.min("period")).first()[0]
    model = F.broadcast(trailing_regression(known, names, "fwd_ret", months))  # one row per month
    forecast = F.col("intercept")
    for name in names:
        forecast = forecast + F.col(f"beta_{name}") * F.col(name)
    return (rows.where(F.col("period") >= F.lit(first).cast("long") + months)
            .join(model, "period", "left")
            .select("asset_id", "period", forecast.alias("forecast"),
                    F.coalesce("n_train", F.lit(0).cast("long")).alias("n_train"), "fwd_ret"))
