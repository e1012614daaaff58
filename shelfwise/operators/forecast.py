"""Per-product demand forecasts, stored predictions and stock-out dates.

Two models:

* ``linear_weekday``: an ordinary least-squares trend plus a mean weekday
  residual, with a normal 80% band from the residual spread. It is built
  from grouped aggregates and joins only, so it runs fully JVM-side and can
  be checked with SQL.
* ``additive``: piecewise-linear trend with changepoints plus Fourier
  seasonality (weekly, yearly when the history is long enough, and daily when
  the series has times of day),
  after Taylor and Letham, "Forecasting at Scale" (2018). It is fitted by
  ridge regression per series inside ``mapInPandas``, which gets the series of days
  or times one after the other and fits those of equal length together. A series of times is predicted at the time
  of day of its last observation. Its observations are summed up by the hour
  before, so a series grows with the hours it spans and not with its sales. The
  80% band comes from simulated futures, in which the trend goes on to change as
  often and as much as it did, so it widens with the horizon.
"""

from __future__ import annotations

import datetime as dt
import functools
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The per-series fit runs in Python workers; shipping this module by value
# means executors need only NumPy and pandas, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES = ["user_id", "product_id"]
#: How firmly changes of the trend may be held back, relative to the noise; each series takes the most probable.
TREND_FIRMNESS = (100.0, 10.0, 1.0, 0.1, 0.01, 0.001, 0.0001)
#: Rows in which series of equal length are looked for, and how many series and rows are fitted together.
ROWS_HELD, SERIES_AT_ONCE, ROWS_AT_ONCE = 200_000, 200, 20_000
Z80 = 1.2816  # two-sided 80% band: the 90th percentile of the standard normal


def _epoch_days(c):
    return F.datediff(c, F.lit(dt.date(1970, 1, 1)))


def linear_weekday_forecast(daily: DataFrame, horizon: int = 30, min_days: int = 2) -> DataFrame:
    """OLS trend plus weekday effect per series, ``horizon`` days past its last day."""
    rows = daily.withColumn("x", _epoch_days("ds").cast("double")).withColumn("wd", F.dayofweek("ds"))
    fit = (rows.groupBy(*SERIES)
               .agg(F.count(F.lit(1)).alias("n"), F.regr_slope("y", "x").alias("b"),
                    F.regr_intercept("y", "x").alias("a"), F.max("ds").alias("last_ds"))
               .where(F.col("n") >= min_days))
    resid = rows.join(fit, SERIES).withColumn("r", F.col("y") - (F.col("a") + F.col("b") * F.col("x")))
    week = resid.groupBy(*SERIES, "wd").agg(F.avg("r").alias("w"))
    spread = (resid.join(week, SERIES + ["wd"])
                   .groupBy(*SERIES).agg(F.stddev_pop(F.col("r") - F.col("w")).alias("s")))
    future = (fit.join(spread, SERIES)
                 .select(*SERIES, "a", "b", "s",
                         F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"), "last_ds")
                 .withColumn("forecast_date", F.date_add("last_ds", F.col("h")))
                 .withColumn("wd", F.dayofweek("forecast_date")))
    out = (future.join(week, SERIES + ["wd"], "left")
                 .withColumn("yhat", F.col("a") + F.col("b") * _epoch_days("forecast_date")
                             + F.coalesce("w", F.lit(0.0))))
    return finalize_forecast(out.select(*SERIES, "forecast_date", "yhat",
                                        (F.col("yhat") - Z80 * F.col("s")).alias("yhat_lower"),
                                        (F.col("yhat") + Z80 * F.col("s")).alias("yhat_upper")))


def finalize_forecast(raw: DataFrame) -> DataFrame:
    """Stored predictions: units floored at 0 and rounded half even; bounds floored at 0."""
    return raw.select(*SERIES, "forecast_date", "yhat",
                      F.bround(F.greatest(F.lit(0.0), F.col("yhat")), 0).cast("int").alias("predicted_units"),
                      F.greatest(F.lit(0.0), F.col("yhat_lower")).alias("confidence_low"),
                      F.greatest(F.lit(0.0), F.col("yhat_upper")).alias("confidence_high"))


# --------------------------------------------------------------- additive model

RAW_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("product_id", T.StringType()),
    T.StructField("forecast_date", T.DateType()), T.StructField("yhat", T.DoubleType()),
    T.StructField("yhat_lower", T.DoubleType()), T.StructField("yhat_upper", T.DoubleType()),
])


def _fourier(t_days: np.ndarray, period: float, order: int) -> np.ndarray:
    arg = 2 * np.pi * np.arange(1, order + 1) * t_days[..., None] / period
    return np.stack([np.sin(arg), np.cos(arg)], axis=-1).reshape(*t_days.shape, -1)


def random_futures(seed: int, days: int, futures: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers of simulated futures, a row per day: the chance of a trend change, its size and the noise."""
    rng, shape = np.random.default_rng(seed), (futures, days)
    return tuple(np.ascontiguousarray(x.T) for x in (rng.random(shape), rng.laplace(size=shape), rng.normal(size=shape)))


def _between(ordered: np.ndarray, place: float) -> np.ndarray:
    """Each row's value at a place between two columns."""
    left = int(place)
    return ordered[:, left] + (place - left) * (ordered[:, left + 1] - ordered[:, left])


@functools.cache
def _days_since(horizon: int) -> np.ndarray:
    """How many days a change of the trend on one day (columns) has moved each day (rows)."""
    return np.tril(np.add.outer(np.arange(1.0, horizon + 1), -np.arange(horizon)))


def _left_open(gram: np.ndarray, pens: np.ndarray, target: np.ndarray, energy: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
    """What ridge fits leave unexplained of the energy, and the log determinant of each fit's matrix.

    Both can be read from the diagonal of one triangular factor, so no fit has to be solved for them.
    Several series may be given at once, in the first dimension of all but ``pens``.
    """
    known = np.isfinite(energy)[..., None]
    energy, target = np.where(known, np.asarray(energy)[..., None], 0.0), np.where(known, target, 0.0)
    n, room = target.shape[-1], energy + 1.0  # the room keeps the last value of the diagonal above zero
    both = np.empty((*energy.shape[:-1], len(pens), n + 1, n + 1))
    both[..., :n, :n] = gram[..., None, :, :]
    both[..., :n, n] = both[..., n, :n] = target[..., None, :]
    both[..., n, n] = energy + room
    both[..., range(n), range(n)] += pens
    diagonal = np.linalg.cholesky(both).diagonal(axis1=-2, axis2=-1)
    return np.where(known, diagonal[..., n] ** 2 - room, np.nan), 2 * np.log(diagonal[..., :n]).sum(axis=-1)


def additive_fit_predict(ds: np.ndarray, y: np.ndarray, horizon: int, weight: np.ndarray | None = None, spread: np.ndarray | None = None,
                         last: np.datetime64 | None = None, **options):
    """Fit one series and predict it, see ``additive_fits``; return future days, yhat, lower, upper."""
    weight, spread, last = (None if x is None else np.asarray(x)[None] for x in (weight, spread, last))
    return tuple(x[0] for x in additive_fits(ds[None], y[None], horizon, weight=weight, spread=spread, last=last, **options))


def additive_fits(ds: np.ndarray, y: np.ndarray, horizon: int, n_changepoints: int = 25,
                  changepoint_range: float = 0.97, seasonality_prior: float = 10.0, weight: np.ndarray | None = None,
                  spread: np.ndarray | None = None, last: np.ndarray | None = None, futures: int = 1000,
                  draw: Callable = random_futures):
    """Fit trend + seasonality by ridge regression; return future days, yhat, lower, upper.

    Each line of an array is a series, all with the same number of values, and is fitted on
    its own. A value may stand for ``weight`` observations with the mean ``y`` and the summed squared
    distances ``spread`` from it. ``last`` is the last observation's time, by default the
    latest ``ds``. ``draw`` gives the random numbers, which series of equal length share.
    """
    days = ds.astype("datetime64[us]").astype(np.int64) / 86_400_000_000
    end = days.max(axis=1) if last is None else last.astype("datetime64[us]").astype(np.int64) / 86_400_000_000
    weight = np.ones(y.shape) if weight is None else weight
    spread = np.zeros(y.shape) if spread is None else spread
    t0, span = days.min(axis=1), np.maximum(np.ptp(days, axis=1), 1.0)
    future = end[:, None] + np.arange(1, horizon + 1, dtype=float)

    n = days.shape[1]
    k = min(n_changepoints, max(n - 1, 0))
    cp_idx = np.linspace(0, int(np.floor(n * changepoint_range)) - 1, k + 1).round().astype(int)[1:]
    places = np.sort((days - t0[:, None]) / span[:, None], axis=1)[:, cp_idx]
    new = np.diff(places, axis=1, prepend=-1.0) != 0
    periods = [(1.0, 4, (span >= 2) & (np.ptp(days % 1, axis=1) > 0)), (7.0, 3, span >= 14), (365.25, 10, span >= 730)]

    predicted = np.empty((3, len(days), horizon))
    # Series with as many changes of the trend and the same seasons have equal matrices, which are solved together.
    kinds = np.column_stack([new.sum(axis=1), *[has for *_, has in periods]])
    for kind in np.unique(kinds, axis=0):
        of = np.flatnonzero((kinds == kind).all(axis=1))
        seasons = [(period, order) for (period, order, _), has in zip(periods, kind[1:], strict=True) if has]
        predicted[:, of] = _fit_alike(days[of], y[of], weight[of], spread[of], future[of], t0[of], span[of], places[of][new[of]].reshape(len(of), -1),
                                      seasons, seasonality_prior, draw(n, horizon, futures))
    return np.floor(future).astype("datetime64[D]"), *predicted


def _fit_alike(days: np.ndarray, y: np.ndarray, weight: np.ndarray, spread: np.ndarray, future: np.ndarray, t0: np.ndarray, span: np.ndarray,
               cps: np.ndarray, seasons: list[tuple[float, int]], seasonality_prior: float, drawn: tuple) -> np.ndarray:
    """Predictions, lower and upper bounds of series whose trends may change equally often and that share their seasons."""
    n_cps, horizon = cps.shape[1], future.shape[1]

    def design(d):
        tt = ((d - t0[:, None]) / span[:, None])[..., None]
        return np.concatenate([np.ones_like(tt), tt, np.maximum(tt - cps[:, None], 0.0), *[_fourier(d, *s) for s in seasons]], axis=2)

    scale = np.maximum(np.abs(y).max(axis=1), 1.0)
    ys, total = y / scale[:, None], weight.sum(axis=1)
    X = design(days)
    turned = X.transpose(0, 2, 1)
    gram, target = turned @ (X * weight[..., None]), (turned @ (weight * ys)[..., None])[..., 0]
    energy = (weight * ys ** 2).sum(axis=1) + spread.sum(axis=1) / scale ** 2
    tried = np.array(TREND_FIRMNESS if n_cps else TREND_FIRMNESS[:1])
    pens = np.tile([1e-6] * 2 + [1.0] * n_cps + [1.0 / seasonality_prior] * (X.shape[2] - 2 - n_cps), (len(tried), 1))
    pens[:, 2:2 + n_cps] = tried[:, None]
    left, log_det = _left_open(gram, pens, target, energy)
    variances = np.maximum(left / total[:, None], 1e-12)
    # How probable the observations are if trend changes are that firmly held back.
    evidence = (-total[:, None] * np.log(variances) - log_det + np.log(pens).sum(axis=1)) / 2
    best = evidence.argmax(axis=1)
    inverse = np.linalg.inv(gram + pens[best][:, None] * np.eye(pens.shape[1]))
    beta = (inverse @ target[..., None])[..., 0]
    variance = np.maximum((energy - (beta * target).sum(axis=1)) / total, 1e-12)
    sigma = np.sqrt(variance * total / np.maximum(total - (inverse * gram).sum(axis=(1, 2)), 1.0))
    Xf = design(future)
    yhat = (Xf @ beta[..., None])[..., 0]

    chance, change, noise = drawn
    size = sigma / np.sqrt(2 * tried[best]) / span  # of a change that is as strong as the fit expects
    # What the fit leaves open about the coefficients adds to the noise of each day.
    spread_of_day = sigma[:, None] * np.sqrt(1.0 + ((Xf @ inverse) * Xf).sum(axis=2))
    low, high, ordered, strayed = np.empty(yhat.shape), np.empty(yhat.shape), np.empty(noise.shape), np.empty(noise.shape)
    for days_spanned in np.unique(span):
        changed = _days_since(horizon) @ (change * (chance < n_cps / days_spanned))
        for i in np.flatnonzero(span == days_spanned):
            np.multiply(noise, spread_of_day[i][:, None], out=ordered)
            ordered += np.multiply(changed, size[i], out=strayed)
            ordered.sort(axis=1)
            low[i], high[i] = (_between(ordered, p * (noise.shape[1] - 1)) for p in (0.1, 0.9))
    return np.stack([yhat, yhat + low, yhat + high]) * scale[:, None]


def _starts(pdf: pd.DataFrame) -> np.ndarray:
    """Where a series begins in rows sorted by series; a missing key is a key of its own."""
    new = np.zeros(len(pdf), dtype=bool)
    for key in SERIES:
        before = pdf[key].shift()
        new |= ((pdf[key] != before) & ~(pdf[key].isna() & before.isna())).to_numpy(dtype=bool)
    new[:1] = True
    return np.flatnonzero(new)


def _fits_where_possible(ds: np.ndarray, *values: np.ndarray, horizon: int, draw: Callable) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which of the series have a fit, and their future days, yhat, lower and upper."""
    y, weight, spread, last = values
    try:
        return np.arange(len(ds)), additive_fits(ds, y, horizon, weight=weight, spread=spread, last=last.max(axis=1), draw=draw)
    except np.linalg.LinAlgError:
        if len(ds) == 1:
            return np.arange(0), [np.empty((0, horizon), t) for t in ("datetime64[D]", float, float, float)]
    # One of them has no fit, so each is tried alone.
    alone = [_fits_where_possible(ds[i:i + 1], *[v[i:i + 1] for v in values], horizon=horizon, draw=draw) for i in range(len(ds))]
    return np.flatnonzero([len(of) for of, _ in alone]), [np.concatenate(x) for x in zip(*[found for _, found in alone], strict=True)]


def _additive_series(horizon_col: str | None, horizon: int):
    """Forecast the series of a sorted partition, of which no more than ``ROWS_HELD`` rows, a batch and a series are held.

    Series of equal length are fitted together.
    """
    def forecast(pdf: pd.DataFrame, starts: np.ndarray, draw: Callable) -> pd.DataFrame:
        ds, last = (pdf[c].to_numpy(dtype="datetime64[us]") for c in ("ds", "last"))
        y, weight, spread = (pdf[c].to_numpy(dtype=float) for c in ("y", "weight", "spread"))
        horizons = pdf[horizon_col].to_numpy()[starts] if horizon_col else np.full(len(starts), horizon)
        alike = pd.DataFrame({"length": np.diff([*starts, len(pdf)]), "horizon": horizons, "start": starts})
        alike = alike[(np.add.reduceat(np.nan_to_num(weight), starts) >= 2) & (horizons > 0)]
        rows, found = [], []
        for (length, days), first in alike.groupby(["length", "horizon"])["start"]:
            at_once = max(1, min(SERIES_AT_ONCE, ROWS_AT_ONCE // length))
            for i in range(0, len(first), at_once):
                begin = first.to_numpy()[i:i + at_once]
                of = begin[:, None] + np.arange(length)
                fitted, fits = _fits_where_possible(ds[of], y[of], weight[of], spread[of], last[of], horizon=int(days), draw=draw)
                rows.append(np.repeat(begin[fitted], int(days)))
                found.append([x.ravel() for x in fits])
        if not sum(map(len, rows)):
            return pd.DataFrame(columns=[f.name for f in RAW_SCHEMA.fields])
        days, yhat, low, high = (np.concatenate(x) for x in zip(*found, strict=True))
        return pdf[SERIES].iloc[np.concatenate(rows)].reset_index(drop=True).assign(forecast_date=days.astype(object), yhat=yhat, yhat_lower=low, yhat_upper=high)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draw, held, fresh = functools.lru_cache(maxsize=100)(random_futures), [], 0
        for pdf in batches:
            if not len(pdf):
                continue
            held.append(pdf)
            fresh += len(pdf)
            if fresh < ROWS_HELD:
                continue
            pdf, fresh = pd.concat(held, ignore_index=True), 0
            starts = _starts(pdf)
            # The last series may go on in the next batch.
            held = [pdf.iloc[starts[-1]:]]
            if len(starts) > 1:
                yield forecast(pdf.iloc[:starts[-1]], starts[:-1], draw)
        if held:
            pdf = pd.concat(held, ignore_index=True)
            yield forecast(pdf, _starts(pdf), draw)
    return run


def hourly_observations(series: DataFrame, horizon_col: str | None = None) -> DataFrame:
    """One row per product and hour: mean time and value, their number, spread and last time.

    A series of days passes unchanged, a row for each day.
    """
    keep = [horizon_col] if horizon_col else []
    if not isinstance(series.schema["ds"].dataType, (T.TimestampNTZType, T.TimestampType)):
        return series.select(*SERIES, "ds", "y", F.lit(1).cast("long").alias("weight"), F.lit(0.0).alias("spread"), F.col("ds").alias("last"), *keep)
    micros = F.unix_micros(F.col("ds").cast("timestamp"))
    return (series.withColumn("micros", micros).groupBy(*SERIES, F.floor(F.col("micros") / 3_600_000_000).alias("hour"), *keep)
                  .agg(F.timestamp_micros(F.avg("micros").cast("long")).cast("timestamp_ntz").alias("ds"), F.avg("y").alias("y"),
                       F.count("y").alias("weight"), (F.var_pop("y") * F.count("y")).alias("spread"), F.max("ds").cast("timestamp_ntz").alias("last"))
                  .drop("hour"))


def additive_forecast(daily: DataFrame, horizon: int = 30, horizon_col: str | None = None) -> DataFrame:
    """Raw additive-model forecast per series of days or times."""
    # The fits are CPU-bound while their input is small, so adaptive execution
    # would coalesce the shuffle into very few tasks; an explicit hash
    # partitioning on the series key keeps them spread.
    parts = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (hourly_observations(daily, horizon_col)
                 .repartition(parts, *SERIES)
                 .sortWithinPartitions(*SERIES, "ds")
                 .mapInPandas(_additive_series(horizon_col, horizon), RAW_SCHEMA))


def forecast_demand(daily: DataFrame, horizon: int = 30, model: str = "additive") -> DataFrame:
    """Raw forecasts (yhat and 80% band) for ``horizon`` days after each series' last day."""
    if model == "additive":
        return additive_forecast(daily, horizon)
    if model == "linear_weekday":
        return linear_weekday_forecast(daily, horizon).select(
            *SERIES, "forecast_date", "yhat", F.col("confidence_low").alias("yhat_lower"),
            F.col("confidence_high").alias("yhat_upper"))
    raise ValueError(f"unknown model {model!r}")


def stockout_dates(forecast: DataFrame, products: DataFrame) -> DataFrame:
    """First forecast date on which cumulative predicted units reach current stock."""
    stock = (products.groupBy("user_id", F.col("sku").alias("product_id"))
                     .agg(F.min("current_stock").alias("current_stock")))
    w = Window.partitionBy(*SERIES).orderBy("forecast_date").rowsBetween(Window.unboundedPreceding, 0)
    cum = (forecast.join(stock, SERIES)
                   .withColumn("cumulative", F.sum("predicted_units").over(w)))
    return (cum.where(F.col("cumulative") >= F.col("current_stock"))
               .groupBy(*SERIES).agg(F.min("forecast_date").alias("stockout_date"),
                                     F.first("current_stock").alias("current_stock")))
