"""The additive model recovers a planted trend and weekly season on held-out days."""

import datetime as dt

import numpy as np
import pandas as pd

from shelfwise.operators import forecast as FC


def _series(spark, n_days, seed):
    """A made-up demand series: linear trend, weekend uplift and noise."""
    rnd = np.random.default_rng(seed)
    start = dt.date(2026, 1, 1)
    rows, truth = [], {}
    for i in range(n_days + 30):
        day = start + dt.timedelta(days=i)
        mean = 20 + 0.15 * i + (8 if day.weekday() >= 5 else 0)
        truth[day] = mean
        if i < n_days:
            rows.append((1, "P-1", day, float(mean + rnd.normal(0, 2))))
    return spark.createDataFrame(rows, "user_id long, product_id string, ds date, y double"), truth


def test_additive_recovers_trend_and_season(spark):
    daily, truth = _series(spark, 150, 5)
    fc = FC.additive_forecast(daily, horizon=30).collect()
    assert len(fc) == 30
    err = [abs(r.yhat - truth[r.forecast_date]) for r in fc]
    assert np.mean(err) < 3.0
    inside = [r.yhat_lower <= truth[r.forecast_date] <= r.yhat_upper for r in fc]
    assert np.mean(inside) >= 0.7


def test_linear_weekday_recovers_trend(spark):
    daily, truth = _series(spark, 150, 9)
    fc = FC.linear_weekday_forecast(daily, horizon=30).collect()
    assert len(fc) == 30
    assert np.mean([abs(r.yhat - truth[r.forecast_date]) for r in fc]) < 3.0
    assert all(r.predicted_units >= 0 and r.confidence_low <= r.confidence_high for r in fc)


def test_additive_learns_the_time_of_day(spark):
    # a made-up series: 10 units each morning, 30 each evening; the last sale is an evening one
    start = dt.datetime(2026, 1, 1)
    rows = [(1, "P-1", start + dt.timedelta(days=d, hours=h), y) for d in range(60) for h, y in ((8, 10.0), (19, 30.0))]
    series = spark.createDataFrame(rows, "user_id long, product_id string, ds timestamp_ntz, y double")
    fc = FC.additive_forecast(series, horizon=5).orderBy("forecast_date").collect()
    assert [r.forecast_date for r in fc] == [dt.date(2026, 3, 2) + dt.timedelta(days=i) for i in range(5)]
    assert all(abs(r.yhat - 30) < 3 for r in fc)


def test_band_holds_most_noisy_held_out_days(spark):
    daily, truth = _series(spark, 150, 11)
    noise = np.random.default_rng(12)
    fc = FC.additive_forecast(daily, horizon=30).collect()
    inside = [r.yhat_lower <= truth[r.forecast_date] + noise.normal(0, 2) <= r.yhat_upper for r in fc]
    assert np.mean(inside) >= 0.6


def test_both_models_can_be_stored(spark):
    daily, _ = _series(spark, 40, 3)
    for model in ("additive", "linear_weekday"):
        assert FC.finalize_forecast(FC.forecast_demand(daily, 7, model)).count() == 7


def test_series_cut_by_batches_share_random_numbers(monkeypatch):
    days = pd.date_range("2026-01-01", periods=20)
    rows = pd.concat([pd.DataFrame({"user_id": 1, "product_id": p, "ds": days, "y": np.arange(20.0) % 7 + i, "weight": 1, "spread": 0.0, "last": days})
                      for i, p in enumerate(["a", "b", None])], ignore_index=True)
    drawn, draw = [], FC.random_futures
    monkeypatch.setattr(FC, "random_futures", lambda *key: drawn.append(key) or draw(*key))
    whole = pd.concat(FC._additive_series(None, 5)(iter([rows])))
    assert whole.groupby("product_id", dropna=False).size().tolist() == [5, 5, 5] and len(drawn) == 1
    cut = pd.concat(FC._additive_series(None, 5)(iter([rows[:7], rows[7:40], rows[40:]])))
    assert cut["yhat_upper"].tolist() == whole["yhat_upper"].tolist()


def test_one_matrix_is_inverted_per_series(monkeypatch):
    days = pd.date_range("2026-01-01", periods=60).to_numpy()
    y, sizes, inv = np.arange(60.0) % 7, [], np.linalg.inv
    monkeypatch.setattr(np.linalg, "inv", lambda a: sizes.append(a[..., 0, 0].size) or inv(a))
    FC.additive_fit_predict(days, y, 5)
    assert sizes == [1]


def test_unexplained_energy_is_that_of_the_solved_fit():
    rows, y = np.vander(np.linspace(0, 1, 12), 4), np.arange(12.0) % 5
    gram, target, pens = rows.T @ rows, rows.T @ y, np.array([[1.0] * 4, [0.01] * 4])
    left, log_det = FC._left_open(gram, pens, target, y @ y)
    solved = [y @ y - target @ np.linalg.solve(gram + np.diag(p), target) for p in pens]
    assert np.allclose(left, solved) and np.allclose(log_det, [np.linalg.slogdet(gram + np.diag(p))[1] for p in pens])


def test_series_of_equal_length_are_fitted_together(monkeypatch):
    # Made-up series: twelve of 30 days, of which some began earlier, and one without a known value.
    days, calls, fits = np.arange(30), [], FC.additive_fits
    rows = pd.concat([pd.DataFrame({"user_id": 1, "product_id": f"P{i:02}", "ds": np.datetime64("2026-01-01") + days * (1 + i % 3), "y": days % 7 * i + 1.0,
                                    "weight": 1, "spread": 0.0}) for i in range(12)], ignore_index=True)
    rows["last"], rows.loc[rows.product_id == "P05", "y"] = rows["ds"], np.nan
    monkeypatch.setattr(FC, "additive_fits", lambda ds, *a, **k: calls.append(len(ds)) or fits(ds, *a, **k))
    together = pd.concat(FC._additive_series(None, 5)(iter([rows])))
    assert calls == [12]
    for product, found in together.groupby("product_id"):
        own = rows[rows.product_id == product]
        alone = FC.additive_fit_predict(own["ds"].to_numpy(), own["y"].to_numpy(), 5)
        assert found["forecast_date"].tolist() == alone[0].tolist()
        assert all(np.allclose(found[c], x, equal_nan=True) for c, x in zip(["yhat", "yhat_lower", "yhat_upper"], alone[1:], strict=True))


def test_a_series_without_a_fit_leaves_the_others(monkeypatch):
    days = pd.date_range("2026-01-01", periods=20)
    rows = pd.concat([pd.DataFrame({"user_id": 1, "product_id": p, "ds": days, "y": np.arange(20.0) % 7 + i, "weight": 1, "spread": 0.0, "last": days})
                      for i, p in enumerate("abc")], ignore_index=True)
    fits = FC.additive_fits

    def failing(ds, y, *a, **k):
        if (y[:, 0] == 1).any():
            raise np.linalg.LinAlgError
        return fits(ds, y, *a, **k)

    monkeypatch.setattr(FC, "additive_fits", failing)
    found = pd.concat(FC._additive_series(None, 5)(iter([rows])))
    assert found.groupby("product_id").size().to_dict() == {"a": 5, "c": 5}
