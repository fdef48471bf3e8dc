"""Per-series forecasting models in NumPy, run inside Spark tasks.

These functions see one (small, already aggregated) series at a time; Spark
groups the series by key and runs them in parallel.  Tasks receive this module
by value, so executors need only NumPy and pandas.

* :func:`arima_111` -- ARIMA(1,1,1) without drift by exact Gaussian maximum
  likelihood.  The differenced series is ARMA(1,1); its innovations recursion
  (Brockwell and Davis, *Time Series: Theory and Methods*, section 5.3) gives
  the exact likelihood, with the innovation variance profiled out, and a
  coarse-to-fine grid over (phi, theta) in (-1, 1) maximises it.
* :func:`additive_model` -- piecewise-linear trend plus Fourier seasonality
  (Taylor and Letham, "Forecasting at Scale", 2018), fitted as ridge least
  squares on the scaled series, with bounds from the residual spread.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Z80 = 1.2815515655446004  # standard normal quantile for a central 80% interval


def _arma11_profile_loglik(w: np.ndarray, mask: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Concentrated log-likelihood of zero-mean ARMA(1,1) series for grids of parameters.

    ``w`` (S, T) holds S differenced series left-aligned and padded, ``mask``
    (S, T) marks their observations, ``phi`` and ``theta`` are (S, G) grids.
    The innovations recursion keeps, per series and grid point, the one-step
    prediction and its relative variance ``f``; padded steps leave them as they are.
    """
    n = mask.sum(axis=1, keepdims=True)
    f = (1.0 + 2.0 * phi * theta + theta ** 2) / (1.0 - phi ** 2)
    pred = np.zeros_like(phi)
    sum_sq = np.zeros_like(phi)
    sum_log_f = np.zeros_like(phi)
    for t in range(w.shape[1]):
        m = mask[:, t:t + 1]
        wt = w[:, t:t + 1]
        v = wt - pred
        sum_sq += np.where(m, v * v / f, 0.0)
        sum_log_f += np.where(m, np.log(f), 0.0)
        pred = np.where(m, phi * wt + theta * v / f, pred)
        f = np.where(m, 1.0 + theta ** 2 * (1.0 - 1.0 / f), f)
    sigma2 = np.maximum(sum_sq / n, 1e-300)
    return -0.5 * n * np.log(sigma2) - 0.5 * sum_log_f


def _arma11_next(w: np.ndarray, mask: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """One-step prediction after each series' last observation, for (S,) parameters."""
    phi, theta = phi[:, None], theta[:, None]
    f = (1.0 + 2.0 * phi * theta + theta ** 2) / (1.0 - phi ** 2)
    pred = np.zeros_like(phi)
    for t in range(w.shape[1]):
        m = mask[:, t:t + 1]
        wt = w[:, t:t + 1]
        v = wt - pred
        pred = np.where(m, phi * wt + theta * v / f, pred)
        f = np.where(m, 1.0 + theta ** 2 * (1.0 - 1.0 / f), f)
    return pred[:, 0]


# Likelihood search: a first grid over the whole open square (-1, 1)^2, then
# finer grids around the best few points of the first (a likelihood surface can
# have a second peak near the invertibility boundary), then around the best.
FIRST_GRID = np.linspace(-0.995, 0.995, 25)
CANDIDATES = 4
REFINE_STAGES = ((0.02, 0.1), (0.002, 0.024), (0.0004, 0.003))
LIMIT = 0.995


def _search(w, mask, phi, theta):
    ll = _arma11_profile_loglik(w, mask, phi, theta)
    return np.where(np.isfinite(ll), ll, -np.inf)


def fit_arma11_many(w: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood (phi, theta) per series by a multi-start grid search."""
    s = w.shape[0]
    rows = np.arange(s)[:, None]
    gp, gt = np.meshgrid(FIRST_GRID, FIRST_GRID, indexing="ij")
    phi = np.broadcast_to(gp.ravel(), (s, gp.size))
    theta = np.broadcast_to(gt.ravel(), (s, gt.size))
    ll = _search(w, mask, phi, theta)
    top = np.argsort(-ll, axis=1)[:, :CANDIDATES]
    centres_phi, centres_theta = phi[rows, top], theta[rows, top]
    for step, radius in REFINE_STAGES:
        offsets = np.arange(-radius, radius + 1e-12, step)
        op, ot = np.meshgrid(offsets, offsets, indexing="ij")
        phi = np.clip(centres_phi[:, :, None] + op.ravel()[None, None, :], -LIMIT, LIMIT).reshape(s, -1)
        theta = np.clip(centres_theta[:, :, None] + ot.ravel()[None, None, :], -LIMIT, LIMIT).reshape(s, -1)
        best = np.argmax(_search(w, mask, phi, theta), axis=1)[:, None]
        centres_phi, centres_theta = phi[rows, best], theta[rows, best]
    return centres_phi[:, 0], centres_theta[:, 0]


def fit_arma11(w: np.ndarray) -> tuple[float, float]:
    """Maximum-likelihood (phi, theta) of one differenced series."""
    w = np.asarray(w, dtype=float)[None, :]
    phi, theta = fit_arma11_many(w, np.ones_like(w, dtype=bool))
    return float(phi[0]), float(theta[0])


def arima_111_many(series: list[np.ndarray], horizon: int) -> list[tuple[np.ndarray | None, str]]:
    """ARIMA(1,1,1) point forecasts of several series at once; (None, 'failed') where a fit fails.

    Series with fewer than four values fail; a constant series forecasts its
    last value.  The others are fitted together, vectorised over series and
    grid points.
    """
    out: list[tuple[np.ndarray | None, str]] = [(None, "failed")] * len(series)
    fit_idx = []
    for i, y in enumerate(series):
        y = np.asarray(y, dtype=float)
        if len(y) < 4 or not np.all(np.isfinite(y)):
            continue
        if np.allclose(np.diff(y), 0.0):
            out[i] = (np.full(horizon, y[-1]), "ok")
            continue
        fit_idx.append(i)
    if not fit_idx:
        return out
    diffs = [np.diff(np.asarray(series[i], dtype=float)) for i in fit_idx]
    width = max(len(d) for d in diffs)
    w = np.zeros((len(diffs), width))
    mask = np.zeros((len(diffs), width), dtype=bool)
    for j, d in enumerate(diffs):
        w[j, :len(d)] = d
        mask[j, :len(d)] = True
    with np.errstate(all="ignore"):
        phi, theta = fit_arma11_many(w, mask)
        step = _arma11_next(w, mask, phi, theta)
        paths = step[:, None] * phi[:, None] ** np.arange(horizon)[None, :]
    for j, i in enumerate(fit_idx):
        fc = float(np.asarray(series[i], dtype=float)[-1]) + np.cumsum(paths[j])
        out[i] = (fc, "ok") if np.all(np.isfinite(fc)) else (None, "failed")
    return out


def arima_111(y: np.ndarray, horizon: int) -> tuple[np.ndarray | None, str]:
    """Point forecasts of one series for ``horizon`` steps, or (None, 'failed')."""
    return arima_111_many([y], horizon)[0]


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    k = np.arange(1, order + 1)
    x = 2.0 * np.pi * np.outer(days, k) / period
    return np.hstack([np.sin(x), np.cos(x)])


def additive_model(days: np.ndarray, y: np.ndarray, future_days: np.ndarray,
                   yearly: bool | None = None, weekly: bool | None = None,
                   weights: np.ndarray | None = None, n_changepoints: int = 25,
                   changepoint_range: float = 0.8, yearly_order: int = 10, weekly_order: int = 3,
                   changepoint_penalty: float = 0.5, season_penalty: float = 0.05):
    """Fit on (days, y) and predict at history and ``future_days``.

    ``days`` are days since the epoch (floats).  ``yearly``/``weekly`` None
    chooses automatically: yearly with at least two years of history, weekly
    with sub-weekly spacing and at least two weeks.  Returns (days, yhat,
    lower, upper) over the distinct history days followed by ``future_days``.
    """
    days = np.asarray(days, dtype=float)
    y = np.asarray(y, dtype=float)
    w = np.ones_like(y) if weights is None else np.asarray(weights, dtype=float)
    t0, t1 = float(days.min()), float(days.max())
    span = t1 - t0 if t1 > t0 else 1.0
    if yearly is None:
        yearly = span >= 730.0
    if weekly is None:
        gaps = np.diff(np.unique(days))
        weekly = len(gaps) > 0 and float(gaps.min()) < 7.0 and span >= 14.0
    scale = float(np.max(np.abs(y))) or 1.0

    hist_idx = np.unique(days)
    n_cp = int(min(n_changepoints, max(0, np.floor(changepoint_range * len(hist_idx)) - 1)))
    cut = hist_idx[: max(1, int(np.ceil(changepoint_range * len(hist_idx))))]
    cps = (np.linspace(cut.min(), cut.max(), n_cp + 2)[1:-1] - t0) / span if n_cp > 0 else np.array([])

    def design(d: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        s = (d - t0) / span
        cols = [np.ones_like(s), s]
        pen = [0.0, 1e-6]
        if len(cps):
            cols.append(np.maximum(0.0, s[:, None] - cps[None, :]))
            pen += [changepoint_penalty] * len(cps)
        if yearly:
            cols.append(_fourier(d, 365.25, yearly_order))
            pen += [season_penalty] * (2 * yearly_order)
        if weekly:
            cols.append(_fourier(d, 7.0, weekly_order))
            pen += [season_penalty] * (2 * weekly_order)
        return np.column_stack([c if c.ndim == 2 else c[:, None] for c in cols]), np.array(pen)

    x, pen = design(days)
    xtw = x.T * w
    gram = xtw @ x + np.diag(pen) * w.sum() / len(w)
    beta = np.linalg.solve(gram, xtw @ (y / scale))
    resid = y / scale - x @ beta
    # Residual variance on the fit's effective degrees of freedom (trace of the
    # ridge hat matrix), so that bounds do not shrink as terms are added.
    dof = float(np.trace(np.linalg.solve(gram, xtw @ x)))
    sigma = float(np.sqrt(np.sum(w * resid ** 2) / max(np.sum(w) - dof, 1.0)))
    all_days = np.concatenate([hist_idx, np.asarray(future_days, dtype=float)])
    xa, _ = design(all_days)
    yhat = xa @ beta * scale
    # Trend uncertainty ahead: changepoints keep arriving at the historical rate
    # r with slope changes of the historical mean size lam (Laplace), so the
    # trend's deviation after h (in units of the history span) has variance
    # (2/3) r lam^2 h^3, added to the residual variance.
    ahead = np.maximum(0.0, all_days - t1) / span
    deltas = beta[2:2 + len(cps)]
    lam = float(np.mean(np.abs(deltas))) if len(cps) else 0.0
    rate = len(cps) / changepoint_range
    trend_var = (2.0 / 3.0) * rate * lam ** 2 * ahead ** 3
    # Uncertainty of the fitted coefficients at each point: x' G^-1 X'WX G^-1 x.
    g_inv = np.linalg.inv(gram)
    coef_cov = g_inv @ (xtw @ x) @ g_inv
    leverage = np.einsum("ij,jk,ik->i", xa, coef_cov, xa)
    half = Z80 * scale * np.sqrt(sigma ** 2 * (1.0 + leverage) + trend_var)
    return all_days, yhat, yhat - half, yhat + half


def future_labels(last, freq: str, horizon: int) -> list:
    """The ``horizon`` bucket labels after ``last`` (a date) for a calendar frequency."""
    import pandas as pd

    last = pd.Timestamp(last)
    if freq == "D":
        return [(last + pd.Timedelta(days=k)).date() for k in range(1, horizon + 1)]
    if freq == "W":
        return [(last + pd.Timedelta(days=7 * k)).date() for k in range(1, horizon + 1)]
    starts = {"MS": 1, "QS": 3, "YS": 12}
    if freq in starts:
        return [(last + pd.DateOffset(months=starts[freq] * k)).date() for k in range(1, horizon + 1)]
    ends = {"M": 1, "Q": 3, "Y": 12, "6M": 6}
    if freq in ends:
        first = last.replace(day=1)
        return [((first + pd.DateOffset(months=ends[freq] * k)) + pd.offsets.MonthEnd(0)).date()
                for k in range(1, horizon + 1)]
    raise ValueError(f"unknown frequency {freq!r}")


def per_series(fit, keys: list[str]):
    """Run a one-series function over every series of a pandas frame holding several."""
    import pandas as pd

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = [fit(part) for _, part in pdf.groupby(keys, sort=False, dropna=False)]
        return pd.concat(parts, ignore_index=True)

    return run


def whole_series(fit, keys: list[str]):
    """Apply ``fit`` to frames of whole series, from frames in key order that may end within one."""
    import pandas as pd

    def run(frames):
        rest = None
        for frame in frames:
            if frame.empty:
                continue
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            number = frame.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
            ended = number < number[-1]
            if ended.any():
                yield fit(frame[ended])
            rest = frame[~ended]
        if rest is not None:
            yield fit(rest)

    return run


def future_label_array(last: np.ndarray, freq: str, horizon: int) -> np.ndarray:
    """(S, horizon) future labels after each of S last labels (datetime64[D])."""
    last = np.asarray(last, dtype="datetime64[D]")[:, None]
    k = np.arange(1, horizon + 1)[None, :]
    if freq == "D":
        return last + k
    if freq == "W":
        return last + 7 * k
    starts = {"MS": 1, "QS": 3, "YS": 12}
    if freq in starts:
        return (last.astype("datetime64[M]") + starts[freq] * k).astype("datetime64[D]")
    ends = {"M": 1, "Q": 3, "Y": 12, "6M": 6}
    if freq in ends:
        month = last.astype("datetime64[M]") + ends[freq] * k
        return (month + 1).astype("datetime64[D]") - 1
    raise ValueError(f"unknown frequency {freq!r}")


def arima_group(keys: list[str], freq: str, horizon: int):
    """A grouped-map function: frames of one or many series (*keys, ds, y) in, future rows out.

    Series are sliced from one sorted array and the output is built column by
    column, so the per-series cost is the fit itself.
    """
    import pandas as pd

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([*keys, "ds"], kind="stable").reset_index(drop=True)
        codes = pdf.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
        starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
        ends = np.r_[starts[1:], len(pdf)]
        y = pdf["y"].to_numpy(dtype=float)
        ds = pd.to_datetime(pdf["ds"]).to_numpy().astype("datetime64[D]")
        fits = arima_111_many([y[a:b] for a, b in zip(starts, ends)], horizon)
        labels = future_label_array(ds[ends - 1], freq, horizon)
        yhat = np.full((len(starts), horizon), np.nan)
        status = []
        for i, (values, state) in enumerate(fits):
            if values is not None:
                yhat[i] = values
            status.append(state)
        out = {k: np.repeat(pdf[k].to_numpy()[starts], horizon) for k in keys}
        out["ds"] = labels.ravel().astype(object)
        out["yhat"] = yhat.ravel()
        out["status"] = np.repeat(np.array(status, dtype=object), horizon)
        return pd.DataFrame(out)[[*keys, "ds", "yhat", "status"]]

    return run


def additive_group(keys: list[str], plans: dict, yearly: bool | None, weekly: bool | None,
                   plan_key: str | None = None, min_points: int = 2, short_row: bool = False):
    """A grouped-map function running :func:`additive_model` on one series.

    ``plans`` maps the value of ``plan_key`` (or None) to (freq, horizon).  A
    series with fewer than ``min_points`` buckets gives one 'too_short' row
    with NULL ds when ``short_row`` is set, else its history and future rows
    with status 'failed'.
    """
    import pandas as pd

    cols = [*keys, "ds", "is_future", "yhat", "yhat_lower", "yhat_upper", "status"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        freq, horizon = plans[pdf[plan_key].iloc[0] if plan_key else None]
        if len(pdf) < min_points and short_row:
            out = pd.DataFrame({"ds": [None], "is_future": [None], "yhat": [None], "yhat_lower": [None],
                                "yhat_upper": [None], "status": ["too_short"]})
        else:
            hist = pd.to_datetime(pdf["ds"])
            future = pd.to_datetime(pd.Series(future_labels(pdf["ds"].iloc[-1], freq, horizon)))
            epoch = pd.Timestamp("1970-01-01")
            hist_days = ((hist - epoch) / pd.Timedelta(days=1)).to_numpy()
            future_days = ((future - epoch) / pd.Timedelta(days=1)).to_numpy()
            labels = list(pdf["ds"]) + list(future.dt.date)
            try:
                if len(pdf) < min_points:
                    raise ValueError("too few buckets to fit a trend")
                _, yhat, lower, upper = additive_model(hist_days, pdf["y"].to_numpy(dtype=float), future_days,
                                                       yearly=yearly, weekly=weekly)
                status = "ok"
            except (np.linalg.LinAlgError, ValueError, FloatingPointError):
                yhat = lower = upper = [None] * len(labels)
                status = "failed"
            out = pd.DataFrame({"ds": labels, "is_future": [False] * len(pdf) + [True] * horizon,
                                "yhat": yhat, "yhat_lower": lower, "yhat_upper": upper, "status": status})
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[cols]

    return run
