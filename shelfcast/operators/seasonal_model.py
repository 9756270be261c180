"""The demand model, fitted inside tasks to many series at a time.

    demand(t) = trend(t) * (1 + season(t)) + noise

The trend is piecewise linear and the season a Fourier series over one year, after Taylor and
Letham, "Forecasting at Scale" (2018). Normal priors keep short series close to a flat line. The
noise grows with the level, as counts do, and one-off spikes are weighted down. Intervals come from
the curvature at the fitted mode, so nothing is random and a retried task gives the same figures.

Arrays hold one series per row, in units of that series' mean. No row affects another.
"""

import copy
import itertools
from statistics import NormalDist

import numpy as np
import pyarrow as pa

ESTIMATE_FIELDS = ("trend", "seasonal", "point", "low", "high")

_DAYS_PER_YEAR = 365.25
# Where the trend may bend, as shares of the history. The last fifth only sets the final slope.
_KNOTS = np.linspace(0, 0.8, 7)[1:]
_TREND = slice(2 + len(_KNOTS))
_SEASON = slice(2 + len(_KNOTS), None)
# Prior deviations of the level, the yearly slope and the first harmonic. Higher harmonics are
# expected to be much smaller, unless a sharp peak or dip recurs.
_LEVEL_PRIOR = 10.0
_SLOPE_PRIOR = 0.12
_SEASON_PRIOR = 0.27
# How many times more the trend may move in a series that a calm trend fails to follow.
_RELAXED_TREND_SCALE = 10
# The usual noise as a share of demand, and the number of reports that this guess is worth.
_TYPICAL_NOISE, _NOISE_PRIOR_REPORTS = 0.2, 3
_MIN_NOISE_LEVEL = 0.1
# In standard deviations: where a report starts to lose weight, and where it is an outlier.
_DOUBT_FROM, _OUTLIER_FROM = 1.5, 2.5
_SPIKE_SHARE = 0.07

# The change of any weight, in units of the series' mean, under which a fit has converged.
TOLERANCE, _ROUGH_TOLERANCE = 1e-5, 1e-3
_UNCONSTRAINED_STEPS = 200

_MAX_ESTIMATE = 2.0**62
_PADDING_MULTIPLE = 8
_DATES_PER_FIT = 8_192


def estimate_batch(batch: pa.RecordBatch, interval_width: float) -> pa.ListArray:
    """For each row, fit the dates and units in `known` and estimate at its `targets`.

    Rows of similar length are fitted together. Padding depends on the row alone, so its figures do
    not change with the rest of the batch. A row without targets, or whose fit fails, gives null.
    """
    days, units = map(_to_float_array, batch["known"].flatten().flatten())
    starts, lengths = _get_offsets_and_lengths(batch["known"])
    target_days = _to_float_array(batch["targets"].flatten())
    target_starts, target_lengths = _get_offsets_and_lengths(batch["targets"])
    flexibility = batch["flexibility"].to_numpy()[:, None]
    shapes = np.c_[
        _round_up_lengths(lengths),
        _round_up_lengths(target_lengths),
        batch["harmonics"].to_numpy(),
    ]
    figures = np.full((len(ESTIMATE_FIELDS), len(target_days)), np.nan)

    def fill(rows: np.ndarray) -> None:
        width, target_width, harmonics = shapes[rows[0]]
        at, known = _build_padded_indices(starts[rows], lengths[rows], width)
        to, wanted = _build_padded_indices(
            target_starts[rows], target_lengths[rows], target_width
        )
        try:
            model = _SeasonalModel(
                days[at], units[at], known, flexibility[rows], harmonics
            ).fit()
            figures[:, to[wanted]] = model.estimate(target_days[to], interval_width)[
                :, wanted
            ]
        except np.linalg.LinAlgError:
            for alone in rows[:, None] if len(rows) > 1 else ():
                fill(alone)

    with np.errstate(all="ignore"):
        for shape in np.unique(shapes[shapes.all(axis=1)], axis=0):
            alike = np.flatnonzero((shapes == shape).all(axis=1))
            step = max(1, _DATES_PER_FIT // max(shape))
            for first in range(0, len(alike), step):
                fill(alike[first : first + step])
    return _to_list_array(batch["targets"], figures)


class _SeasonalModel:
    """The posterior mode of each series, found by reweighted Gauss-Newton steps."""

    def __init__(self, days, units, known, flexibility, harmonics):
        self.days = days
        self.known = known
        self.harmonics = np.arange(1, harmonics + 1)
        self.years = (days[:, -1:] - days[:, :1]) / _DAYS_PER_YEAR
        self.varies = (units != units[:, :1]).any(axis=1, keepdims=True)
        self.mean = np.where(
            self.varies, _row_sum(units * known) / _row_sum(known), units[:, :1]
        )
        self.demand = np.where(self.varies, units / self.mean, 1.0)

        ones = np.ones_like(self.years)
        bends = flexibility * np.sqrt(self.years / len(_KNOTS)) * np.ones_like(_KNOTS)
        self.trend_prior = np.c_[ones * _LEVEL_PRIOR, ones * _SLOPE_PRIOR, bends]
        self.season_prior = ones * np.tile(_SEASON_PRIOR / self.harmonics**2, 2)
        self.weights = np.zeros_like(np.c_[self.trend_prior, self.season_prior])
        self.covariance = np.zeros((*self.weights.shape, self.weights.shape[1]))
        self.dispersion = ones
        self.terms = self._terms(days)
        self._update_fit()

    def fit(self):
        """Fit a calm trend and a smooth season, then free whichever leaves a pattern behind."""
        self._converge(np.zeros_like(self.known), _ROUGH_TOLERANCE)
        surprise = self._surprise()[0] * self.known
        recurring = self._recurring_outliers(surprise)
        self.season_prior[recurring.any(axis=1)] = _SEASON_PRIOR
        self.trend_prior[self._strays_for_long(surprise), 1:] *= _RELAXED_TREND_SCALE
        self._converge(recurring, TOLERANCE)
        return self

    def estimate(self, days, interval_width):
        """The figures named in `ESTIMATES`, stacked. The interval leans upward, as demand does."""
        terms = self._terms(days)
        trend, season = self._parts(terms)
        gradient = self._gradient(terms, trend, season)
        point = np.maximum(trend, 0) * np.maximum(1 + season, 0)
        doubt = ((self.covariance @ gradient) * gradient).sum(axis=1)
        variance = self.dispersion * self._noise(point) + doubt
        reach = (
            NormalDist().inv_cdf(0.5 + interval_width / 2)
            * np.sqrt(variance)
            * self.varies
        )
        lean = np.minimum(
            reach**2 / (4 * np.maximum(point, _MIN_NOISE_LEVEL)), reach / 2
        )
        low = np.maximum(point - reach + lean, 0)
        high = point + reach + lean
        mean = self.mean
        return np.stack([trend * mean, season, point * mean, low * mean, high * mean])

    def _converge(self, recurring, tolerance):
        """Step each series until it stands still. It then leaves, so others cannot move it on.

        Reweighting can make a series circle around its mode. Its steps are halved whenever they
        swing back, and shrink steadily if it is still moving after many, so every fit ends.
        """
        rows = np.arange(len(self.weights))
        moving = self._only(rows)
        pace = np.ones_like(self.years)
        last = np.zeros_like(self.years)
        for steps in itertools.count():
            weights = moving.weights
            dispersion = moving.dispersion
            covariance = moving._step(recurring[rows], pace)
            widening = np.log(moving.dispersion / dispersion)
            step = np.hstack([moving.weights - weights, widening / 10])
            swings = _row_sum(step * last) < -0.5 * _row_sum(last**2)
            pace = pace * np.where(
                swings, 0.5, 0.9 if steps > _UNCONSTRAINED_STEPS else 1
            )
            last = step
            goes_on = np.abs(step).max(axis=1) > tolerance
            if goes_on.all():
                continue
            self.covariance[rows[~goes_on]] = covariance[~goes_on]
            self.weights[rows], self.dispersion[rows] = (
                moving.weights,
                moving.dispersion,
            )
            if not goes_on.any():
                self._update_fit()
                return
            rows = rows[goes_on]
            pace = pace[goes_on]
            last = last[goes_on]
            moving = moving._only(goes_on)

    def _only(self, rows):
        part = copy.copy(self)
        for name, values in vars(self).items():
            if name not in ("harmonics", "covariance"):
                setattr(part, name, values[rows])
        return part

    def _step(self, recurring, pace):
        """Move the weights and the dispersion, and return the weights' covariance."""
        precision = np.hstack([self.trend_prior, self.season_prior]) ** -2.0
        surprise, deviation = self._surprise()
        trust = np.where(
            recurring, 1, np.minimum(1, _DOUBT_FROM / np.abs(surprise)) ** 1.5
        )
        gradient = self._gradient(self.terms, self.trend, self.season)
        weighted = np.einsum("swd,sd->swd", gradient, self.known * trust / deviation**2)
        curvature = weighted @ gradient.swapaxes(1, 2)
        np.einsum("sww->sw", curvature)[:] += precision
        covariance = np.linalg.inv(curvature)
        pull = _batch_matvec(weighted, surprise * deviation) - precision * self.weights
        self.weights = self.weights + pace * _batch_matvec(covariance, pull)
        self._update_fit()

        freedom_spent = _row_sum(1 - covariance.diagonal(axis1=1, axis2=2) * precision)
        spare = np.maximum(_row_sum(self.known) - freedom_spent, 0.5)
        measured = np.maximum(self.dispersion * self._squared_surprise() / spare, 1e-6)
        shrunk = measured ** (spare / (spare + _NOISE_PRIOR_REPORTS))
        self.dispersion = self.dispersion * (shrunk / self.dispersion) ** pace
        return covariance

    def _update_fit(self):
        """Evaluate the weights at the reports, once for everything that needs the result."""
        self.trend, self.season = self._parts(self.terms)
        fitted = self.trend * (1 + self.season)
        self.miss, self.noise = self.demand - fitted, self._noise(fitted)

    def _squared_surprise(self):
        """Summed with the few worst outliers capped. Frequent ones are lumpy demand, and count."""
        sizes = np.sort(np.abs(self._surprise()[0]) * self.known, axis=1)
        spikes = np.ceil(_row_sum(self.known) * _SPIKE_SHARE).astype(int)
        cap = np.maximum(_OUTLIER_FROM, np.take_along_axis(sizes, -1 - spikes, axis=1))
        return _row_sum(np.minimum(sizes, cap) ** 2)

    def _strays_for_long(self, surprise):
        """Whether successive misses are correlated by more than three standard errors."""
        correlation = _row_sum(surprise[:, 1:] * surprise[:, :-1]) / _row_sum(
            surprise**2
        )
        return (correlation * np.sqrt(_row_sum(self.known)) > 3).ravel()

    def _recurring_outliers(self, surprise):
        """The outliers whose month of the year mostly strays the same way, and at least twice."""
        month = (
            self.days.astype("datetime64[D]").astype("datetime64[M]").astype(int) % 12
        )
        slot = month + 12 * np.arange(len(month))[:, None]

        def in_same_month(marked):
            return np.bincount(slot.ravel(), (marked & self.known).ravel())[slot]

        needed = np.maximum(2, in_same_month(True) // 2 + 1)
        above = surprise > _OUTLIER_FROM
        below = surprise < -_OUTLIER_FROM
        return above & (in_same_month(above) >= needed) | below & (
            in_same_month(below) >= needed
        )

    def _surprise(self):
        """Each report's distance from the fit in standard deviations, and that deviation."""
        deviation = np.sqrt(self.dispersion * self.noise)
        return self.miss / deviation, deviation

    def _noise(self, fitted):
        """The variance of counting, which rules slow movers, plus one that scales with demand."""
        level = np.maximum(fitted, _MIN_NOISE_LEVEL)
        counting = level / np.where(self.varies, self.mean, 1)
        return counting + (_TYPICAL_NOISE * level) ** 2

    def _terms(self, days):
        """Indexed by series, weight and day. The trend's weights come before the season's."""
        time = ((days - self.days[:, :1]) / _DAYS_PER_YEAR)[:, None]
        years = self.years[:, None]
        trend = [
            np.ones_like(time),
            time - years / 2,
            np.abs(time - years * _KNOTS[:, None]) / 2,
        ]
        distinct_days, places = np.unique(days, return_inverse=True)
        angle = 2 * np.pi / _DAYS_PER_YEAR * distinct_days[:, None] * self.harmonics
        season = np.c_[np.cos(angle), np.sin(angle)][places].swapaxes(1, 2)
        return np.ascontiguousarray(np.concatenate([*trend, season], axis=1))

    def _parts(self, terms):
        trend, season = (
            self.weights[:, None, it] @ terms[:, it] for it in (_TREND, _SEASON)
        )
        return 1 + trend[:, 0], season[:, 0]

    def _gradient(self, terms, trend, season):
        slopes = np.empty_like(terms)
        np.einsum("swd,sd->swd", terms[:, _TREND], 1 + season, out=slopes[:, _TREND])
        np.einsum("swd,sd->swd", terms[:, _SEASON], trend, out=slopes[:, _SEASON])
        return slopes


def _to_float_array(values: pa.Array) -> np.ndarray:
    """Dates become day numbers."""
    return values.to_numpy(zero_copy_only=False).astype(float)


def _get_offsets_and_lengths(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each list starts among the values of all lists, and its length."""
    lengths = lists.value_lengths().to_numpy()
    return np.cumsum(lengths) - lengths, lengths


def _to_list_array(targets: pa.ListArray, figures: np.ndarray) -> pa.ListArray:
    """Each row's targets with their figures, unless one is NaN or too large for a whole number."""
    starts, lengths = _get_offsets_and_lengths(targets)
    is_usable = (np.abs(figures) < _MAX_ESTIMATE).all(axis=0)
    is_null = lengths == 0
    is_null[np.repeat(np.arange(len(lengths)), lengths)[~is_usable]] = True
    estimates = pa.StructArray.from_arrays(
        [targets.flatten(), *figures], ["date", *ESTIMATE_FIELDS]
    )
    offsets = pa.array(np.r_[starts, len(estimates)], pa.int32())
    return pa.ListArray.from_arrays(offsets, estimates, mask=pa.array(is_null))


def _round_up_lengths(lengths: np.ndarray) -> np.ndarray:
    return -(-lengths // _PADDING_MULTIPLE) * _PADDING_MULTIPLE


def _build_padded_indices(
    starts: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each list's values, padded with its last one, and which of them are real."""
    place = np.arange(width)
    return (
        starts[:, None] + np.minimum(place, lengths[:, None] - 1),
        place < lengths[:, None],
    )


def _row_sum(values: np.ndarray) -> np.ndarray:
    return values.sum(axis=1, keepdims=True)


def _batch_matvec(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (matrices @ vectors[..., None])[..., 0]
