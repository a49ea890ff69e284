"""Seasonal revenue projection from the same months of earlier years, adjusted for overall growth.

Months are offsets from the cutoff month, which is 0. Every historical month contributes, with a
weight that varies smoothly with the data: history is not truncated and values are not clamped.
"""

import numpy as np

HORIZON_MONTHS = 6
# Annual decay factor for historical months.
YEAR_DECAY = 0.7
# Relative weight of other calendar months. They only matter if the matching month is missing.
OFF_SEASON_WEIGHT = 0.0005
# Trend damping: years of growth omitted from each forecast, since trends rarely persist in full.
DAMPING_YEARS = 0.5
# A month gets half weight when its trailing 12-month peak is this fraction of the all-time peak.
TRADING_HALF_SATURATION = 0.03


def compute_projection_weights(totals: dict[int, float]) -> dict[int, list[float]]:
    """Return the weight of each historical month's revenue in each forecast month.

    ``totals`` is the overall revenue by month. Applying the same weights to a subset of the
    business gives the forecast for that subset.
    """
    months = np.arange(min([-23, *totals]), 1)
    revenues = np.array([max(totals.get(month, 0.0), 0.0) for month in months])
    if not revenues.any():
        return dict.fromkeys(totals, [0.0] * HORIZON_MONTHS)
    # Low revenue after a recent peak is seasonal. After a year with no peak, it means outlier dates.
    rolling_max = np.lib.stride_tricks.sliding_window_view(
        np.pad(revenues, (11, 0)), 12
    ).max(axis=1)
    activity_weights = 1 - 1 / (
        1 + (rolling_max / revenues.max() / TRADING_HALF_SATURATION) ** 4
    )

    # Additive smoothing of both years shrinks growth towards zero when there is little data.
    prior_year, latest_year = (
        revenues[-24:].reshape(2, 12) @ activity_weights[-24:-12] + revenues.max() / 10
    )
    lags = np.arange(1, HORIZON_MONTHS + 1) - months[:, None]
    log_growths = np.log(latest_year / prior_year) * (lags / 12 - DAMPING_YEARS)

    # Down-weight months that need a larger growth adjustment.
    log_weights = lags / 12 * np.log(YEAR_DECAY) - np.abs(log_growths)
    relevance = activity_weights[:, None] * np.where(lags % 12, OFF_SEASON_WEIGHT, 1)
    total_weight = (relevance * np.exp(log_weights)).sum(axis=0) + np.finfo(float).tiny
    weights = relevance * np.exp(log_weights + log_growths) / total_weight
    return {month: weights[month - months[0]].tolist() for month in totals}
