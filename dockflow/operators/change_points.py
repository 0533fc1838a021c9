"""Days on which a station's daily demand moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIODS_SCHEMA = "station_id int, first_day int, last_day int, mean_departures double"


def best_periods(series: np.ndarray) -> list[tuple[int, int]]:
    """The periods (first and last index) that divide a series with the least total cost.

    A period costs its squared differences from its mean, plus 3 * v * ln(n): n is the length of the series and v half
    the mean squared difference of successive values, which estimates the noise whatever the levels are. The best
    division up to each day follows from the best ones up to earlier days, so every division is taken into account.
    """
    n = len(series)
    if n < 2 or (series == series[0]).all():
        return [(0, n - 1)]
    penalty = 3 * np.log(n) * (np.diff(series) ** 2).sum() / (2 * (n - 1))
    centred = series - series.mean()
    sums, squares = np.append(0, centred.cumsum()), np.append(0, (centred ** 2).cumsum())
    cost, start = np.zeros(n + 1), np.zeros(n + 1, dtype=np.int64)
    for end in range(1, n + 1):
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / np.arange(end, 0, -1)
        total = cost[:end] + spread
        start[end] = total.argmin()
        cost[end] = total[start[end]] + penalty
    periods, end = [], n
    while end:
        periods.append((int(start[end]), end - 1))
        end = start[end]
    return periods[::-1]


def _station_periods(counts: pd.DataFrame) -> pd.DataFrame:
    first = counts["day"].min()
    series = np.zeros(counts["day"].max() - first + 1)
    series[counts["day"] - first] = counts["n"]
    return pd.DataFrame([(counts["station_id"].iloc[0], first + a, first + b, series[a:b + 1].mean())
                         for a, b in best_periods(series)],
                        columns=["station_id", "first_day", "last_day", "mean_departures"])


def demand_change_points(trips: DataFrame) -> DataFrame:
    """Per station, the periods of steady daily departures between its first and last day with any.

    Trips are counted per station and day first, so a station brings one number per day to its task.
    """
    daily = (trips.groupBy(F.col("start_station_id").alias("station_id"), F.unix_date("start_day").alias("day"))
             .agg(F.count(F.lit(1)).alias("n")))
    return (daily.groupBy("station_id").applyInPandas(_station_periods, PERIODS_SCHEMA)
            .select("station_id", F.date_from_unix_date("first_day").alias("from_day"),
                    F.date_from_unix_date("last_day").alias("to_day"), "mean_departures"))
