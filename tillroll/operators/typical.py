"""How likely chance alone makes a group hold something as often as it does."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chance_of_as_many(n_all: int, n_with: int, n_drawn: int, at_least: int) -> float:
    """Chance that ``n_drawn`` of ``n_all``, drawn without replacement, include ``at_least`` of the ``n_with``.

    The terms of the hypergeometric distribution are summed relative to the most likely
    one, from ratios of neighbours, so no large factorial costs precision. Terms too far
    from it to matter in a double are left out.
    """
    low, high = max(0, n_drawn + n_with - n_all), min(n_drawn, n_with)
    if at_least <= low:
        return 1.0
    if at_least > high:
        return 0.0
    mode = min(high, max(low, (n_drawn + 1) * (n_with + 1) // (n_all + 2)))
    spread = (n_drawn / n_all * n_with * (1 - n_with / n_all)) ** 0.5
    reach = int(38 * spread) + 480  # beyond it, a term is below 1e-308 of the largest
    first, last = max(low, mode - reach), min(high, mode + reach)
    k = np.arange(first, last, dtype=float)
    ratios = np.log(n_with - k) + np.log(n_drawn - k) - np.log(k + 1) - np.log(n_all - n_with - n_drawn + k + 1)
    logs = np.concatenate([[0.0], np.cumsum(ratios)])
    terms = np.exp(logs - logs[mode - first])
    if at_least > last:
        return 0.0
    # Small terms first: their sum would be lost beside large ones.
    return float(min(1.0, terms[max(0, at_least - first) :][::-1].sum() / terms.sum()))


def with_chance(rows: DataFrame, n_all: Column, n_with: str, n_drawn: str, at_least: str, name: str = "p_value") -> DataFrame:
    """Adds ``chance_of_as_many`` of each row."""

    @F.pandas_udf("double")
    def chance(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series([chance_of_as_many(*map(int, row)) for row in zip(*columns)], dtype=float)

    return rows.withColumn(name, chance(n_all, n_with, n_drawn, at_least))
