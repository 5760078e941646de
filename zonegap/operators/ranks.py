"""Exact values at given ranks of large columns, without sorting or gathering a column.

Every wanted value is known to lie strictly between two bounds. Approximate percentiles propose values inside the
bounds, and an exact count of the smaller and equal rows tells which of them is the wanted one or which two enclose it.
Each round narrows the rows between the bounds some thousandfold, in two aggregates over the table for all
columns and ranks together. Once few rows are left, they are sorted in one aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows between the bounds that one aggregate may gather and sort.
FEW_ROWS = 10_000
#: Approximate percentiles are off by at most one in this many ranks.
ACCURACY = 10_000


@dataclass
class _Search:
    column: str
    rank: int  # among the rows between the bounds, from 0
    rows: int  # between the bounds
    low: float | None = None
    high: float | None = None
    value: float | None = None

    def number(self) -> Column:
        return F.col(self.column).cast("double")

    def between(self) -> Column:
        """The column's value where it lies between the bounds, else null."""
        x = self.number()
        above = F.lit(True) if self.low is None else x > self.low
        below = F.lit(True) if self.high is None else x < self.high
        return F.when(above & below, x)

    def guesses(self) -> Column:
        at = [(self.rank + 0.5) / self.rows + d / ACCURACY for d in (-2, 0, 2)]
        return F.percentile_approx(self.between(), [min(max(p, 0.0), 1.0) for p in at], ACCURACY)

    def narrow(self, counted: list[tuple[float, int, int]]) -> None:
        """Move the bounds by what is known of some values: the rows between the bounds below it, and up to it."""
        first, last = 0, self.rows
        for value, less, upto in counted:
            if less <= self.rank < upto:
                self.value = value
                return
            if upto <= self.rank:
                self.low, first = value, upto
            elif last == self.rows or less < last:
                self.high, last = value, less
        self.rank, self.rows = self.rank - first, last - first


def _aggregate(df: DataFrame, columns: list[Column]) -> list:
    return list(df.agg(*[c.alias(f"a{i}") for i, c in enumerate(columns)]).first())


def values_at_ranks(df: DataFrame, wanted: list[tuple[str, int, int]], few_rows: int = FEW_ROWS) -> list[float | None]:
    """The value of each wanted (column, rank, number of non-null values), with ranks from 0 in ascending order.

    A rank that the column lacks gives None. NaN counts as the largest value.
    """
    searches = [_Search(column, rank, rows) for column, rank, rows in wanted]
    real = [s for s in searches if 0 <= s.rank < s.rows]
    while wide := [s for s in real if s.value is None and s.rows > few_rows]:
        guesses = [sorted(set(g)) for g in _aggregate(df, [s.guesses() for s in wide])]
        counts = iter(_aggregate(df, [
            F.count_if(test) for s, values in zip(wide, guesses) for v in values for test in (s.between() < v, s.between() <= v)
        ]))
        for s, values in zip(wide, guesses):
            s.narrow([(v, next(counts), next(counts)) for v in values])
    close = [s for s in real if s.value is None]
    if close:
        for s, value in zip(close, _aggregate(df, [F.get(F.sort_array(F.collect_list(s.between())), s.rank) for s in close])):
            s.value = value
    return [s.value for s in searches]


def quantiles(df: DataFrame, counts: dict[str, int], shares: list[float], few_rows: int = FEW_ROWS) -> dict[str, list[float | None]]:
    """For each column, named with its number of non-null values, the values at these shares of its rows.

    A share p lies at position p (n - 1); between two rows the value is interpolated.
    """
    places = [(column, share * (n - 1), n) for column, n in counts.items() for share in shares]
    around = [(column, int(at) + step, n) for column, at, n in places for step in (0, 1)]
    found = values_at_ranks(df, around, few_rows)
    out: dict[str, list[float | None]] = {column: [] for column in counts}
    for (column, at, _), low, high in zip(places, found[::2], found[1::2]):
        part = at - int(at)
        out[column].append(low if low is None or high is None or part == 0 else low * (1 - part) + high * part)
    return out
