"""Which columns identify a row and which determine others, found from the largest column sets down.

What a set of columns fails to identify or determine, none of its parts does either. So the largest sets come first, and most
of the others need no look. For a set that holds, its single columns are tried, then columns are taken away one by one.

A set's exceptions are counted by combinations of its values, in shares of all combinations. As soon as the shares so far have
too many exceptions, the others aren't counted. In large tables shares start small and grow, so that a set that fails is dropped
early, and none is above a quarter, so that a task never holds most combinations at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.operators.columns import col
from tablescope.workspace import stored

# Combinations are dealt to 16 parts by hash; these ranges of parts are counted one after another.
SHARES = ((0, 1), (1, 2), (2, 4), (4, 8), (8, 12), (12, 16))
# Up to so many rows, tasks can hold all combinations, and fewer and larger shares take less time.
FEW_ROWS, FEW_SHARES = 1_000_000, ((0, 1), (1, 16))

Columns = frozenset[int]


def column_dependencies(df: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Minimal keys and dependencies of the distinct rows of ``df``: ``determinant``, ``dependent``, ``n_exceptions``.

    ``determinant`` joins column names by commas, in table order. A key has a null ``dependent``. ``n_exceptions`` is the
    fewest rows to remove, at most the share ``tolerance`` of all, so that none disagrees. Nulls are equal.
    """
    names = [f"c{i}" for i in range(len(df.columns))]
    rows = stored(df.select(*[col(c).alias(n) for c, n in zip(df.columns, names)]).distinct())
    search = _Search(rows, n_rows := rows.count(), tolerance * n_rows)
    found = [(s, d, n) for d in (None, *range(len(names))) for s, n in search.minimal(d).items()]
    out = [(",".join(df.columns[c] for c in sorted(s)), None if d is None else df.columns[d], n) for s, d, n in found]
    return df.sparkSession.createDataFrame(sorted(out, key=str), "determinant string, dependent string, n_exceptions bigint")


class _Search:
    """Exceptions of column sets over ``n_rows`` distinct ``rows``, of which at most ``limit`` may be removed."""

    def __init__(self, rows: DataFrame, n_rows: int, limit: float):
        self.shares = SHARES if n_rows > FEW_ROWS else FEW_SHARES
        self.rows, self.limit, self.all = rows, limit, frozenset(range(len(rows.columns)))
        self.exceptions: dict[tuple[Columns, int | None], int] = {(self.all, None): 0}
        self.count([(self.all - {c}, None) for c in self.all])

    def minimal(self, dependent: int | None) -> dict[Columns, int]:
        """The smallest sets that determine ``dependent``, or a row if it is None, with their exceptions."""
        found: dict[Columns, int] = {}
        failed = [s for s, d in self.exceptions if d is None and self.exceptions[s, d] > self.limit] if dependent is None else []

        def holds(columns: Columns) -> bool:
            if any(columns <= f for f in failed):
                return False
            if self.count([(columns, dependent)])[0] <= self.limit:
                return True
            failed.append(columns)
            return False

        while (columns := next((s for s in _largest_without(found, self.all - {dependent}) if not any(s <= f for f in failed)), None)) is not None:
            if not holds(columns):
                continue
            small = [s for s in (frozenset(), *(frozenset({c}) for c in sorted(columns))) if not any(s <= f for f in failed)]
            self.count([(s, dependent) for s in small])
            singles = [s for s in small if holds(s)]
            if not singles:
                for c in sorted(columns):
                    columns = columns - {c} if holds(columns - {c}) else columns
                singles = [columns]
            for s in singles if singles[0] else singles[:1]:  # the empty set makes all others needless
                found[s] = self.count([(s, dependent)])[0]
        return found

    def count(self, wanted: list[tuple[Columns, int | None]]) -> list[int]:
        """Exceptions of each set and dependent column; of those above the limit, perhaps not all."""
        # Distinct rows that agree on all columns but one differ in that one.
        wanted = [(s, None if len(s) == len(self.all) - 1 else d) for s, d in wanted]
        for keys in (True, False):
            open_ = list(dict.fromkeys(w for w in wanted if w not in self.exceptions and (w[1] is None) == keys))
            sums = dict.fromkeys(open_, 0)
            for share in self.shares:
                if open_:
                    for i, n in _exceptions(self.rows, open_, *share).collect():
                        sums[open_[i]] += n
                    open_ = [w for w in open_ if sums[w] <= self.limit]
            self.exceptions |= sums
        return [self.exceptions[w] for w in wanted]


def _largest_without(found: dict[Columns, int], columns: Columns) -> list[Columns]:
    """The largest parts of ``columns`` that contain no set of ``found``."""
    parts = {columns}
    for s in found:
        parts = {part for p in parts for part in ([p - {c} for c in s] if s <= p else [p])}
        parts = {p for p in parts if not any(p < q for q in parts)}
    return sorted(parts, key=lambda p: (-len(p), sorted(p)))


def _exceptions(rows: DataFrame, wanted: list[tuple[Columns, int | None]], first: int, end: int) -> DataFrame:
    """Exceptions ``n`` by place ``i`` in ``wanted``, all for keys or none, among the combinations in parts ``first`` to ``end``."""
    def masked(c: int, places: list[int], name: str):
        return F.when(F.col("i").isin(places), F.col(f"c{c}")).alias(name)

    held = {c: [i for i, (s, _) in enumerate(wanted) if c in s] for c in range(len(rows.columns))}
    told = {c: [i for i, (_, d) in enumerate(wanted) if c == d] for c in range(len(rows.columns))}
    names, others = [f"c{c}" for c, places in held.items() if places], [f"d{c}" for c, places in told.items() if places]
    part = F.pmod(F.xxhash64(F.lit(0), *names), F.lit(SHARES[-1][1]))
    each = (rows.withColumn("i", F.explode(F.array(*map(F.lit, range(len(wanted))))))
            .select("i", *[masked(c, p, f"c{c}") for c, p in held.items() if p], *[masked(c, p, f"d{c}") for c, p in told.items() if p])
            .filter((part >= first) & (part < end)))
    counted = each.groupBy("i", *names, *others).agg(F.count(F.lit(1)).alias("n"))
    if not others:
        return counted.groupBy("i").agg(F.sum(F.col("n") - 1).alias("n"))
    return counted.groupBy("i", *names).agg((F.sum("n") - F.max("n")).alias("n")).groupBy("i").agg(F.sum("n").alias("n"))
