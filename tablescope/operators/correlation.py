"""How numeric columns relate: Pearson correlation and variance inflation.

Pair statistics come from two small passes: one aggregate of each pair's means
over its complete rows, then one aggregate of sums of the centred values (O(p^2)
plain sums for p columns), an exact two-pass computation without cancellation. Only the p x p result reaches the driver, where the
variance inflation factors are solved.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.operators.columns import numeric_columns, present_double


def _present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The columns as doubles with NaN turned into null."""
    return df.select(*[present_double(df, c).alias(f"_v{i}") for i, c in enumerate(cols)])


def _pair_rows(one: DataFrame, cols: Sequence[str], with_n: bool) -> DataFrame:
    structs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            fields = [F.lit(a).alias("col_name_a"), F.lit(b).alias("col_name_b")]
            if with_n:
                fields.append(F.col(f"_n{lo}_{hi}").alias("n"))
            fields.append(F.col(f"_c{lo}_{hi}").alias("corr"))
            structs.append(F.struct(*fields))
    out = one.select(F.explode(F.array(*structs)).alias("_p")).select("_p.*")
    return out.withColumnsRenamed({"col_name_a": "col_a", "col_name_b": "col_b"})


def _pair_means(v: DataFrame, pairs: Sequence[tuple[int, int]]) -> dict:
    """Means of both columns of each pair over the rows where both are present.

    One small aggregate (two numbers per pair); the main pass subtracts them as
    literals, so it is an exact two-pass computation in a single further scan.
    """
    aggs = []
    for i, j in pairs:
        x, y = F.col(f"_v{i}"), F.col(f"_v{j}")
        both = x.isNotNull() & y.isNotNull()
        aggs += [F.avg(F.when(both, x)).alias(f"_mx{i}_{j}"), F.avg(F.when(both, y)).alias(f"_my{i}_{j}")]
    row = v.agg(*aggs).first()
    return {(i, j): (row[f"_mx{i}_{j}"] or 0.0, row[f"_my{i}_{j}"] or 0.0) for i, j in pairs}


def _corr_aggs(pairs: Sequence[tuple[int, int]], means: dict) -> list:
    """Centred sums per pair over the rows where both values are present (codegen-friendly)."""
    aggs = []
    for i, j in pairs:
        mx, my = means[(i, j)]
        x, y = F.col(f"_v{i}") - F.lit(float(mx)), F.col(f"_v{j}") - F.lit(float(my))
        both = F.col(f"_v{i}").isNotNull() & F.col(f"_v{j}").isNotNull()
        aggs.append(F.count_if(both).alias(f"_n{i}_{j}"))
        aggs.append(F.sum(F.when(both, x)).alias(f"_sx{i}_{j}"))
        aggs.append(F.sum(F.when(both, x * x)).alias(f"_sxx{i}_{j}"))
        if i != j:
            aggs.append(F.sum(F.when(both, y)).alias(f"_sy{i}_{j}"))
            aggs.append(F.sum(F.when(both, y * y)).alias(f"_syy{i}_{j}"))
            aggs.append(F.sum(x * y).alias(f"_sxy{i}_{j}"))
    return aggs


def _corr_value(i: int, j: int):
    n = F.col(f"_n{i}_{j}").cast("double")
    sx, sxx = F.col(f"_sx{i}_{j}"), F.col(f"_sxx{i}_{j}")
    cxx = sxx - sx * sx / n
    if i == j:
        return F.when((n >= 2) & (cxx > 0), F.lit(1.0))
    sy, syy, sxy = F.col(f"_sy{i}_{j}"), F.col(f"_syy{i}_{j}"), F.col(f"_sxy{i}_{j}")
    cyy, cxy = syy - sy * sy / n, sxy - sx * sy / n
    ok = (n >= 2) & (cxx > 0) & (cyy > 0)
    value = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cxy / (F.sqrt(cxx) * F.sqrt(cyy))))
    return F.when(ok, value)


def _pair_stats(v: DataFrame, cols: Sequence[str]) -> DataFrame:
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    one = v.agg(*_corr_aggs(pairs, _pair_means(v, pairs)))
    return one.select("*", *[_corr_value(i, j).alias(f"_c{i}_{j}") for i, j in pairs])


def corr_pairwise(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair ``(col_a, col_b, n, corr)``, diagonal included.

    Each pair uses the rows where both values are present (not null, not NaN).
    corr is null when n < 2 or a column is constant over those rows; the
    diagonal is exactly 1 and the matrix exactly symmetric otherwise.
    """
    cols = numeric_columns(df) if cols is None else list(cols)
    return _pair_rows(_pair_stats(_present(df, cols), cols), cols, with_n=True)


def _complete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    v = _present(df, cols)
    cond = F.lit(True)
    for i in range(len(cols)):
        cond = cond & F.col(f"_v{i}").isNotNull()
    return v.where(cond)


def corr_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson matrix ``(col_a, col_b, corr)`` over the rows where all columns are present."""
    cols = numeric_columns(df) if cols is None else list(cols)
    return _pair_rows(_pair_stats(_complete(df, cols), cols), cols, with_n=False)


def gram_matrix(df: DataFrame, cols: Sequence[str], center: bool) -> tuple[np.ndarray, int]:
    """X'X of the complete rows (or their covariance times n when ``center``), and n."""
    p = len(cols)
    v = _complete(df, cols)
    if center:
        aggs = [F.covar_pop(F.col(f"_v{i}"), F.col(f"_v{j}")).alias(f"_g{i}_{j}")
                for i in range(p) for j in range(i, p)]
    else:
        aggs = [F.sum(F.col(f"_v{i}") * F.col(f"_v{j}")).alias(f"_g{i}_{j}")
                for i in range(p) for j in range(i, p)]
    row = v.agg(F.count(F.lit(1)).alias("_n"), *aggs).first()
    g = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            val = row[f"_g{i}_{j}"]
            g[i, j] = g[j, i] = np.nan if val is None else float(val)
    return g, int(row["_n"])


def vif_from_gram(g: np.ndarray, tol: float = 1e-10) -> list[float]:
    """VIF_i = 1 / (1 - R_i^2) from a Gram (or covariance) matrix.

    The matrix is scaled to a unit diagonal first. Columns with zero diagonal, or
    caught in an exact linear dependency, get +inf; the others are solved with a
    pseudo-inverse of the remaining columns, so one dependency does not spoil them.
    """
    p = g.shape[0]
    out = [float("inf")] * p
    d = np.diag(g).copy()
    if np.isnan(g).any():
        return [float("nan")] * p
    live = [i for i in range(p) if d[i] > 0]
    if not live:
        return out
    s = np.sqrt(d[live])
    c = g[np.ix_(live, live)] / np.outer(s, s)
    for a, i in enumerate(live):
        others = [b for b in range(len(live)) if b != a]
        if not others:
            out[i] = 1.0
            continue
        c_oo = c[np.ix_(others, others)]
        c_io = c[a, others]
        r2 = float(c_io @ np.linalg.pinv(c_oo, rcond=tol, hermitian=True) @ c_io)
        out[i] = float("inf") if 1.0 - r2 <= tol else 1.0 / (1.0 - r2)
    return out


def vif(df: DataFrame, cols: Sequence[str] | None = None, center: bool = False) -> DataFrame:
    """Variance inflation factor ``(col_name, vif)`` of each column, over complete rows.

    By default all int and double columns but the last are used and R^2 is the
    uncentred R^2 of a regression without intercept; ``center=True`` gives the
    textbook factor (with intercept). Explicit ``cols`` are used as given.
    """
    if cols is None:
        cols = numeric_columns(df, types=("int", "double"))[:-1]
    cols = list(cols)
    g, _ = gram_matrix(df, cols, center)
    values = vif_from_gram(g)
    return df.sparkSession.createDataFrame(list(zip(cols, values)), "col_name string, vif double")
