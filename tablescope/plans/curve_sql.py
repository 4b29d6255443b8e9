"""Reference SQL (DuckDB dialect) for the curve scaling jobs."""

from __future__ import annotations

_SPLIT = """(select point_id, x, y, z,
         case when row_number() over (order by point_id) <= 100 then 'train' else 'test' end as split
         from curve_points)"""


def _scaled(c: str, stats: str) -> str:
    return f"case when {stats}.s{c} = 0 then 0.0 else (p.{c} - {stats}.m{c}) / {stats}.s{c} end as {c}"


_STATS = "select {by} avg(x) as mx, stddev_pop(x) as sx, avg(y) as my, stddev_pop(y) as sy, " \
         "avg(z) as mz, stddev_pop(z) as sz from {src}"

# First 100 points train, rest test; each split scaled with its own mean and population sd.
CURVE_SCALED_PER_SPLIT_SQL = f"""
select p.point_id, p.split, {_scaled('x', 's')}, {_scaled('y', 's')}, {_scaled('z', 's')}
from {_SPLIT} p join ({_STATS.format(by='split,', src=_SPLIT)} group by split) s using (split)
"""

# All points scaled with the training points' mean and population sd.
CURVE_SCALED_BY_TRAIN_SQL = f"""
select p.point_id, p.split, {_scaled('x', 's')}, {_scaled('y', 's')}, {_scaled('z', 's')}
from {_SPLIT} p, ({_STATS.format(by='', src=_SPLIT + " t where t.split = 'train'")}) s
"""
