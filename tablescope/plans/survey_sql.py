"""Reference SQL (DuckDB dialect) for the survey reports."""

from __future__ import annotations

from tablescope.plans.survey import CROSSED, ONE_WAY

_COLUMNS = ["respondent_id", "wake_time", "job_satisfaction", "career_satisfaction", "exercise", "skip_meals",
            "hours_computer", "hours_outside", "ergonomic_devices"]

# Null count of every survey column.
SURVEY_NULL_COUNTS_SQL = " union all ".join(
    f"select '{c}' as col_name, count(*)::bigint as n_rows, count(*) filter (where {c} is null)::bigint as n_missing "
    f"from survey_answers" for c in _COLUMNS)

# Which answers are null, per respondent.
SURVEY_NULL_MASK_SQL = "select respondent_id, " + ", ".join(
    f"{c} is null as {c}_missing" for c in _COLUMNS[1:]) + " from survey_answers"


def _answered(c: str) -> str:
    return f"{c} is not null and {c} <> 'NA'"


# One-way tables of six questions and wake time crossed with both satisfactions.
SURVEY_REPORT_SQL = " union all ".join(
    [f"select '{q}' as question, {q} as answer, null::varchar as hue_question, null::varchar as hue_answer, "
     f"count(*)::bigint as n from survey_answers where {_answered(q)} group by {q}" for q in ONE_WAY]
    + [f"select 'wake_time', wake_time, '{h}', {h}, count(*)::bigint from survey_answers "
       f"where {_answered('wake_time')} and {_answered(h)} group by wake_time, {h}" for h in CROSSED])

NULL_DENSITY_SQL = """
with ends as (select min(respondent_id)::hugeint as lo, max(respondent_id)::hugeint as hi from survey_answers),
b as (
  select case when respondent_id is null then 0 when lo = hi then 1
              else least(50, 1 + (50 * (respondent_id - lo)) // (hi - lo)) end::int as bin, s.*
  from survey_answers s, ends)
select bin, c.name as col_name, count(*) as n_rows, count(*) - count(c.value) as n_missing
from b, lateral (values
  ('respondent_id', respondent_id::varchar), ('wake_time', wake_time), ('job_satisfaction', job_satisfaction),
  ('career_satisfaction', career_satisfaction), ('exercise', exercise), ('skip_meals', skip_meals),
  ('hours_computer', hours_computer), ('hours_outside', hours_outside), ('ergonomic_devices', ergonomic_devices)) c(name, value)
group by all
"""
