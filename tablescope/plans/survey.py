"""Survey reports: missing answers and frequency tables of lifestyle questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import association, columns, itemsets, profile
from tablescope.sources.tables import read_table

# The one-way questions, and the questions crossed against wake time.
ONE_WAY = ["wake_time", "exercise", "skip_meals", "hours_computer", "hours_outside", "ergonomic_devices"]
CROSSED = ["job_satisfaction", "career_satisfaction"]
# Text left over from CSV export that means "no answer".
NO_ANSWER = ["NA"]


def survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "survey_answers")


def survey_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count of every survey column, with the table's row count."""
    return profile.null_counts(survey(spark, tables_dir))


def survey_null_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per respondent, which answers are null."""
    return columns.null_mask(survey(spark, tables_dir), keep=["respondent_id"])


def survey_report(df: DataFrame) -> DataFrame:
    """One-way tables of six questions and wake time crossed with both satisfactions.

    ``(question, answer, hue_question, hue_answer, n)``; hue columns are null in
    one-way rows. Null and ``NA`` answers are missing; multi-select answers are
    whole strings. Every respondent row becomes its answered cells in one
    projection, so all tables come from one scan and one grouped count.
    """
    def answered(c: str):
        return columns.col(c).isNotNull() & ~columns.col(c).isin(*NO_ANSWER)

    null = F.lit(None).cast("string")
    cells = [F.when(answered(q), F.struct(F.lit(q).alias("question"), columns.col(q).alias("answer"),
                                          null.alias("hue_question"), null.alias("hue_answer")))
             for q in ONE_WAY]
    cells += [F.when(answered("wake_time") & answered(h),
                     F.struct(F.lit("wake_time").alias("question"), columns.col("wake_time").alias("answer"),
                              F.lit(h).alias("hue_question"), columns.col(h).alias("hue_answer")))
              for h in CROSSED]
    exploded = df.select(F.explode(F.array(*cells)).alias("_c")).where(F.col("_c").isNotNull()).select("_c.*")
    return exploded.groupBy("question", "answer", "hue_question", "hue_answer").agg(F.count(F.lit(1)).alias("n"))


def survey_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency tables of the lifestyle questions and wake time against satisfaction."""
    return survey_report(survey(spark, tables_dir))


def survey_null_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing answers of every column in 50 equal ranges of respondent_id."""
    df = survey(spark, tables_dir)
    return profile.null_density(df, "respondent_id", 50, df.columns)


def survey_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-squared and Cramér's V of every pair of survey questions."""
    df = survey(spark, tables_dir)
    return association.association(df, df.columns[1:], NO_ANSWER)


def frequent_answer_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of answers that at least 2% of respondents share, and how they compare with chance."""
    answers = survey(spark, tables_dir)
    return itemsets.frequent_answers(answers, [c for c in answers.columns if c != "respondent_id"], NO_ANSWER)
