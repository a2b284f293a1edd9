"""People roster jobs: occupation filters and occupation-by-age contingency tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import contingency, relational
from tessera.sources.tables import PEOPLE, read_table


def people(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PEOPLE)


def students(spark: SparkSession, base_dir: str, occupation: str = "Student") -> DataFrame:
    """People whose occupation is exactly ``occupation`` (case and spaces count)."""
    return relational.filter_equal(people(spark, base_dir), "occupations", occupation)


def occupation_age_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occupation by age counts, every pair of present values, absent pairs 0."""
    return contingency.crosstab_counts(people(spark, base_dir), "occupations", "age", "n")


def occupation_age_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each occupation-age count as a share of its age's total, with a truncated percent label."""
    counts = occupation_age_counts(spark, base_dir)
    return contingency.crosstab_percent(counts, "age", "n", "age_total").select(
        "occupations", "age", "n", "age_total", "share", "percent"
    )


# ---------------------------------------------------------------------------
# Reference SQL over the same tables.

STUDENTS_SQL = "SELECT person_id, name, age, occupations, school_id FROM people WHERE occupations = 'Student'"
OCCUPATION_AGE_COUNTS_SQL = """
WITH o AS (SELECT DISTINCT occupations FROM people),
     a AS (SELECT DISTINCT age FROM people),
     c AS (SELECT occupations, age, count(*) AS n FROM people GROUP BY occupations, age)
SELECT o.occupations, a.age, coalesce(c.n, 0) AS n
FROM o CROSS JOIN a
LEFT JOIN c ON o.occupations IS NOT DISTINCT FROM c.occupations AND a.age IS NOT DISTINCT FROM c.age"""
OCCUPATION_AGE_PERCENT_SQL = f"""
WITH t AS ({OCCUPATION_AGE_COUNTS_SQL}),
s AS (SELECT occupations, age, n, sum(n) OVER (PARTITION BY age) AS age_total FROM t)
SELECT occupations, age, n, CAST(age_total AS BIGINT) AS age_total,
       CASE WHEN age_total <> 0 THEN CAST(n AS DOUBLE) / CAST(age_total AS DOUBLE) END AS share,
       CASE WHEN age_total <> 0
            THEN CAST(CAST(trunc(CAST(n AS DOUBLE) / CAST(age_total AS DOUBLE) * 100.0) AS INTEGER) AS VARCHAR) || '%'
       END AS percent
FROM s"""
