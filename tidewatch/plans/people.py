"""People records from JSON text: parse, project, compute and count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.distributions import count_by
from tidewatch.session import run_folder
from tidewatch.sources.jsontext import json_table
from tidewatch.sources.sinks import quarantine
from tidewatch.sources.tables import read_table

PEOPLE_SCHEMA = {"name": "string", "age": "bigint"}


def parse_people(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(people, rejects)``: ``age`` only when it is a JSON integer (absent, null or quoted
    ages are null)."""
    return json_table(df, "json", PEOPLE_SCHEMA, keep=["row_no"])


def load_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_people(read_table(spark, tables_dir, "people_json"))[0]


def people_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, rejects = parse_people(read_table(spark, tables_dir, "people_json"))
    quarantine(rejects, f"{run_folder(spark, 'people_parse')}/quarantine")
    return rows


def people_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_people(spark, tables_dir).select("row_no", "name")


def people_age_next_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_people(spark, tables_dir).select("row_no", "name",
                                                 (F.col("age") + 1).alias("age_next"))


def people_older_than(spark: SparkSession, tables_dir: str, age: int = 21) -> DataFrame:
    return load_people(spark, tables_dir).where(F.col("age") > age).select("row_no", "name", "age")


def people_count_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by(load_people(spark, tables_dir), "age")


_PEOPLE_CTE = """
WITH people AS (
  SELECT row_no,
         CASE WHEN json_type(json, '$.name') = 'VARCHAR' THEN json_extract_string(json, '$.name') END AS name,
         CASE WHEN json_type(json, '$.age') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(json, '$.age') AS BIGINT) END AS age
  FROM people_json WHERE json_valid(json) AND json_type(json) = 'OBJECT')
"""

PEOPLE_SQL = _PEOPLE_CTE + "SELECT row_no, name, age FROM people"
PEOPLE_NAMES_SQL = _PEOPLE_CTE + "SELECT row_no, name FROM people"
PEOPLE_AGE_NEXT_YEAR_SQL = _PEOPLE_CTE + "SELECT row_no, name, age + 1 AS age_next FROM people"
PEOPLE_OLDER_THAN_SQL = _PEOPLE_CTE + "SELECT row_no, name, age FROM people WHERE age > 21"
PEOPLE_COUNT_BY_AGE_SQL = _PEOPLE_CTE + "SELECT age, CAST(count(*) AS BIGINT) AS n FROM people GROUP BY age"
