"""Books from two formats: rated books as JSON text and a comma-separated catalogue.

Shows reading JSON with a declared schema, positional delimited text, a two-format join through
named views, a labelling function registered in SQL and names collected per label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import run_folder
from tidewatch.sources.jsontext import json_table
from tidewatch.sources.lines import plain_decimal, read_lines, split_fields
from tidewatch.sources.sinks import quarantine
from tidewatch.sources.tables import read_table

RATED_SCHEMA = {"name": "string", "place": "string", "price": "double", "evaluation": "bigint"}
CATALOGUE_FIELDS = ["name", "author", "price", "publish"]

# The labelling function: ratings up to 3 are "general", above 3 up to 5 "good", else null.
RATING_LABEL_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION rating_label(evaluation BIGINT)
RETURNS STRING
RETURN CASE WHEN evaluation <= 3 THEN 'general' WHEN evaluation <= 5 THEN 'good' END
"""


def parse_rated(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rated, rejects)`` from ``(row_no, json)``: strings and numbers only where the JSON type
    matches, so a quoted rating reads as null."""
    return json_table(df, "json", RATED_SCHEMA, keep=["row_no"])


def parse_catalogue(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(catalogue, rejects)`` from ``(line_no, line)``: four comma-separated untrimmed fields;
    ``price`` is a plain decimal or null."""
    rows, rejects = split_fields(df, "line", ",", CATALOGUE_FIELDS, keep=["line_no"])
    return rows.withColumn("price", plain_decimal(F.col("price"))), rejects


def load_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_rated(read_table(spark, tables_dir, "book_json"))[0]


def load_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_catalogue(read_table(spark, tables_dir, "book_lines"))[0]


def rated_books_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rated books; rows that are not a JSON object go to quarantine."""
    rows, rejects = parse_rated(read_table(spark, tables_dir, "book_json"))
    quarantine(rejects, f"{run_folder(spark, 'rated_books_parse')}/quarantine")
    return rows


def catalogue_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalogue rows; lines with fewer than four fields go to quarantine."""
    rows, rejects = parse_catalogue(read_table(spark, tables_dir, "book_lines"))
    quarantine(rejects, f"{run_folder(spark, 'catalogue_parse')}/quarantine")
    return rows


def catalogue_price_or_title_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books priced strictly between 50 and 60, or with ``Spark`` (case-sensitive) in the name."""
    books = load_catalogue(spark, tables_dir)
    price = F.col("price")
    return books.where(((price > 50) & (price < 60)) | F.col("name").contains("Spark"))


def _views(spark: SparkSession, tables_dir: str) -> None:
    load_rated(spark, tables_dir).createOrReplaceTempView("rated_books")
    load_catalogue(spark, tables_dir).createOrReplaceTempView("catalogue")


BOOK_JOIN_SELECT = """
SELECT r.row_no, c.line_no, r.name, c.author, c.price AS catalogue_price, c.publish, r.place,
       r.price AS rated_price, r.evaluation
"""


def book_source_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated books joined to catalogue entries of the same name, by catalogue price."""
    _views(spark, tables_dir)
    return spark.sql(BOOK_JOIN_SELECT + """
        FROM rated_books r, catalogue c WHERE r.name = c.name
        ORDER BY catalogue_price ASC NULLS LAST""")


def book_source_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rated book with its catalogue matches, books without one kept once."""
    _views(spark, tables_dir)
    return spark.sql(BOOK_JOIN_SELECT + """
        FROM rated_books r LEFT JOIN catalogue c ON r.name = c.name""")


def book_rating_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rated book with its label from the registered SQL function.

    The function is a SQL function, so the optimizer inlines it: no Python runs per row.
    """
    load_rated(spark, tables_dir).createOrReplaceTempView("rated_books")
    spark.sql(RATING_LABEL_FUNCTION)
    return spark.sql("""
        SELECT row_no, name, evaluation, rating_label(evaluation) AS label,
               concat(name, ',', rating_label(evaluation)) AS book_eval
        FROM rated_books""")


def rating_label(evaluation) -> F.Column:
    return (F.when(evaluation <= 3, F.lit("general"))
            .when(evaluation <= 5, F.lit("good")))


def books_by_rating_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book names per rating label, repeats kept, sorted by code point.

    Names are first counted per ``(label, name)`` so each label's list is built from distinct
    names with their multiplicity, then expanded in order.
    """
    rated = load_rated(spark, tables_dir).select(rating_label(F.col("evaluation")).alias("label"),
                                                 "name").where(F.col("label").isNotNull())
    per_name = rated.groupBy("label", "name").agg(F.count(F.lit(1)).alias("k"))
    entries = F.array_sort(F.collect_list(
        F.when(F.col("name").isNotNull(), F.struct("name", "k"))))
    names = F.flatten(F.transform(entries, lambda e: F.array_repeat(e["name"], e["k"].cast("int"))))
    return (per_name.groupBy("label").agg(names.alias("names"))
            .select("label", "names", F.size("names").cast("long").alias("n")))


def book_offers(spark: SparkSession, rated_path: str, catalogue_path: str) -> DataFrame:
    """Mean rating beside lowest price of each book that two folders of files have in common.

    ``rated_path`` holds JSON Lines, ``catalogue_path`` comma-separated lines; what can't be read is left
    out. Books are matched by their exact name. Each side has one row per name before they are joined, so
    a name that is very common on both sides costs no more than any other.
    """
    rated = json_table(read_lines(spark, rated_path), "value", {"name": "string", "evaluation": "integer"}, keep=[])[0]
    rated = rated.where("name IS NOT NULL").groupBy("name").agg(
        F.count(F.lit(1)).alias("rated"), F.avg("evaluation").alias("mean_evaluation"))
    offers = split_fields(read_lines(spark, catalogue_path), "value", ",", CATALOGUE_FIELDS, keep=[])[0]
    offers = offers.groupBy("name").agg(
        F.count(F.lit(1)).alias("offers"), F.min(plain_decimal(F.col("price"))).alias("lowest_price"))
    return rated.join(offers, "name").select("name", "rated", "mean_evaluation", "offers", "lowest_price")


_RATED_CTE = """
WITH rated AS (
  SELECT row_no,
         CASE WHEN json_type(json, '$.name') = 'VARCHAR' THEN json_extract_string(json, '$.name') END AS name,
         CASE WHEN json_type(json, '$.place') = 'VARCHAR' THEN json_extract_string(json, '$.place') END AS place,
         CASE WHEN json_type(json, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(json, '$.price') AS DOUBLE) END AS price,
         CASE WHEN json_type(json, '$.evaluation') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(json, '$.evaluation') AS BIGINT) END AS evaluation
  FROM book_json WHERE json_valid(json) AND json_type(json) = 'OBJECT'),
catalogue AS (
  SELECT line_no, p[1] AS name, p[2] AS author,
         CASE WHEN regexp_full_match(p[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(p[3] AS DOUBLE) END AS price,
         p[4] AS publish
  FROM (SELECT line_no, string_split(line, ',') AS p FROM book_lines) WHERE len(p) >= 4),
labelled AS (
  SELECT *, CASE WHEN evaluation <= 3 THEN 'general' WHEN evaluation <= 5 THEN 'good' END AS label
  FROM rated)
"""

RATED_BOOKS_SQL = _RATED_CTE + "SELECT row_no, name, place, price, evaluation FROM rated"

CATALOGUE_SQL = _RATED_CTE + "SELECT line_no, name, author, price, publish FROM catalogue"

CATALOGUE_FILTER_SQL = _RATED_CTE + """
SELECT line_no, name, author, price, publish FROM catalogue
WHERE (price > 50 AND price < 60) OR contains(name, 'Spark')"""

BOOK_JOIN_SQL = _RATED_CTE + """
SELECT r.row_no, c.line_no, r.name, c.author, c.price, c.publish, r.place, r.price, r.evaluation
FROM rated r JOIN catalogue c ON r.name = c.name ORDER BY c.price ASC NULLS LAST"""

BOOK_LEFT_JOIN_SQL = _RATED_CTE + """
SELECT r.row_no, c.line_no, r.name, c.author, c.price, c.publish, r.place, r.price, r.evaluation
FROM rated r LEFT JOIN catalogue c ON r.name = c.name"""

BOOK_LABELS_SQL = _RATED_CTE + """
SELECT row_no, name, evaluation, label, name || ',' || label AS book_eval FROM labelled"""

BOOKS_BY_LABEL_SQL = _RATED_CTE + """
SELECT label, list_sort(list(name) FILTER (WHERE name IS NOT NULL)) AS names,
       CAST(count(name) AS BIGINT) AS n
FROM labelled WHERE label IS NOT NULL GROUP BY label"""
