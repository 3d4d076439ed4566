"""Recent-history jobs over the scored history.

The write log is followed as a stream into a lasting store, which holds each member once with the score
of its latest write; a job applies only writes that are new since the last one. A query window is a closed
score range passed in as parameters (never read from the clock). The default window is
2024-03-09 22:00:00 to 2024-03-10 00:00:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.session import run_folder
from tidewatch.sources.history import MEMBER_SCHEMA, HistoryStore, parse_members
from tidewatch.sources.jsontext import json_table
from tidewatch.sources.parquet import write_parquet
from tidewatch.sources.tables import read_table, stream_table, table_files
from tidewatch.streaming.history import follow_log
from tidewatch.streaming.runner import read_new_files

WINDOW_START = 1710021600
WINDOW_END = 1710028800
FIELDS = ["name", "oid", "value", "collect_time"]
LOG_SCHEMA = "write_seq bigint, member string, score double"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "history_log")


def _store(spark: SparkSession, tables_dir: str) -> HistoryStore:
    """The store of the log's history, with all its writes applied."""
    def start(folder: str):
        log = stream_table(spark, tables_dir, "history_log", LOG_SCHEMA)
        return follow_log(log, HistoryStore(f"{folder}/store"), f"{folder}/checkpoint")

    return HistoryStore(f"{read_new_files(spark, 'history', table_files(tables_dir, 'history_log'), start)}/store")


def window_members(spark: SparkSession, tables_dir: str, start: float = WINDOW_START,
                   end: float = WINDOW_END) -> DataFrame:
    """Parsed members of the store whose score lies in ``[start, end]``, from the days of the window."""
    return parse_members(_store(spark, tables_dir).scan(spark, start, end), keep=["member", "score"])


def history_latest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member with its latest score and the number of its writes."""
    return _store(spark, tables_dir).state(spark).select("member", "score", "writes")


def history_window_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The members of the window, with their parsed fields."""
    return window_members(spark, tables_dir)


def history_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_members(spark, tables_dir).agg(F.count(F.lit(1)).alias("n"))


def _top_order():
    return [F.col("value").desc_nulls_last(), F.col("name").asc_nulls_last(),
            F.col("member").asc()]


def history_top_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole window record with the largest value (ties: smallest name, then member)."""
    members = window_members(spark, tables_dir).where(F.col("value").isNotNull())
    return members.orderBy(*_top_order()).limit(1).select("member", "score", *FIELDS)


def history_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` window records with the largest values, ranked 1..k (a distributed top-k)."""
    top = window_members(spark, tables_dir).orderBy(*_top_order()).limit(k)
    rank = F.row_number().over(Window.orderBy(*_top_order())).cast("int")
    return top.select(rank.alias("rank"), "name", "oid", "value")


def history_value_oid_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window records with value above 200 and an integer device id below 3000000."""
    members = window_members(spark, tables_dir)
    oid = F.col("oid")
    numeric = oid.rlike(r"^[+-]?[0-9]+\z")
    return members.where((F.col("value") > 200) & numeric
                         & (F.col("oid").try_cast("decimal(38,0)") < 3000000)
                         ).select("member", "name", "oid")


def history_exists_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window records kept by an uncorrelated ``EXISTS`` over the window maximum.

    A global aggregate always returns one row, so the predicate is true and every record stays.
    """
    window_members(spark, tables_dir).createOrReplaceTempView("history_window")
    return spark.sql("""
        SELECT member, name, oid FROM history_window
        WHERE EXISTS (SELECT max(value) FROM history_window)""")


def history_rows_at_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window records whose value equals the window's greatest value; ties all kept."""
    members = window_members(spark, tables_dir)
    top = members.select(F.max("value")).scalar()
    return members.where(F.col("value") == top).select("member", "name", "oid", "value")


def history_window_summary(spark: SparkSession, tables_dir: str, start: float = WINDOW_START,
                           end: float = WINDOW_END) -> DataFrame:
    """One row: members in the window and the record with the largest value, in one pass."""
    members = window_members(spark, tables_dir, start, end)
    value, name = F.col("value"), F.col("name")
    order = F.when(value.isNotNull(),
                   F.struct((-value).alias("v"), name.isNull().alias("nn"), name.alias("n"),
                            F.col("member").alias("m")))
    best = F.min_by(F.struct("name", "oid", "value"), order)
    return members.agg(F.count(F.lit(1)).alias("n"), best.alias("top")).select(
        "n", F.col("top.name").alias("top_name"), F.col("top.oid").alias("top_oid"),
        F.col("top.value").alias("top_value"))


def history_max_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest value per (name, oid, collect_time, value): the distinct window records."""
    members = window_members(spark, tables_dir)
    return members.groupBy(*FIELDS).agg(F.max("value").alias("max_value")).select(
        "name", "oid", "collect_time", "value", "max_value")


def history_derived_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value and name of window records above 100, selected through a derived table."""
    window_members(spark, tables_dir).createOrReplaceTempView("history_window")
    return spark.sql("""
        SELECT member, value, name
        FROM (SELECT * FROM history_window WHERE value > 100) AS above""")


def history_value_between(spark: SparkSession, tables_dir: str, low: float = 1,
                          high: float = 2) -> DataFrame:
    """Every logged write parsed, kept when ``low <= value <= high``, queried through a named
    view and delivered partition by partition to a writer on the executors."""
    rows = json_table(_log(spark, tables_dir), "member", MEMBER_SCHEMA, keep=["write_seq"])[0]
    rows.createOrReplaceTempView("history_rows")
    result = spark.sql(f"""
        SELECT write_seq, name, oid, value, collect_time FROM history_rows
        WHERE value BETWEEN {float(low)} AND {float(high)}""")
    folder = run_folder(spark, "history_value_between")
    result.write.json(folder)
    return spark.read.schema(result.schema).json(folder)


def history_parquet_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed state written as Parquet partitioned by day; a rerun overwrites it."""
    return export_state(_store(spark, tables_dir).state(spark), f"{run_folder(spark, 'history_export')}/history")


def export_state(state: DataFrame, path: str) -> DataFrame:
    """Write the parsed members of ``state`` to ``path``, in place of an earlier export, and read them back."""
    write_parquet(parse_members(state, keep=["member", "score", "day"]), path, by=("day",), mode="overwrite")
    back = state.sparkSession.read.parquet(path)
    return back.select("member", "score", F.col("day").cast("string").alias("day"), *FIELDS)


def evolving_parquet_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two slices of the log with different columns written under ``key=1`` and ``key=2``, read
    back as one table with merged columns and ``key`` from the folder names."""
    from tidewatch.sources.parquet import read_merged, write_slice
    log = _log(spark, tables_dir)
    root = f"{run_folder(spark, 'evolving_parquet')}/table"
    odd = F.pmod(F.col("write_seq"), F.lit(2)) == 1
    write_slice(log.where(odd).select("write_seq", "score"), root, "key", 1)
    write_slice(log.where(~odd).select("write_seq", "member"), root, "key", 2)
    merged = read_merged(spark, root)
    return merged.select("write_seq", "score", "member", F.col("key").cast("int").alias("key"))


_STATE_CTE = """
WITH state AS (
  SELECT member, arg_max(score, write_seq) AS score, count(*) AS writes FROM history_log GROUP BY member),
parsed AS (
  SELECT member, score, member->>'name' AS name, member->>'oid' AS oid,
         TRY_CAST(member->>'value' AS DOUBLE) AS value, member->>'collect_time' AS collect_time
  FROM state WHERE json_valid(member) AND json_type(member) = 'OBJECT'),
win AS (SELECT * FROM parsed WHERE score BETWEEN 1710021600 AND 1710028800)
"""

HISTORY_LATEST_SCORES_SQL = _STATE_CTE + "SELECT member, score, CAST(writes AS BIGINT) FROM state"
HISTORY_WINDOW_SCAN_SQL = _STATE_CTE + "SELECT member, score, name, oid, value, collect_time FROM win"
HISTORY_WINDOW_COUNT_SQL = _STATE_CTE + "SELECT CAST(count(*) AS BIGINT) AS n FROM win"
HISTORY_TOP_READING_SQL = _STATE_CTE + """
SELECT member, score, name, oid, value, collect_time FROM win WHERE value IS NOT NULL
ORDER BY value DESC, name ASC NULLS LAST, member ASC LIMIT 1"""
HISTORY_TOP_K_SQL = _STATE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, name ASC NULLS LAST, member ASC) AS INTEGER) AS rank,
       name, oid, value
FROM win ORDER BY rank LIMIT 10"""
HISTORY_VALUE_OID_FILTER_SQL = _STATE_CTE + """
SELECT member, name, oid FROM win
WHERE value > 200 AND regexp_full_match(oid, '[+-]?[0-9]+') AND CAST(oid AS DECIMAL(38,0)) < 3000000"""
HISTORY_EXISTS_FILTER_SQL = _STATE_CTE + """
SELECT member, name, oid FROM win WHERE EXISTS (SELECT max(value) FROM win)"""
HISTORY_ROWS_AT_MAX_SQL = _STATE_CTE + """
SELECT member, name, oid, value FROM win WHERE value = (SELECT max(value) FROM win)"""
HISTORY_WINDOW_SUMMARY_SQL = _STATE_CTE + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM win) AS n, t.name, t.oid, t.value
FROM (SELECT 1 AS one) LEFT JOIN (
  SELECT name, oid, value FROM win WHERE value IS NOT NULL
  ORDER BY value DESC, name ASC NULLS LAST, member ASC LIMIT 1) t ON true"""
HISTORY_MAX_BY_GROUP_SQL = _STATE_CTE + """
SELECT name, oid, collect_time, value, max(value) AS max_value FROM win
GROUP BY name, oid, collect_time, value"""
HISTORY_DERIVED_FILTER_SQL = _STATE_CTE + """
SELECT member, value, name FROM (SELECT * FROM win WHERE value > 100)"""
HISTORY_VALUE_BETWEEN_SQL = """
SELECT write_seq, member->>'name', member->>'oid', TRY_CAST(member->>'value' AS DOUBLE) AS value,
       member->>'collect_time'
FROM history_log
WHERE json_valid(member) AND json_type(member) = 'OBJECT'
  AND TRY_CAST(member->>'value' AS DOUBLE) BETWEEN 1 AND 2"""
HISTORY_PARQUET_EXPORT_SQL = _STATE_CTE + """
SELECT member, score, strftime(to_timestamp(score), '%Y-%m-%d') AS day, name, oid, value, collect_time
FROM parsed"""
EVOLVING_PARQUET_MERGE_SQL = """
SELECT write_seq, CASE WHEN write_seq % 2 = 1 THEN score END AS score,
       CASE WHEN write_seq % 2 = 0 THEN member END AS member,
       CASE WHEN write_seq % 2 = 1 THEN 1 ELSE 2 END AS key
FROM history_log"""
