"""Account profiling: parse a ``----``-separated account dump once and report its distributions.

Reports count every group (none is skipped), keep each report's own denominator and give
percentages rounded half up from the exact fraction. The password field is never read past the
split: it is not projected, so Catalyst never materialises it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import accounts as acc
from tidewatch.functions.shares import pct_half_up
from tidewatch.operators.distributions import (bucket_label, keep_or_other, label_frame,
                                               labelled_counts, top_n_with_other, total_rows,
                                               with_share)
from tidewatch.session import run_folder
from tidewatch.sources.lines import split_fields
from tidewatch.sources.sinks import quarantine
from tidewatch.sources.tables import read_table

FIELDS = ["email", "username", "realname", "idcard", "password", "phone"]
SEPARATOR = "----"
AS_OF_YEAR = 2024

# Mail providers reported on their own; all others are folded into "other".
PROVIDERS = ["qq", "163", "126", "sina", "gmail", "hotmail"]
# Username length bands: (shortest, longest, label); longer names are "11+".
USERNAME_BANDS = [(0, 0, "0"), (1, 5, "1-5"), (6, 7, "6-7"), (8, 10, "8-10")]
NAME_LENGTHS = ["2", "3"]
CARRIERS = ["mobile", "unicom", "telecom", "other"]
SURNAMES_SHOWN = 20


def parse_accounts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accounts, rejects)`` from ``(line_no, line)`` rows. Fields are cut at every ``----``
    and kept untrimmed; lines with fewer than six pieces are rejected, extra pieces ignored.
    Rejects have no text, as a short line can end in a password."""
    rows, rejects = split_fields(lines, "line", SEPARATOR, FIELDS, keep=["line_no"])
    return rows.drop("password"), rejects.drop("line")


def load_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_accounts(read_table(spark, tables_dir, "account_dump"))[0]


def valid_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.where(acc.is_valid_id(F.col("idcard")))


def account_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed account rows; malformed lines are written to a quarantine table with a reason."""
    rows, rejects = parse_accounts(read_table(spark, tables_dir, "account_dump"))
    quarantine(rejects, f"{run_folder(spark, 'account_parse')}/quarantine")
    return rows


def email_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail provider label of every account row."""
    accounts = load_accounts(spark, tables_dir)
    return accounts.select("line_no", acc.email_provider(F.col("email")).alias("provider"))


def id_card_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region, birth date, age, gender digit and phone prefix of rows with an 18-character id."""
    idc = F.col("idcard")
    return valid_accounts(load_accounts(spark, tables_dir)).select(
        "line_no",
        acc.prefix(idc, 2).alias("region_code"),
        F.substring(idc, 7, 8).alias("birthday"),
        acc.birth_year(idc).alias("birth_year"),
        F.substring(idc, 11, 2).alias("birth_month"),
        F.substring(idc, 13, 2).alias("birth_day"),
        F.substring(idc, 17, 1).alias("gender_digit"),
        acc.age_in(idc, AS_OF_YEAR).alias("age"),
        acc.prefix(F.col("phone"), 3).alias("phone_prefix"),
    )


def provider_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all accounts per major mail provider, the rest as ``other``."""
    accounts = load_accounts(spark, tables_dir)
    label = keep_or_other(acc.email_provider(F.col("email")), PROVIDERS)
    counts = labelled_counts(accounts, label, PROVIDERS + ["other"], "provider")
    return with_share(counts, total_rows(accounts))


def username_band(username) -> F.Column:
    return bucket_label(F.char_length(username), USERNAME_BANDS, "11+")


def username_length_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts per username length band; every band shown."""
    accounts = load_accounts(spark, tables_dir)
    labels = [b[2] for b in USERNAME_BANDS] + ["11+"]
    return labelled_counts(accounts, username_band(F.col("username")), labels, "band")


def surname_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most common surnames (first character of the real name) and the rest."""
    accounts = load_accounts(spark, tables_dir)
    counts = (accounts.select(acc.prefix(F.col("realname"), 1).alias("surname"))
              .groupBy("surname").agg(F.count(F.lit(1)).alias("n")))
    total = total_rows(accounts)
    ranked = top_n_with_other(counts, "surname", SURNAMES_SHOWN, total)
    return with_share(ranked, total)


def name_length_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of accounts with a 2- or 3-character real name, and the rest."""
    accounts = load_accounts(spark, tables_dir)
    label = keep_or_other(F.char_length("realname").cast("string"), NAME_LENGTHS)
    counts = labelled_counts(accounts, label, NAME_LENGTHS + ["other"], "name_len")
    return with_share(counts, total_rows(accounts))


def id_length_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose id has 18 characters, as a filter on the per-length counts."""
    accounts = load_accounts(spark, tables_dir)
    by_len = (accounts.groupBy(F.char_length("idcard").cast("int").alias("id_len"))
              .agg(F.count(F.lit(1)).alias("n")))
    return by_len.where(F.col("id_len") == acc.ID_LENGTH)


def region_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid accounts per known region code, as a share of all accounts."""
    accounts = load_accounts(spark, tables_dir)
    codes = read_table(spark, tables_dir, "region_codes")
    per_code = (valid_accounts(accounts)
                .groupBy(acc.prefix(F.col("idcard"), 2).alias("code"))
                .agg(F.count(F.lit(1)).alias("n")))
    joined = per_code.join(codes, "code", "inner").select("code", "region_name", "n")
    return with_share(joined, total_rows(accounts))


def age_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid accounts per age; an unreadable birth year is its own null group."""
    valid = valid_accounts(load_accounts(spark, tables_dir))
    return (valid.groupBy(acc.age_in(F.col("idcard"), AS_OF_YEAR).alias("age"))
            .agg(F.count(F.lit(1)).alias("n")))


def gender_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Male and female shares of valid accounts with a digit in position 17."""
    valid = valid_accounts(load_accounts(spark, tables_dir))
    counts = labelled_counts(valid, acc.gender_of(F.col("idcard")), ["male", "female"], "gender")
    denominator = counts.select(F.sum("n")).scalar()
    return counts.withColumn("pct", pct_half_up(F.col("n"), denominator))


def carrier_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of valid accounts per mobile carrier from the phone prefix; unknown is ``other``."""
    valid = valid_accounts(load_accounts(spark, tables_dir))
    prefixes = read_table(spark, tables_dir, "carrier_prefixes")
    per_prefix = (valid.groupBy(acc.prefix(F.col("phone"), 3).alias("prefix"))
                  .agg(F.count(F.lit(1)).alias("n")))
    with_carrier = per_prefix.join(prefixes, "prefix", "left").select(
        F.coalesce("carrier", F.lit("other")).alias("carrier"), "n")
    counts = labelled_counts_from_counts(with_carrier, "carrier", CARRIERS)
    return with_share(counts, total_rows(valid))


def labelled_counts_from_counts(counts: DataFrame, name: str, labels: list[str]) -> DataFrame:
    """Sum already-aggregated ``n`` per label and show every listed label."""
    summed = counts.groupBy(name).agg(F.sum("n").alias("n"))
    wanted = label_frame(counts.sparkSession, labels, name)
    return wanted.join(summed, name, "left").select(
        name, F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def account_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole profiling job in one scan and one small shuffle.

    Every account row emits one ``(report, label)`` pair per report; a single grouped count
    (partially aggregated before the shuffle) yields all distributions, which are then finished
    on the small aggregated table. Columns: ``report, label, rank, n, pct``.
    """
    accounts = load_accounts(spark, tables_dir)
    codes = read_table(spark, tables_dir, "region_codes")
    prefixes = read_table(spark, tables_dir, "carrier_prefixes")
    idc = F.col("idcard")
    valid = acc.is_valid_id(idc)

    def pair(report: str, label, when=None):
        lab = label.cast("string")
        if when is not None:
            return F.when(when, F.struct(F.lit(report).alias("report"), lab.alias("label")))
        return F.struct(F.lit(report).alias("report"), lab.alias("label"))

    pairs = F.array(
        pair("rows", F.lit("all")),
        pair("provider", keep_or_other(acc.email_provider(F.col("email")), PROVIDERS)),
        pair("username_band", username_band(F.col("username"))),
        pair("surname", acc.prefix(F.col("realname"), 1)),
        pair("name_length", keep_or_other(F.char_length("realname").cast("string"),
                                          NAME_LENGTHS)),
        pair("id_length", F.char_length(idc)),
        pair("valid_rows", F.lit("all"), valid),
        pair("region", acc.prefix(idc, 2), valid),
        pair("age", F.coalesce(acc.age_in(idc, AS_OF_YEAR).cast("string"), F.lit("unknown")),
             valid),
        pair("gender", acc.gender_of(idc), valid & acc.gender_of(idc).isNotNull()),
        pair("phone_prefix", acc.prefix(F.col("phone"), 3), valid),
    )
    counts = (accounts.select(F.explode(F.filter(pairs, lambda p: p.isNotNull())).alias("p"))
              .groupBy("p.report", "p.label").agg(F.count(F.lit(1)).alias("n"))
              .persist())
    n_of = {name: counts.where(F.col("report") == name).select(F.sum("n")).scalar()
            for name in ("rows", "valid_rows", "gender")}

    def part(report: str) -> DataFrame:
        return counts.where(F.col("report") == report)

    def finish(df: DataFrame, report: str, denominator) -> DataFrame:
        out = df.withColumn("pct", pct_half_up(F.col("n"), denominator) if denominator is not None
                            else F.lit(None).cast("double"))
        if "rank" not in out.columns:
            out = out.withColumn("rank", F.lit(None).cast("int"))
        return out.select(F.lit(report).alias("report"), "label", "rank",
                          F.col("n").cast("long").alias("n"), "pct")

    def zero_filled(report: str, labels: list[str]) -> DataFrame:
        wanted = spark.createDataFrame([(lab,) for lab in labels], "label string")
        return wanted.join(part(report).select("label", "n"), "label", "left").select(
            "label", F.coalesce("n", F.lit(0)).alias("n"))

    surnames = top_n_with_other(part("surname").select(F.col("label").alias("surname"), "n"),
                                "surname", SURNAMES_SHOWN, n_of["rows"])
    regions = (part("region").join(codes, F.col("label") == F.col("code"), "inner")
               .select(F.concat_ws(" ", "code", "region_name").alias("label"), "n"))
    carriers = (part("phone_prefix").join(prefixes, F.col("label") == F.col("prefix"), "left")
                .groupBy(F.coalesce("carrier", F.lit("other")).alias("label"))
                .agg(F.sum("n").alias("n")))
    carriers = (spark.createDataFrame([(c,) for c in CARRIERS], "label string")
                .join(carriers, "label", "left")
                .select("label", F.coalesce("n", F.lit(0)).alias("n")))
    reports = [
        finish(zero_filled("provider", PROVIDERS + ["other"]), "provider_share", n_of["rows"]),
        finish(zero_filled("username_band", [b[2] for b in USERNAME_BANDS] + ["11+"]),
               "username_length_buckets", None),
        finish(surnames.select(F.col("surname").alias("label"), "rank", "n"), "surname_share",
               n_of["rows"]),
        finish(zero_filled("name_length", NAME_LENGTHS + ["other"]), "name_length_share",
               n_of["rows"]),
        finish(part("id_length").where(F.col("label") == str(acc.ID_LENGTH)).select("label", "n"),
               "id_length_count", None),
        finish(regions, "region_share", n_of["rows"]),
        finish(part("age").select("label", "n"), "age_counts", None),
        finish(zero_filled("gender", ["male", "female"]), "gender_share", n_of["gender"]),
        finish(carriers, "carrier_share", n_of["valid_rows"]),
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


_ACCOUNTS_CTE = """
WITH parts AS (SELECT line_no, string_split(line, '----') AS p FROM account_dump),
accounts AS (SELECT line_no, p[1] AS email, p[2] AS username, p[3] AS realname, p[4] AS idcard,
                    p[6] AS phone
             FROM parts WHERE len(p) >= 6),
valid AS (SELECT * FROM accounts WHERE length(idcard) = 18)
"""

_PCT = "((20000 * {n} + {d}) // (2 * {d})) / 100.0"

ACCOUNT_ROWS_SQL = _ACCOUNTS_CTE + "SELECT line_no, email, username, realname, idcard, phone FROM accounts"

EMAIL_PROVIDERS_SQL = _ACCOUNTS_CTE + """
SELECT line_no, CASE WHEN contains(email, '@') THEN regexp_extract(email, '@([^.]*)', 1) END AS provider
FROM accounts"""

ID_CARD_FIELDS_SQL = _ACCOUNTS_CTE + """
SELECT line_no, substring(idcard, 1, 2) AS region_code, substring(idcard, 7, 8) AS birthday,
       CASE WHEN regexp_full_match(substring(idcard, 7, 4), '[0-9]{4}')
            THEN CAST(substring(idcard, 7, 4) AS INTEGER) END AS birth_year,
       substring(idcard, 11, 2) AS birth_month, substring(idcard, 13, 2) AS birth_day,
       substring(idcard, 17, 1) AS gender_digit,
       CASE WHEN regexp_full_match(substring(idcard, 7, 4), '[0-9]{4}')
            THEN 2024 - CAST(substring(idcard, 7, 4) AS INTEGER) END AS age,
       substring(phone, 1, 3) AS phone_prefix
FROM valid"""

PROVIDER_SHARE_SQL = _ACCOUNTS_CTE + """,
lab AS (SELECT CASE WHEN contains(email, '@') THEN regexp_extract(email, '@([^.]*)', 1) END AS p FROM accounts),
m AS (SELECT CASE WHEN p IN ('qq', '163', '126', 'sina', 'gmail', 'hotmail') THEN p ELSE 'other' END AS provider FROM lab),
labels(provider) AS (VALUES ('qq'), ('163'), ('126'), ('sina'), ('gmail'), ('hotmail'), ('other')),
c AS (SELECT l.provider, count(m.provider) AS n FROM labels l LEFT JOIN m USING (provider) GROUP BY l.provider),
d AS (SELECT count(*) AS d FROM accounts)
SELECT provider, CAST(n AS BIGINT) AS n, """ + _PCT.format(n="n", d="d") + """ AS pct FROM c, d"""

USERNAME_LENGTH_BUCKETS_SQL = _ACCOUNTS_CTE + """,
b AS (SELECT CASE WHEN length(username) = 0 THEN '0' WHEN length(username) <= 5 THEN '1-5'
                  WHEN length(username) <= 7 THEN '6-7' WHEN length(username) <= 10 THEN '8-10'
                  ELSE '11+' END AS band FROM accounts),
labels(band) AS (VALUES ('0'), ('1-5'), ('6-7'), ('8-10'), ('11+'))
SELECT l.band, CAST(count(b.band) AS BIGINT) AS n FROM labels l LEFT JOIN b USING (band) GROUP BY l.band"""

SURNAME_SHARE_SQL = _ACCOUNTS_CTE + """,
c AS (SELECT substring(realname, 1, 1) AS surname, count(*) AS n FROM accounts GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY n DESC, surname ASC) AS rank, surname, n FROM c),
d AS (SELECT count(*) AS d FROM accounts),
top AS (SELECT CAST(rank AS INTEGER) AS rank, surname, n FROM r WHERE rank <= 20
        UNION ALL
        SELECT 21, 'other', (SELECT d FROM d) - coalesce((SELECT sum(n) FROM r WHERE rank <= 20), 0))
SELECT rank, surname, CAST(n AS BIGINT) AS n, """ + _PCT.format(n="n", d="d") + """ AS pct FROM top, d"""

NAME_LENGTH_SHARE_SQL = _ACCOUNTS_CTE + """,
m AS (SELECT CASE WHEN length(realname) IN (2, 3) THEN CAST(length(realname) AS VARCHAR) ELSE 'other' END AS name_len FROM accounts),
labels(name_len) AS (VALUES ('2'), ('3'), ('other')),
c AS (SELECT l.name_len, count(m.name_len) AS n FROM labels l LEFT JOIN m USING (name_len) GROUP BY l.name_len),
d AS (SELECT count(*) AS d FROM accounts)
SELECT name_len, CAST(n AS BIGINT) AS n, """ + _PCT.format(n="n", d="d") + """ AS pct FROM c, d"""

ID_LENGTH_COUNT_SQL = _ACCOUNTS_CTE + """
SELECT id_len, n FROM (
  SELECT CAST(length(idcard) AS INTEGER) AS id_len, CAST(count(*) AS BIGINT) AS n FROM accounts GROUP BY 1)
WHERE id_len = 18"""

REGION_SHARE_SQL = _ACCOUNTS_CTE + """,
c AS (SELECT substring(idcard, 1, 2) AS code, count(*) AS n FROM valid GROUP BY 1),
d AS (SELECT count(*) AS d FROM accounts)
SELECT code, region_name, CAST(n AS BIGINT) AS n, """ + _PCT.format(n="n", d="d") + """ AS pct
FROM c JOIN region_codes USING (code), d"""

AGE_COUNTS_SQL = _ACCOUNTS_CTE + """
SELECT CASE WHEN regexp_full_match(substring(idcard, 7, 4), '[0-9]{4}')
            THEN 2024 - CAST(substring(idcard, 7, 4) AS INTEGER) END AS age,
       CAST(count(*) AS BIGINT) AS n
FROM valid GROUP BY 1"""

GENDER_SHARE_SQL = _ACCOUNTS_CTE + """,
g AS (SELECT CASE WHEN regexp_full_match(substring(idcard, 17, 1), '[0-9]')
                  THEN CASE WHEN CAST(substring(idcard, 17, 1) AS INTEGER) % 2 = 1 THEN 'male' ELSE 'female' END
             END AS gender FROM valid),
labels(gender) AS (VALUES ('male'), ('female')),
c AS (SELECT l.gender, count(g.gender) AS n FROM labels l LEFT JOIN g USING (gender) GROUP BY l.gender),
d AS (SELECT sum(n) AS d FROM c)
SELECT gender, CAST(n AS BIGINT) AS n,
       CASE WHEN d > 0 THEN """ + _PCT.format(n="n", d="d") + """ END AS pct FROM c, d"""

CARRIER_SHARE_SQL = _ACCOUNTS_CTE + """,
m AS (SELECT coalesce(cp.carrier, 'other') AS carrier FROM valid v
      LEFT JOIN carrier_prefixes cp ON substring(v.phone, 1, 3) = cp.prefix),
labels(carrier) AS (VALUES ('mobile'), ('unicom'), ('telecom'), ('other')),
c AS (SELECT l.carrier, count(m.carrier) AS n FROM labels l LEFT JOIN m USING (carrier) GROUP BY l.carrier),
d AS (SELECT count(*) AS d FROM valid)
SELECT carrier, CAST(n AS BIGINT) AS n,
       CASE WHEN d > 0 THEN """ + _PCT.format(n="n", d="d") + """ END AS pct FROM c, d"""
