"""Account profiling jobs against their DuckDB statements, plus invented edge rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import duck, same_rows, spark_rows
from tidewatch.plans import accounts as A

CASES = [
    (A.email_providers, A.EMAIL_PROVIDERS_SQL),
    (A.id_card_fields, A.ID_CARD_FIELDS_SQL),
    (A.provider_share, A.PROVIDER_SHARE_SQL),
    (A.username_length_buckets, A.USERNAME_LENGTH_BUCKETS_SQL),
    (A.surname_share, A.SURNAME_SHARE_SQL),
    (A.name_length_share, A.NAME_LENGTH_SHARE_SQL),
    (A.id_length_count, A.ID_LENGTH_COUNT_SQL),
    (A.region_share, A.REGION_SHARE_SQL),
    (A.age_counts, A.AGE_COUNTS_SQL),
    (A.gender_share, A.GENDER_SHARE_SQL),
    (A.carrier_share, A.CARRIER_SHARE_SQL),
    (A.account_parse, A.ACCOUNT_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    same_rows(spark_rows(job(spark, tables)), duck(tables, sql))


def test_edge_lines(spark):
    # Invented account lines: a blank line, too few fields, a '----' inside a password, a
    # 15-character id, an id ending in X and a mail address without '@'.
    lines = [
        (1, ""),
        (2, "a@qq.com----u----张三----1101011990010112"),
        (3, "b@vip.qq.com----user1----李四----11010119900101123X----pa----ss----13800000000"),
        (4, "nomail----u2----王----110101900101123----pw----13300000000\r"),
        (5, "c@QQ.com----u3--------110101199001011234----pw----"),
    ]
    df = spark.createDataFrame(lines, "line_no long, line string")
    rows, rejects = A.parse_accounts(df)
    assert sorted(r.line_no for r in rejects.collect()) == [1, 2]
    got = {r.line_no: r for r in rows.withColumn(
        "provider", F.expr("1")).collect()}
    assert got[3].phone == "ss"  # the split password shifts later fields, as specified
    assert got[4].phone == "13300000000\r"
    providers = {r.line_no: r.provider for r in rows.select(
        "line_no", A.acc.email_provider(F.col("email")).alias("provider")).collect()}
    assert providers == {3: "vip", 4: None, 5: "QQ"}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_the_profile_report_holds_the_single_reports(spark, request, which):
    tables = request.getfixturevalue(which)
    report = A.account_profile_report(spark, tables).collect()
    for name in ("provider_share", "username_length_buckets", "surname_share", "name_length_share", "id_length_count",
                 "region_share", "age_counts", "gender_share", "carrier_share"):
        want = []
        for row in getattr(A, name)(spark, tables).drop("rank").collect():
            values = row.asDict()
            n, pct = values.pop("n"), values.pop("pct", None)
            want.append((" ".join(str(v) for v in values.values() if v is not None), n, pct))
        same_rows([(r.label or "unknown", r.n, r.pct) for r in report if r.report == name],
                  [(label or "unknown", n, pct) for label, n, pct in want])
