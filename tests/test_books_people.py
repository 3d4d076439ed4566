"""Book and people jobs against their DuckDB statements, plus invented edge rows."""

from __future__ import annotations

import pytest

from conftest import duck, same_rows, spark_rows
from tidewatch.plans import books as B
from tidewatch.plans import people as P

CASES = [
    (B.rated_books_parse, B.RATED_BOOKS_SQL),
    (B.catalogue_parse, B.CATALOGUE_SQL),
    (B.catalogue_price_or_title_filter, B.CATALOGUE_FILTER_SQL),
    (B.book_source_join, B.BOOK_JOIN_SQL),
    (B.book_source_left_join, B.BOOK_LEFT_JOIN_SQL),
    (B.book_rating_labels, B.BOOK_LABELS_SQL),
    (B.books_by_rating_label, B.BOOKS_BY_LABEL_SQL),
    (P.people_parse, P.PEOPLE_SQL),
    (P.people_names, P.PEOPLE_NAMES_SQL),
    (P.people_age_next_year, P.PEOPLE_AGE_NEXT_YEAR_SQL),
    (P.people_older_than, P.PEOPLE_OLDER_THAN_SQL),
    (P.people_count_by_age, P.PEOPLE_COUNT_BY_AGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    same_rows(spark_rows(job(spark, tables)), duck(tables, sql))


def test_join_is_ordered_by_catalogue_price(spark, odd_dir):
    prices = [r.catalogue_price for r in B.book_source_join(spark, odd_dir).collect()]
    known = [p for p in prices if p is not None]
    assert known == sorted(known)
    assert prices[len(known):] == [None] * (len(prices) - len(known))


def test_rating_edges(spark):
    rows = [(1, '{"name":"A","evaluation":3}'), (2, '{"name":"B","evaluation":4}'),
            (3, '{"name":"C","evaluation":5}'), (4, '{"name":"D","evaluation":6}'),
            (5, '{"name":"E","evaluation":null}'), (6, '{"name":"F, G","evaluation":"2"}'),
            (7, '{"name":"H","evaluation":2.0}'), (8, '{"name":"I"'), (9, '[1]')]
    df = spark.createDataFrame(rows, "row_no long, json string")
    rated, rejects = B.parse_rated(df)
    assert sorted(r.row_no for r in rejects.collect()) == [8, 9]
    labels = {r.row_no: r.label for r in rated.select(
        "row_no", B.rating_label(rated.evaluation).alias("label")).collect()}
    assert labels == {1: "general", 2: "good", 3: "good", 4: None, 5: None, 6: None, 7: None}
