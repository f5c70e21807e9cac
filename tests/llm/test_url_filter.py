"""Tests for URL rule matching, rule precedence and hash prefix collisions."""

import pytest

from footfall.llm import queries, url_filter
from footfall.llm.url_filter import drop_blocked, evaluate_urls
from tests.builders import make_dataframe
from tests.llm.corpus import run_sql, with_clashing_columns
from tests.tables import assert_same_rows, assert_same_table, sample_dir

PAGES_SCHEMA = {"page_id": "bigint", "url": "string"}
RULES_SCHEMA = {"host": "string", "path": "string", "verdict": "string"}

# Synthetic URLs with their expected host, path, rule and verdict.
URL_CASES = [
    ("http://example.com/en/", "example.com", "/en/", "example.com/en/", "block"),
    (
        "http://a.b.EXAMPLE.com/en/x?q",
        "a.b.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/#",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("http://example.net./es/", "example.net.", "/es/", None, "allow"),
    ("://net/es/\n", "net", "/es/\n", "net/es/", "block"),
    ("a?b://É..Net/fr/x://com/", "É..net", "/fr/x://com/", "net/fr/", "block"),
    ("example.net/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (
        f"x://{'a.' * 9000}net{'/es' * 9000}",
        f"{'a.' * 9000}net",
        "/es" * 9000,
        "net/es/",
        "block",
    ),
]


def create_pages_df(spark, urls):
    return make_dataframe(spark, PAGES_SCHEMA, list(enumerate(urls)))


def test_sample_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")

    actual = queries.url_verdicts(spark, data_dir).toArrow()

    assert_same_table(actual, run_sql(data_dir, queries.URL_VERDICTS_SQL))


@pytest.mark.parametrize("large", [False, True])
def test_handles_edge_case_urls_ids_and_columns(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rows = [(page_id, case[0]) for case in URL_CASES for page_id in (1, 1, 2, None)]
    rules_df = make_dataframe(spark, RULES_SCHEMA, queries.URL_RULES)

    verdicts_df = evaluate_urls(
        with_clashing_columns(make_dataframe(spark, PAGES_SCHEMA, rows)), rules_df
    )

    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), 4 * URL_CASES
    )


def test_rule_precedence_is_longest_host_then_block(spark):
    rules = [
        ("A.test", "/p", "allow"),
        ("test", "/pqr", "block"),
        ("b.test", None, "allow"),
        ("b.test", "", "block"),
        (None, "/", "allow"),
        ("c.test", "/", None),
    ]
    urls = ["x://a.test/pqrs", "x://b.test", "x://c.test/", "x://c.test/pqr"]

    verdicts_df = evaluate_urls(
        create_pages_df(spark, urls),
        make_dataframe(spark, RULES_SCHEMA, rules),
        default="block",
    )

    assert_same_rows(
        verdicts_df.select("page_id", "rule", "verdict"),
        [
            (0, "a.test/p", "allow"),
            (1, "b.test", "block"),
            (2, None, "block"),
            (3, "test/pqr", "block"),
        ],
    )


def test_hash_prefix_collisions_do_not_block_allowed_urls(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "PREFIX_BYTES", 1)
    rules_df = make_dataframe(
        spark, RULES_SCHEMA, [(f"h{n}.test", "/", "block") for n in range(0, 1000, 2)]
    )
    pages_df = with_clashing_columns(
        create_pages_df(spark, [f"x://h{n}.test/" for n in range(1000)])
    )

    allowed_df = drop_blocked(pages_df, rules_df)

    assert allowed_df.dtypes == pages_df.dtypes
    assert_same_rows(allowed_df.select("page_id"), [(n,) for n in range(1, 1000, 2)])


def test_handles_empty_inputs_and_rejects_unknown_verdicts(spark):
    pages_df = create_pages_df(spark, ["x://a.com/"])
    rules_df = make_dataframe(spark, RULES_SCHEMA, queries.URL_RULES)

    assert evaluate_urls(pages_df.limit(0), rules_df).count() == 0
    assert drop_blocked(pages_df, rules_df.limit(0)).count() == 1
    with pytest.raises(ValueError, match="verdict"):
        evaluate_urls(
            pages_df, make_dataframe(spark, RULES_SCHEMA, [("com", "/", "deny")])
        )
