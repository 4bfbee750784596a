"""Tests for URL filter rules and the fallback classifier. All URLs are fictional."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from dialtally.llm import queries, queries_sql
from dialtally.llm.queries import URL_RULES
from dialtally.llm.url_filter import ALLOW, BLOCK, Rule, UrlModel, apply_rules
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import generate_text, with_conflicting_columns


def pages(spark, rows):
    return spark.createDataFrame(list(rows), "page_id long, url string").coalesce(2)


def make_labelled_urls(spark, rows):
    return spark.createDataFrame(rows, "url string, verdict string").coalesce(2)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://M.Example.ORG/es/1?x=/en/": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "https://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "https://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "ftp://com/de/": ("com", "/de/", "com/de/", BLOCK),
        "https://example.org": ("example.org", "", None, None),
        "https://example.org:80/": ("example.org:80", "/", None, None),
        "http://É.net?to=http://a.org/": ("É.net", "", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual = apply_rules(pages(spark, enumerate(cases)), URL_RULES).drop("page_id")
    assert_same_rows(actual, [(url, *expected) for url, expected in cases.items()])


def test_breaks_ties_between_equal_length_rules(spark):
    rules = [
        Rule(BLOCK, "b", "/xy"),
        Rule(ALLOW, "a.b", "/"),
        Rule(BLOCK, "c", "/"),
        Rule(ALLOW, "c", "/"),
    ]
    actual = apply_rules(pages(spark, [(1, "x://a.b/xy"), (2, "x://c/")]), rules)
    assert_same_rows(actual.select("rule", "verdict"), [("a.b/", ALLOW), ("c/", BLOCK)])


def test_model_classifies_unseen_hosts(spark):
    url_templates = [
        ("https://{0}casino.test/{1}", BLOCK),
        ("https://{0}.test/pills/{1}", BLOCK),
        ("https://{0}.test/wiki/{1}", ALLOW),
        ("https://{0}news.test/{1}", ALLOW),
    ]
    rows = [
        (template.format(generate_text(n, 1), generate_text(-n, 1)), verdict)
        for n in range(90)
        for template, verdict in url_templates
    ]
    model = UrlModel.fit(make_labelled_urls(spark, rows[:200]), max_examples=150)
    held_out = rows[200:]
    actual = model.judge(
        pages(spark, [(n, url) for n, (url, _) in enumerate(held_out)])
    ).collect()
    assert sum(row.verdict == held_out[row.page_id][1] for row in actual) >= 0.97 * len(
        held_out
    )
    overridden = model.judge(
        pages(spark, [(1, rows[0][0])]), [Rule(ALLOW, "test", "/")]
    ).first()
    assert overridden.verdict == ALLOW and overridden.block_probability > 0.5


def test_handles_edge_case_rows_with_single_class_or_empty_labels(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "://"),
        (4, "x://h/" + "é" * 100_000),
        (5, "x://h"),
        (5, "x://h"),
    ]
    pages_df = with_conflicting_columns(pages(spark, rows))
    cases = [
        ([], ALLOW),
        ([(None, BLOCK), ("x://a", None)], BLOCK),
        ([("", ALLOW)], ALLOW),
    ]
    for examples, verdict in cases:
        model = UrlModel.fit(make_labelled_urls(spark, examples))
        assert [row.verdict for row in model.judge(pages_df).collect()] == [
            verdict
        ] * len(rows)
    assert model.judge(pages(spark, []), URL_RULES).isEmpty()


def test_model_works_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    model = UrlModel.fit(
        make_labelled_urls(spark, [("x://bad", BLOCK), ("x://good", ALLOW)])
    )
    assert model.judge(pages(spark, [(1, "x://bad")])).first().verdict == BLOCK


def test_sample_page_verdicts_follow_rules_with_model_fallback(spark, sample_dir):
    actual = queries.url_verdicts(spark, sample_dir)
    matches = actual.select("page_id", "host", "path", "rule").collect()
    assert_matches_sql(matches, queries_sql.URL_RULE_MATCHES, sample_dir)
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    for row in actual.collect():
        assert row.verdict == verdict_by_rule.get(
            row.rule, BLOCK if row.block_probability > 0.5 else ALLOW
        )
