"""Test URL filtering rules and the character n-gram models. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

from ordermill.llm.queries import URL_RULES, url_verdicts
from ordermill.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tests.comparison import assert_rows, collect_dicts
from tests.llm.corpus import make_df, read_sample_rows

PAGE_SCHEMA = "page_id long, url string"
SUFFIX_RULES = (UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test"))
TOPICS = {
    ALLOW: "news science library recipes history",
    BLOCK: "casino pills xxx bets jackpot",
}


def generate_url(seed, label, suffix):
    first, second, third = random.Random(seed).choices(TOPICS[label].split(), k=3)
    return f"http://{first}-{second}.{suffix}/{third}/{seed}"


def reference_log_likelihood(url, training_urls, order):
    def extract_ngrams(text):
        padded = "\x02" * (order - 1) + text + "\x03"
        return [padded[start : start + order] for start in range(len(text) + 1)]

    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for text in training_urls for ngram in extract_ngrams(text)):
        for context_start in range(order):
            counts_by_context[ngram[context_start:-1]][ngram[-1]] += 1
    log_likelihood = 0
    for ngram in extract_ngrams(url):
        probability = 1 / 256
        for context_start in reversed(range(order)):
            if counts := counts_by_context.get(ngram[context_start:-1]):
                probability = (counts[ngram[-1]] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(url) + 1)


def test_rules_on_edge_case_urls_and_column_collisions(spark, large_data_plans):
    long_path = "/en/" + "x" * 100_000
    cases = [
        (
            "https://WWW.Example.com/en/a?q=/#f",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        ("http://awww.example.com/en/", "awww.example.com", "/en/", "example.com/en/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://example.com" + long_path, "example.com", long_path, "example.com/en/"),
        ("x://net/es/#a?b", "net", "/es/", "net/es/"),
        ("x://net/es/#a?b", "net", "/es/", "net/es/"),
        ("http://internet/es/", "internet", "/es/", None),
        ("http://É.org?u=http://a.com/", "É.org", "", None),
        ("http://a.com", "a.com", "", None),
        ("http://a.com:80/\nb", "a.com:80", "/\nb", None),
        *((url, "", "", None) for url in ("example.com/en/", "", None)),
    ]
    schema = f"{PAGE_SCHEMA}, Verdict string, gram string, row string, _salt string"
    pages_df = make_df(
        spark, [(None, case[0], "old", "g", "r", "s") for case in cases], schema
    )
    classified_table = classify_urls(pages_df, URL_RULES).toArrow()
    assert_rows(classified_table.select(["url", "host", "path", "rule"]), cases)
    verdicts_by_rule = {str(rule): (rule.verdict,) for rule in URL_RULES}
    for row in collect_dicts(classified_table):
        assert row["verdict"] in verdicts_by_rule.get(row["rule"], (ALLOW, BLOCK))
        assert (row["gram"], row["row"], row["_salt"]) == ("g", "r", "s")


def test_scores_match_reference_witten_bell_model(spark):
    allowed = [generate_url(seed, ALLOW, "good.test") for seed in range(12)]
    blocked = [generate_url(seed, BLOCK, "bad.test") for seed in range(9)]
    urls = [*allowed, *blocked, "http://casino.other.test/ü", ""]
    pages_df = make_df(spark, enumerate(urls), PAGE_SCHEMA)
    classified_df = classify_urls(pages_df, SUFFIX_RULES, order=4, held_out_percent=0)
    for row in collect_dicts(classified_df):
        expected = reference_log_likelihood(
            row["url"], allowed, 4
        ) - reference_log_likelihood(row["url"], blocked, 4)
        assert math.isclose(row["score"], expected, abs_tol=1e-6)


def test_model_classifies_urls_without_matching_rule(spark):
    cases = [
        (ALLOW, "good.test"),
        (BLOCK, "bad.test"),
        (ALLOW, "zz.test"),
        (BLOCK, "zz.test"),
    ]
    pages = [(seed, generate_url(seed, *cases[seed % 4])) for seed in range(600)]
    unmatched_rows = collect_dicts(
        classify_urls(make_df(spark, pages, PAGE_SCHEMA), SUFFIX_RULES).filter(
            "rule IS NULL"
        )
    )
    correct_count = sum(
        row["verdict"] == cases[row["page_id"] % 4][0] for row in unmatched_rows
    )
    assert len(unmatched_rows) == 300 and correct_count >= 285


def test_probabilities_are_calibrated_on_sample_pages(spark, sample_dir):
    classified_rows = collect_dicts(url_verdicts(spark, sample_dir))
    assert len(classified_rows) == len(read_sample_rows(sample_dir, "pages", "page_id"))
    errors = [
        row["allow_probability"] - (row["verdict"] == ALLOW)
        for row in classified_rows
        if row["rule"]
    ]
    assert abs(sum(errors)) < 0.1 * len(errors)
    assert sum(abs(error) < 0.5 for error in errors) > 0.85 * len(errors)


def test_empty_input_and_empty_rules(spark):
    assert classify_urls(make_df(spark, [], PAGE_SCHEMA), URL_RULES).count() == 0
    classified_df = classify_urls(
        make_df(spark, [(1, "http://a.test/")], PAGE_SCHEMA), []
    )
    assert_rows(classified_df.select("rule", "verdict"), [(None, ALLOW)])
