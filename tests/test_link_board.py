"""Tests for link board URLs, posts, votes and link lists. The malformed inputs are synthetic."""

import json

from ordermill.jobs import board
from ordermill.operators import links, responses
from ordermill.schemas import RESPONSE_SCHEMA, SUBMISSION_SCHEMA, VOTE_SCHEMA
from ordermill.sinks.tables import BatchTable
from ordermill.sources.topics import FolderTopic
from tests.builders import timestamp_at, make_df
from tests.comparison import assert_rows, collect_rows


def submissions(spark, forms):
    return make_df(
        spark,
        [(i, timestamp_at(), *form) for i, form in enumerate(forms)],
        SUBMISSION_SCHEMA,
    )


def make_list_responses_df(spark, bodies):
    rows = [
        (response_id, timestamp_at(), "db", "/", 200, body)
        for response_id, body in enumerate(bodies)
    ]
    return make_df(spark, rows, RESPONSE_SCHEMA)


def test_normalizes_valid_urls(spark):
    cases = {
        "\t\xa0example.com\u3000\n": "http://example.com",
        "HTTPS://Example.com/A": "https://Example.com/A",
        "ftp://example.com/f": "http://example.com/f",
        "httpsx://example.com": "http://example.com",
        "//example.com:8080/x": "http://example.com:8080/x",
        "http://example.com:/x": "http://example.com:/x",
        "http://name:word@[::1]/x": "http://name:word@[::1]/x",
        "/a:b": "http:///a:b",
        "https:/a": "https:///a",
        "localhost:80/x y": "http:80/x y",
        "mailto:é%zz?a#é": "http:é%zz?a#%C3%A9",
        "https:": "https:",
        "?a": "http://?a",
        "a.test/a b+c%20?d e%é#f g": "http://a.test/a%20b+c%20?d e%é#f%20g",
        '//é.test/"<>\\^`{|}[~*]': "http://%C3%A9.test/%22%3C%3E%5C%5E%60%7B%7C%7D[~*]",
        "a.test/🚀": "http://a.test/%F0%9F%9A%80",
        "a.test/%e9%25?": "http://a.test/%e9%25?",
        "a.test#": "http://a.test",
        "a.test#b?c#d\te": "http://a.test#b?c#d\te",
        "\u200ba": "http://%E2%80%8Ba",
    }
    actual_df = links.normalize_urls(submissions(spark, [(url, "T") for url in cases]))
    expected = [(*case, None) for case in cases.items()]
    assert_rows(actual_df.select("url", "normal_url", "problem"), expected)


def test_flags_empty_and_invalid_urls(spark):
    invalid_urls = [
        "a.test/b\tc",
        "a.test?\x7f",
        "://a.test",
        "1a:b/c",
        "http://a b.test",
        "http://a%20b.test",
        "http://a.test:port/x",
        "http://a.test:80a",
        "http://a.test:x]/p",
        "http://a.test:8]",
        "http://a.test:8[x]",
        "http://[::1]:x",
        "a.test/%zz",
        "a.test/%2?0",
        "a.test#100%",
    ]
    cases = dict.fromkeys([None, "", " \u2003\x85"], "empty url")
    cases |= dict.fromkeys(invalid_urls, "invalid url")
    actual_df = links.normalize_urls(submissions(spark, [(url, "T") for url in cases]))
    expected = [(*case, None) for case in cases.items()]
    assert_rows(actual_df.select("url", "problem", "normal_url"), expected)


def test_post_links_publishes_valid_links_once_and_stores_raw_rejects(spark, tmp_path):
    forms = [
        ("example.com", ' "A"\u2003'),
        ("http://example.com/11", "B"),
        ("http://example.com/430", "C"),
        (" ", None),
        ("%zz", ""),
        (" example.com", "\n"),
    ]
    duplicated_df = submissions(spark, forms).union(submissions(spark, forms))
    topic = FolderTopic(f"{tmp_path}/posts")
    for _ in range(2):
        board.post_links(duplicated_df, topic, f"{tmp_path}/rejected")

    published_posts = [
        json.loads(payload)
        for (payload,) in collect_rows(topic.read(spark).select("payload"))
    ]
    assert sorted(published_posts, key=lambda post: post["Title"]) == [
        {"ID": 35292, "URL": "http://example.com", "Title": '"A"'},
        {"ID": 34607, "URL": "http://example.com/11", "Title": "B"},
        {"ID": 34607, "URL": "http://example.com/430", "Title": "C"},
    ]
    rejected_df = BatchTable(spark, f"{tmp_path}/rejected", board.REJECTED_POST).read()
    reasons = ("empty url", "invalid url", "empty title")
    expected = [(*form, reason) for form, reason in zip(forms[3:], reasons)]
    assert_rows(rejected_df.select("url", "title", "reject_reason"), expected)


def test_post_votes_accepts_only_strict_int64_ids(spark, tmp_path):
    valid_ids = {
        "12": 12,
        "+12": 12,
        "0012": 12,
        "-3": -3,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid_ids = [None, "", " 12", "12\n", "1.0", "1_0", "１２", "+", str(2**63)]
    requests = [
        (i, timestamp_at(), id_text)
        for i, id_text in enumerate([*valid_ids, *invalid_ids])
    ]
    votes_df = make_df(spark, requests * 2, VOTE_SCHEMA)
    topic = FolderTopic(f"{tmp_path}/votes")
    for _ in range(2):
        board.post_votes(votes_df, topic, f"{tmp_path}/rejected")

    published_df = topic.read(spark).select("payload")
    assert_rows(
        published_df, [(b'{"ID":%d}' % link_id,) for link_id in valid_ids.values()]
    )
    rejected_df = BatchTable(spark, f"{tmp_path}/rejected", board.REJECTED_VOTE).read()
    assert_rows(
        rejected_df.select("id_text", "reject_reason"),
        [(id_text, "invalid id") for id_text in invalid_ids],
    )


def test_classifies_link_lists_as_ok_or_undecodable(spark):
    decodable = [
        b"{} ",
        b'{"Links":null}',
        b'{"Links":[]}',
        b'{"links":5}',
        b'{"Links":[null]}',
    ]
    undecodable = [
        None,
        b"",
        b"null",
        b"[]",
        b'{"Links": []}x',
        b'{"Links":[{"ID":1}]},null],"closed":true}',
        b'{"Links": [{"ID": 1}',
        b'{"Links": ""}',
        b'{"Links": {"ID": 1}}',
        b'{"Links": [5]}',
        b'{"Links": [{"ID": "1"}]}',
        b'{"Links": [{"ID": 1.0}]}',
        b'{"Links": [{"ID": 9223372036854775808}]}',
        b'{"Links": [{"ID": 1}, {"Rank": true}]}',
        b'{"Links": [{"Points": NaN}]}',
        b'{"Links": [{"URL": 5}]}',
        b'{"Links": [{"Title": ["a"]}]}',
    ]
    decoded_df = responses.decode_responses(
        make_list_responses_df(spark, decodable + undecodable)
    )
    expected = [(body, "ok") for body in decodable]
    expected += [(body, "undecodable") for body in undecodable]
    assert_rows(decoded_df.select("body", "condition"), expected)


def test_ranks_links_by_position_and_records_rejected_lists(spark, tmp_path):
    complete_link = {"ID": 5, "Rank": 9, "Points": 1, "URL": "a", "Title": "É"}
    input_links = [complete_link, {"Points": 8, "URL": None}, None]
    responses_df = make_list_responses_df(
        spark, [json.dumps({"Links": input_links}).encode(), b"<html>"]
    )
    error_rows = [
        (2, timestamp_at(), "db", "/", 500, b"{}"),
        (3, timestamp_at(), "db", "/vote", 500, b""),
    ]

    ranked_df = board.rank_link_lists(
        responses_df.union(make_df(spark, error_rows, RESPONSE_SCHEMA)), str(tmp_path)
    )
    assert_rows(
        ranked_df.drop("response_id", "received_at"),
        [
            (1, 5, 1, "a", "É", "1 point"),
            (2, 0, 8, "", "", "8 points"),
            (3, 0, 0, "", "", "0 points"),
        ],
    )
    rejected_df = BatchTable(spark, str(tmp_path), board.REJECTED_LIST).read()
    assert_rows(
        rejected_df.select("response_id", "reason"), [(1, "undecodable"), (2, "failed")]
    )
