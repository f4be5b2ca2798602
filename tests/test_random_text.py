"""Fuzz tests comparing text parsing with the reference SQL on thousands of random strings."""

import random

import pytest

from ordermill.queries import sql
from ordermill.queries.index import discover_queries
from ordermill.schemas import INPUT_TABLE_SCHEMAS
from tests.builders import timestamp_at, append_parquet_file, make_order_payload
from tests.comparison import assert_matches_sql

URL = ["http:", "HTTPS:", "//", "a.test", "%41", "80", *'//::??##%@[] aé🚀"+\t\n\u3000']
LOGFMT_FRAGMENTS = ["msg=", " level=", " status=", '"', '" ', "503", *"\\\\ =nrté\n"]
CSV_CELLS = [
    "",
    "",
    "7",
    " 07.5",
    "é",
    '""',
    '"a,b"',
    '"a""b"',
    '"',
    'a"',
    '"a"b',
    "2025-03-01",
]
NUMBER_FRAGMENTS = ["NaN", "Infinity", "9" * 9, *"0012..--+eE ,\t"]
TEXT_FRAGMENTS = ["null", "\r\n", *'a ,"\\\n\r\t#é🚀\ufeff']


def generate_random_string(rng, fragments, max_fragments=8):
    return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))


def generate_submission(rng, number):
    return number, timestamp_at(), generate_random_string(rng, URL), "title"


def generate_app_log_line(rng, number):
    line = rng.choice(['msg="{}"', "msg={}", "{}"]).format(
        generate_random_string(rng, LOGFMT_FRAGMENTS)
    )
    return "a.log", number, line, timestamp_at()


def generate_customer_line(rng, number):
    return (
        "a.csv",
        number,
        ",".join(rng.choices(CSV_CELLS, k=rng.choice([4, 5, 5, 5, 6]))),
    )


def generate_order_message(rng, number):
    fields = {
        name: generate_random_string(rng, NUMBER_FRAGMENTS, 5)
        for name in ("quantity", "total")
    }
    return (
        0,
        number,
        timestamp_at(),
        make_order_payload(
            **fields, order_id=generate_random_string(rng, TEXT_FRAGMENTS)
        ),
    )


def generate_product(rng, number):
    texts = [generate_random_string(rng, TEXT_FRAGMENTS, 4) for _ in range(5)]
    return (
        f"{texts[0]}{number}",
        texts[1],
        timestamp_at(),
        texts[2],
        rng.random(),
        None,
        *texts[3:],
    )


@pytest.mark.parametrize(
    ("query", "statement", "table", "make_row"),
    [
        ("normalize_link_urls", "normal_urls", "link_submissions", generate_submission),
        ("ingest_app_logs", "app_events", "app_log_lines", generate_app_log_line),
        (
            "source_customers_csv",
            "customer_exports",
            "customer_file_lines",
            generate_customer_line,
        ),
        ("type_orders", "typed_orders", "order_messages", generate_order_message),
        ("source_products_csv", "catalogue", "products", generate_product),
    ],
)
def test_query_matches_sql_on_random_text(
    spark, tmp_path, query, statement, table, make_row
):
    rng = random.Random(5)
    rows = [make_row(rng, number) for number in range(5000)]
    append_parquet_file(tmp_path / f"{table}.parquet", rows, INPUT_TABLE_SCHEMAS[table])
    result_df = discover_queries()[query](spark, str(tmp_path))
    assert_matches_sql(result_df, sql.load_statement(statement), str(tmp_path))
