"""Small edge-case versions of all input tables, covering ties, nulls, boundary values and hot keys.

All rows, including the malformed text, are synthetic test data.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from ordermill.schemas import INPUT_TABLE_SCHEMAS
from tests.builders import make_arrow_table, timestamp_at, make_order_payload

MICROSECOND = timedelta(microseconds=1)
# The link ID of http://example.com.
HOT_LINK_ID = "35292"


def write_edge_case_tables(folder, seed=7):
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        rows = _BUILDERS[name](random.Random(f"{seed} {name}"))
        pq.write_table(make_arrow_table(rows, schema), folder / f"{name}.parquet")


def write_empty_tables(folder):
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        pq.write_table(make_arrow_table([], schema), folder / f"{name}.parquet")


def _choose_skewed(rng, hot_value, other_values):
    """Return `hot_value` with probability 1/3, otherwise a random choice from `other_values`."""
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _maybe_edge_case(rng, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.15 else default


def _jitter_timestamp(rng, timestamp):
    """Randomly shift the timestamp by -1, 0 or 1 microseconds to exercise boundary conditions."""
    return timestamp + rng.choice([-1, 0, 0, 1]) * MICROSECOND


def _random_customer_id(rng):
    number = _choose_skewed(rng, 1, range(2, 40))
    format_variants = (
        f"{number}.0",
        f"00{number}",
        f"\t{number}.9 ",
        f"-{number}",
        ".5",
    )
    return _maybe_edge_case(
        rng, str(number), *format_variants, "guest", "", "1e2", "9" * 20, None
    )


def _random_amount(rng):
    # Multiples of 0.25 sum without floating-point error, so equal sums are exact ties.
    return rng.randrange(-8, 60) / 4


def _build_order_messages(rng):
    rows = []
    offsets = {0: 2**32 - 90, 1: 4000, 2: 2**36 - 30}
    for _ in range(500):
        partition = _choose_skewed(rng, 0, [0, 1, 2])
        offsets[partition] += _maybe_edge_case(rng, 1, 2, 50)
        sent_at = timestamp_at(
            days=rng.choice([0, 1, 4]), minutes=15 * rng.randrange(-4, 20)
        )
        delay = timedelta(
            seconds=rng.choice([0, 0, 60, 1800, 3600, 86400, -(10**9), 2 * 10**9])
        )
        payload = make_order_payload(
            order_id=_maybe_edge_case(
                rng, _choose_skewed(rng, 5, range(100, 220)), None, "", "É-1", " 5"
            ),
            created_at=_maybe_edge_case(
                rng,
                _jitter_timestamp(rng, sent_at - delay),
                "2025-03-02",
                "2025-02-30",
                None,
            ),
            product_id=_maybe_edge_case(rng, 1, "old-2", "", None),
            quantity=_maybe_edge_case(rng, 1, "2.9", "1e2", True, 3 * 10**9),
            total=_maybe_edge_case(
                rng, _random_amount(rng), math.nan, None, "12,50", " 1e1 ", "", 0
            ),
            customer_id=_random_customer_id(rng),
        )
        malformed_payloads = (
            None,
            b"",
            b"{}",
            b"\xff\xfe",
            payload[:-9],
            b"[" + payload + b"]",
        )
        extra_field_payload = payload[:-1] + b', "Total": {"total": 1}}'
        duplicate_payload = make_order_payload(order_id=5, customer_id=1)
        payload = _choose_skewed(
            rng,
            duplicate_payload,
            [_maybe_edge_case(rng, payload, extra_field_payload, *malformed_payloads)],
        )
        rows.append((partition, offsets[partition], sent_at, payload))
    edge_case_orders = [
        (900, 1e30, 50),
        (900, 0.25, 50),
        (901, "NaN", 51),
        (902, None, 52),
        (903, 1, 53),
    ]
    for offset, (order_id, total, customer_id) in enumerate(
        [*edge_case_orders, (903, 2, "guest")]
    ):
        payload = make_order_payload(
            order_id=order_id, total=total, customer_id=customer_id
        )
        rows.append((3, offset, timestamp_at(days=4 * (offset % 2)), payload))
    rows.append((4, 0, timestamp_at(days=2), None))
    return rows


def _stored_orders(rng):
    rows = []
    for order_id in range(150, 750):
        created_at = _jitter_timestamp(
            rng, timestamp_at(days=-rng.choice([0, 1, 6, 7, 28, 59, 90, 151, 200, 300]))
        )
        outlier_timestamps = (
            datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
            datetime(2099, 1, 1, tzinfo=UTC),
        )
        subtotal = _random_amount(rng)
        rows.append(
            (
                _maybe_edge_case(rng, str(order_id), f'É"{order_id}', f"W,{order_id}"),
                _maybe_edge_case(rng, created_at, None, *outlier_timestamps),
                _maybe_edge_case(
                    rng, str(_choose_skewed(rng, 1, range(2, 30))), None, ""
                ),
                _maybe_edge_case(rng, 1, -2, None, 2**31 - 1),
                _maybe_edge_case(rng, subtotal, None, math.inf),
                _maybe_edge_case(rng, None, 0.01, 0.02, math.nan),
                _maybe_edge_case(
                    rng, subtotal + 1, None, math.nan, -math.inf, 900.0, -900.0
                ),
                _maybe_edge_case(rng, 1.0, None, math.nan),
                _random_customer_id(rng),
            )
        )
    tied_rows = [
        (f"tie-{n}", timestamp_at(), "2", 1, 1.0, None, 2.0, 1.0, str(n))
        for n in range(60, 90)
    ]
    return rows + tied_rows


def _build_shop_customers(rng):
    rows = [
        (
            _random_customer_id(rng),
            rng.choice(["Ann", "Éa", None]),
            rng.choice(["Search", "search", "Search ", "Émail", "", None]),
            rng.choice(["TX", "CA", None]),
            rng.choice([timestamp_at(days=-400), timestamp_at(days=-500), None]),
        )
        for _ in range(60)
    ]
    unique_source_rows = [
        (str(number), "Solo", f"Only {number}", "NY", None) for number in range(50, 55)
    ]
    return rows + rows[:5] + unique_source_rows


def _products(rng):
    texts = [
        " padded ",
        'a "b", c',
        "two\nlines",
        "cr\r\nlf\r",
        "back\\",
        '""',
        "#",
        "新",
        "",
        None,
    ]
    return [
        (
            str(product_id),
            _maybe_edge_case(rng, "Tools", None, "tools"),
            _maybe_edge_case(rng, timestamp_at(microseconds=product_id), None),
            _maybe_edge_case(rng, f"{product_id:013}", None),
            _maybe_edge_case(rng, product_id / 7, None, math.nan, math.inf, -math.inf),
            _maybe_edge_case(rng, 0.0, 1e-300),
            texts[product_id % len(texts)],
            rng.choice(texts),
        )
        for product_id in range(1, 26)
    ]


def _build_csv_lines(rng, header, make_fields):
    rows = []
    for file_name in ("b.csv", "a.csv", "É.csv"):
        rows.append((file_name, 1, "\ufeff" + header))
        for line_no in range(2, 50):
            line = ",".join(make_fields())
            malformed_lines = ("", " ", f"{line},", f'{line[:9]},"x')
            rows.append(
                (file_name, line_no, _maybe_edge_case(rng, line, *malformed_lines))
            )
    return rows


def _build_order_file_lines(rng):
    def make_fields():
        order_id = _maybe_edge_case(
            rng, str(_choose_skewed(rng, 6, range(190, 260))), "", '""', '"W""1"'
        )
        total = _maybe_edge_case(rng, "4.50", '"1,204.50"', " 3 ", "NaN", "back\\slash")
        return [
            order_id,
            "2025-03-01",
            "",
            "1",
            "2.0",
            "4",
            "0.5",
            total,
            _random_customer_id(rng) or "",
        ]

    header = "order_id,created_at,discount,product_id,quantity,subtotal,tax,total,customer_id"
    return _build_csv_lines(rng, header, make_fields)


def _build_customer_file_lines(rng):
    def make_fields():
        name = rng.choice(["Ann", '"Lee, ""Bo"""', " É ", ""])
        customer_id = _maybe_edge_case(
            rng, str(_choose_skewed(rng, 1, range(25, 48))), "", "guest", "030.5"
        )
        created_at = rng.choice(
            ["2024-01-31", "2024-01-31 10:00:00", "2024-01-31T10:00:00-08:00", "x"]
        )
        return [
            customer_id,
            name,
            rng.choice(["Search", "Kiosk", ""]),
            rng.choice(["TX", ""]),
            created_at,
        ]

    return _build_csv_lines(
        rng, "customer_id,full_name,source,state,created_at", make_fields
    )


def _with_duplicates(rng, rows):
    rows_with_duplicates = rows + rng.sample(rows, 10) + rows[:1] * (len(rows) // 2)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _random_request_time(rng):
    return _jitter_timestamp(rng, timestamp_at(minutes=20 * rng.randrange(-6, 12)))


def _build_link_submissions(rng):
    colliding_urls = ["http://example.com/11", "ftp://example.com/430"]
    edge_case_urls = [
        None,
        " \u2003",
        "a b:c",
        "http://h:x/",
        "x/%zz",
        "mailto:é",
        "\xa0//é.test/a b?c d#e f",
    ]
    urls = [
        *colliding_urls,
        *edge_case_urls,
        *(f"HTTPS://site.test/{number}" for number in range(8)),
    ]
    titles = ["A", ' "B" \\ 新\n', "C", "D", "\u3000", None]
    rows = [
        (
            request_id,
            _random_request_time(rng),
            _choose_skewed(rng, "example.com", urls),
            rng.choice(titles),
        )
        for request_id in range(120)
    ]
    return _with_duplicates(rng, rows)


def _build_link_votes(rng):
    link_ids = [
        "34607",
        "+034607",
        "7",
        "-3",
        " 7",
        "7\n",
        "1.0",
        "１２",
        str(2**63),
        str(-(2**63)),
        None,
    ]
    rows = [
        (
            request_id,
            _random_request_time(rng),
            _choose_skewed(rng, HOT_LINK_ID, link_ids),
        )
        for request_id in range(1, 200)
    ]
    return _with_duplicates(rng, [(0, timestamp_at(), HOT_LINK_ID), *rows])


def _build_backend_responses(rng):
    def make_link():
        url = _choose_skewed(
            rng, "http://hot.test", [f"http://{number}.test" for number in range(9)]
        )
        valid_link = {
            "ID": 3,
            "Rank": 9,
            "Points": rng.randrange(-1, 4),
            "URL": url,
            "Title": "É",
        }
        return _maybe_edge_case(
            rng,
            valid_link,
            {},
            None,
            valid_link | {"URL": None},
            valid_link | {"id": "x"},
        )

    wrong_type_documents = [
        {"Links": [{"ID": "3"}]},
        {"Links": [{"Title": 3}]},
        {"Links": {}},
        [],
        "text",
    ]
    rows = []
    for number in range(150):
        document = {"Links": [make_link() for _ in range(rng.randrange(5))]}
        body = json.dumps(
            _maybe_edge_case(rng, document, {}, {"Links": None}, *wrong_type_documents)
        ).encode()
        rows.append(
            (
                number,
                timestamp_at(hours=12 * rng.randrange(4)),
                rng.choice(["db-1", "DB-1"]),
                _maybe_edge_case(rng, "/", "/post"),
                _maybe_edge_case(rng, 200, None, 199, 299, 300, 500, 500),
                _maybe_edge_case(
                    rng, body, None, b"", body[:-1], b"\xff" + "é".encode() * 600
                ),
            )
        )
    return [
        *rows,
        (150, timestamp_at(), "db-1", "/vote", 503, b"\xff" + "é".encode() * 600),
    ]


def _build_access_log_lines(rng):
    rows = []
    for line_no in range(1, 400):
        minute = _choose_skewed(
            rng, 0, [-7, -2, -1, 1, 2, 7, 12, 13, 30, 59, 60, 61, 200]
        )
        timestamp = _jitter_timestamp(
            rng, timestamp_at(minutes=minute, seconds=rng.choice([0, 0, 30]))
        )
        line = (
            f"{timestamp.isoformat()} level=info method={_maybe_edge_case(rng, 'GET', 'get', 'a=b')}"
            f" url={_maybe_edge_case(rng, '/', '/?a=1?', '/é', '?x')}"
            f" status={rng.choice([200, 200, 302, 499, 500])}"
            f" duration={_choose_skewed(rng, 7, [*range(90), '007', 10**12 - 1])}ms"
        )
        malformed_lines = (
            "",
            line[:-1],
            line + line,
            line + "\n",
            "2025-02-30" + line[10:],
        )
        line = _maybe_edge_case(
            rng, line, line.replace("+00:00", "-00:30"), *malformed_lines
        )
        rows.append(
            (
                rng.choice(["web-0", "web-0", "web-1", f"web-{line_no % 9}"]),
                line_no,
                line,
            )
        )
    return rows


def _build_app_log_lines(rng):
    lines = [
        'level=error msg="invalid id" err=EOF',
        "level=ERROR msg=first msg=timeout status=503",
        'msg="a \\"b\\" \\\\n\\n\\t\\q level=error" level=info status=5030',
        'level="error" url=http://a.test/?b=c body= status="404"',
        "level=error msg=",
        "level=error  msg=two",
        'level=error msg="cut',
        "\t/src/handler:12 +0x1f",
        "",
    ]
    return [
        (
            f"board-{rng.randrange(3)}",
            line_no,
            _choose_skewed(rng, lines[0], lines),
            _random_request_time(rng),
        )
        for line_no in range(1, 150)
    ]


_BUILDERS = {
    "order_messages": _build_order_messages,
    "order_file_lines": _build_order_file_lines,
    "stored_orders": _stored_orders,
    "shop_customers": _build_shop_customers,
    "customer_file_lines": _build_customer_file_lines,
    "products": _products,
    "link_submissions": _build_link_submissions,
    "link_votes": _build_link_votes,
    "backend_responses": _build_backend_responses,
    "access_log_lines": _build_access_log_lines,
    "app_log_lines": _build_app_log_lines,
    "release_log_lines": _build_app_log_lines,
}
