"""Tests for order message parsing, casting, validation and encoding. Bad payloads are synthetic."""

import json
import math
from datetime import UTC, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ordermill.functions.numbers import parse_amount, parse_truncated_integer
from ordermill.functions.times import parse_timestamp
from ordermill.operators import orders
from ordermill.operators.order_history import find_redelivered_orders
from ordermill.operators.reconciliation import reconcile_daily_sales
from ordermill.operators.sales_reports import get_top_products
from ordermill.schemas import ORDER_SCHEMA, ORDER_COLUMNS, WIRE_FIELDS
from tests.builders import (
    timestamp_at,
    customers,
    evaluate_expression,
    make_df,
    messages,
    make_order_payload,
)
from tests.comparison import assert_rows, collect_rows


def parse_payloads(spark, payloads, *columns):
    parsed_df = orders.parse_order_json(messages(spark, payloads))
    return collect_rows(parsed_df.orderBy("msg_offset").select(*columns))


def test_is_object_requires_single_well_formed_json_object(spark):
    invalid_payloads = [
        None,
        b"",
        b" ",
        b"oops",
        b"null",
        b"7",
        b"\xff\xfe",
        b'[{"order_id": 1}]',
        b'{"order_id": 1',
        b'{"order_id": 1, "total": ',
        b'{"order_id": 1,}',
        b'{"order_id": 1} x',
        b'{"order_id": 1}}',
        b'{"order_id": 1}]}',
        b'{"order_id":1,"total":5},null],"x":[1',
        b'{}],"items":[{"frame_mark":"x"},{"order_id":1}',
        b'{},{":1}',
        b'{"order_id": 1}{"order_id": 2}',
        b'{"order_id": 1},{"order_id": 2}',
        b"{'order_id': 1}",
        b'{"order_id": 007}',
        b'{"order_id": 1, "total": Infinity}',
        b'{"order_id": "a\tb"}',
        make_order_payload() + b"x",
    ]
    assert set(parse_payloads(spark, invalid_payloads, "is_object", *WIRE_FIELDS)) == {
        (False, *[None] * 9)
    }
    valid_payloads = [
        b"{}",
        b' \n{"a": [NaN]}\r\n',
        b'{"fault": "x", "frame_mark": 1}',
        make_order_payload(),
    ]
    assert set(parse_payloads(spark, valid_payloads, "is_object")) == {(True,)}


def test_parsed_field_text_is_independent_of_json_layout(spark):
    cases = {
        b"7.0": "7.0",
        b"1.50": "1.50",
        b"12345678.0": "12345678.0",
        b"0.00001": "0.00001",
        b"1e2": "1e2",
        b"true": "true",
        b"null": None,
        b"NaN": None,
        b'"NaN"': "NaN",
        b'"null"': "null",
        rb'"\"NaN\""': '"NaN"',
        rb'"\"total\": NaN, \"tax\": 1"': '"total": NaN, "tax": 1',
        b'""': "",
        b'" {a}: "': " {a}: ",
        b'"1,5"': "1,5",
        rb'"\u00e9\n"': "é\n",
        b'"a\xffb"': "a\ufffdb",
        b'{"a": [1, 2]}': '{"a":[1,2]}',
        b'{"total": 2, "k": 3}': '{"total":2,"k":3}',
        b'[{"tax": 1.5}]': '[{"tax":1.5}]',
    }
    template = make_order_payload(order_id="?", customer_id="?")
    alternate_layout = b'{ "customer_id" :"?" ,"order_id":\n"?"}'
    for layout in (template, template.replace(b" ", b""), alternate_layout):
        payloads = [layout.replace(b'"?"', raw_value) for raw_value in cases]
        actual = parse_payloads(spark, payloads, "order_id", "customer_id")
        assert actual == [(text, text) for text in cases.values()]


def test_field_names_match_exactly_and_duplicate_keys_use_last_value(spark):
    payloads = [
        b'{"Total": 1, "gift": {"total": 2}}',
        b'{"total": 1, "total": 2}',
        b'{"total": 1, "total": NaN}',
        rb'{"\u0074otal": 3}',
    ]
    assert parse_payloads(spark, payloads, "total") == [
        (None,),
        ("2",),
        (None,),
        ("3",),
    ]
    field_names_df = orders.with_field_names(
        messages(spark, [*payloads, b"{}", b"[]", make_order_payload()])
    )
    names = [
        row[0]
        for row in collect_rows(
            field_names_df.orderBy("msg_offset").select("field_names")
        )
    ]
    assert names == [["Total", "gift"], *[["total"]] * 3, [], None, list(WIRE_FIELDS)]


def parse_with_python(payload):
    def parse_constant(name):
        if name != "NaN":
            raise ValueError(name)

    try:
        text = payload.decode(errors="replace")
        value = json.loads(
            text, parse_int=str, parse_float=str, parse_constant=parse_constant
        )
    except ValueError:
        value = None
    if not isinstance(value, dict):
        return (False, *[None] * 9)
    return (True, *map(value.get, WIRE_FIELDS))


@st.composite
def corrupted_payloads(draw):
    value_strategy = (
        st.none() | st.integers() | st.floats() | st.text('aN0 ,:"\\{}é', max_size=5)
    )
    overrides = draw(
        st.dictionaries(st.sampled_from(WIRE_FIELDS), value_strategy, max_size=2)
    )
    payload = make_order_payload(**overrides)
    position = draw(st.integers(0, len(payload)))
    inserted = draw(
        st.sampled_from([b"", b"", b" ", b'"', b",", b"}", b"0", b"\\", b"\xff"])
    )
    return payload[:position] + inserted + payload[position + draw(st.integers(0, 1)) :]


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(payloads=st.lists(corrupted_payloads(), min_size=80, max_size=80))
def test_parsing_matches_python_json_module(spark, payloads):
    expected = list(map(parse_with_python, payloads))
    assert parse_payloads(spark, payloads, "is_object", *WIRE_FIELDS) == expected


def test_parse_truncated_integer(spark):
    cases = {
        **dict.fromkeys(["7", "7.0", "007", "7.9", "7.", "+7", "\t\v 7 \r\n"], 7),
        **dict.fromkeys([".5", "-.5", " +.9", "-0"], 0),
        **dict.fromkeys(["", ".", "-", "1e2", "7 7", "7.."], None),
        **dict.fromkeys(["\xa07", "\x017", "７", "x", None], None),
        "-2.9": -2,
        "0" * 30 + "1": 1,
        f"{2**63 - 1}.9": 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
    }
    assert evaluate_expression(spark, parse_truncated_integer, cases) == list(
        cases.values()
    )
    as_int = evaluate_expression(
        spark,
        lambda text: parse_truncated_integer(text, "int"),
        ["2147483647", "2147483648"],
    )
    assert as_int == [2**31 - 1, None]


def test_parse_amount(spark):
    cases = {
        **dict.fromkeys(["12.5", " +12.50\n", "1.25e1", "125E-1", ".125e+2"], 12.5),
        **dict.fromkeys(
            ["12,50", "$5", "", "5d", "5f", "0x1p2", "inf", "nan", "1e", None], None
        ),
        "-5.": -5.0,
        "Infinity": math.inf,
        " -Infinity ": -math.inf,
    }
    *actual, nan_result = evaluate_expression(spark, parse_amount, [*cases, "NaN"])
    assert actual == list(cases.values())
    assert math.isnan(nan_result)


def test_parse_timestamp(spark):
    out_of_range = [
        "2025-02-29",
        "0000-01-01",
        "2025-03-01T24:00:00",
        "2025-03-01T10:00:60",
    ]
    malformed = [
        "2025-3-1",
        "2025",
        "2025-03-01T10:00",
        "2025-03-01Z",
        "03/01/2025",
        "now",
        "",
    ]
    cases = {
        " 2025-03-01\t": timestamp_at(),
        "2025-03-01 10:00:00": timestamp_at(hours=10),
        "2025-03-01T10:00:00Z\n": timestamp_at(hours=10),
        "2025-03-01T10:00:00.250+05:30": timestamp_at(
            hours=4, minutes=30, milliseconds=250
        ),
        "2025-02-28T20:00:00-04:00": timestamp_at(),
        "2025-03-01T00:00:00.1234569999999": timestamp_at(microseconds=123456),
        "1500-02-28": datetime(1500, 2, 28, tzinfo=UTC),
        **dict.fromkeys([*out_of_range, *malformed, None], None),
    }
    assert evaluate_expression(spark, parse_timestamp, cases) == list(cases.values())


def test_dead_letter_reason_is_first_failed_validation(spark):
    cases = [
        (None, "empty payload"),
        (b"", "empty payload"),
        (b" ", "not an object"),
        (make_order_payload(order_id="", created_at="x"), "missing order_id"),
        (make_order_payload(created_at="x", quantity="x"), "bad created_at"),
        (make_order_payload(quantity="x", total="x"), "bad quantity"),
        (make_order_payload(total="NaN", customer_id="x"), "bad total"),
        (make_order_payload(total=None), "bad total"),
        (make_order_payload(customer_id="guest"), "bad customer_id"),
        (make_order_payload(total=-1, quantity=-1, tax="x", product_id=None), None),
    ]
    typed_df = orders.type_orders(messages(spark, [payload for payload, _ in cases]))
    assert_rows(
        orders.with_dead_letter_reason(typed_df).select("payload", "reason"), cases
    )


def test_orders_round_trip_through_json_except_non_finite_amounts(spark):
    typical = (
        "1",
        timestamp_at(microseconds=1),
        "14",
        -2,
        1 / 3,
        None,
        1e22,
        1e-9,
        " 007 ",
    )
    edge_case = (
        'a"\\,\n新',
        datetime(1500, 1, 1, tzinfo=UTC),
        "",
        None,
        0.0,
        0.0,
        0.0,
        0.0,
        "NaN",
    )
    non_finite = ("3", None, None, 0, math.nan, math.inf, -math.inf, 1.0, None)
    encoded_df = orders.encode_orders(
        make_df(spark, [typical, edge_case, non_finite], ORDER_SCHEMA)
    )

    for (payload,) in collect_rows(encoded_df.select("payload")):
        assert tuple(json.loads(payload)) == WIRE_FIELDS
    typed_df = orders.type_orders(encoded_df.select(col("payload").cast("binary")))
    nullified = ("3", None, None, 0, None, None, None, 1.0, None)
    assert_rows(typed_df.select(*ORDER_COLUMNS), [typical, edge_case, nullified])


def test_very_large_correction_preserves_superseded_amount_precision(spark):
    typed_df = orders.type_orders(
        messages(spark, [make_order_payload(total=n) for n in (2e15, 1e40)])
    )
    assert collect_rows(find_redelivered_orders(typed_df).select("excess_amount")) == [
        (2e15,)
    ]
    daily_df = reconcile_daily_sales(typed_df, customers(spark, ("7", "A", None)))
    assert collect_rows(daily_df.select("superseded_amount", "stored_amount")) == [
        (2e15, 1e40)
    ]


def test_category_share_is_null_when_net_sales_are_zero(spark):
    sales = list(zip("abc", (0.1, 0.2, -0.3), (1, 1, -1)))
    orders_df = make_df(spark, sales, "product_id string, total double, quantity int")
    products_df = orders_df.selectExpr(
        "product_id", "'toys' AS category", "'' AS title"
    )
    assert (
        collect_rows(get_top_products(orders_df, products_df).select("category_share"))
        == [(None,)] * 3
    )
