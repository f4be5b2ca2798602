"""Column lists and table schemas shared across jobs."""

# Fields of an order message or order file, in serialization order.
WIRE_FIELDS = (
    "order_id",
    "created_at",
    "discount",
    "product_id",
    "quantity",
    "subtotal",
    "tax",
    "total",
    "customer_id",
)
AMOUNT_FIELDS = ("subtotal", "discount", "total", "tax")

# Column types of a parsed order in the order store.
ORDER_TYPES = {
    "order_id": "string",
    "created_at": "timestamp",
    "product_id": "string",
    "quantity": "int",
    "subtotal": "double",
    "discount": "double",
    "total": "double",
    "tax": "double",
    "customer_id": "string",
}
ORDER_COLUMNS = tuple(ORDER_TYPES)
ORDER_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ORDER_TYPES.items()
)

# MESSAGE_POSITION_COLUMNS uniquely identify a message. ARRIVAL_COLUMNS define arrival order.
MESSAGE_POSITION_COLUMNS = ("msg_partition", "msg_offset")
ARRIVAL_COLUMNS = ("msg_time", *MESSAGE_POSITION_COLUMNS)
ENVELOPE_SCHEMA = "msg_partition bigint, msg_offset bigint, msg_time timestamp"
MESSAGE_SCHEMA = f"{ENVELOPE_SCHEMA}, payload binary"
RECEIVED_ORDER_SCHEMA = f"{ENVELOPE_SCHEMA}, {ORDER_SCHEMA}"

# Sales are reported by the customer's acquisition source and state.
SALES_GROUP_COLUMNS = ("source", "state")
SALES_TOTAL_SCHEMA = "source string, state string, total_sum_amount double"

CUSTOMER_FILE_FIELDS = ("customer_id", "full_name", "source", "state", "created_at")
CUSTOMER_DETAIL_COLUMNS = ("full_name", "source", "state", "created_at")
_CUSTOMER_DETAIL_SCHEMA = (
    "full_name string, source string, state string, created_at timestamp"
)
# A customer record is one row of a source file. Several records can share a customer number.
CUSTOMER_RECORD_SCHEMA = f"customer_id string, {_CUSTOMER_DETAIL_SCHEMA}"
CUSTOMER_SCHEMA = f"customer_number bigint, {_CUSTOMER_DETAIL_SCHEMA}"

PRODUCT_SCHEMA = (
    "product_id string, category string, created_at timestamp, ean string, "
    "price double, rating double, title string, vendor string"
)

# LINE_POSITION_COLUMNS uniquely identify a line of a text file.
LINE_POSITION_COLUMNS = ("file_name", "line_no")
LINE_SCHEMA = "file_name string, line_no bigint, line string"
TIMESTAMPED_LINE_SCHEMA = f"{LINE_SCHEMA}, logged_at timestamp"

SUBMISSION_SCHEMA = "request_id bigint, received_at timestamp, url string, title string"
VOTE_SCHEMA = "request_id bigint, received_at timestamp, id_text string"
RESPONSE_SCHEMA = (
    "response_id bigint, received_at timestamp, backend string, route string, status int, "
    "body binary"
)

INPUT_TABLE_SCHEMAS = {
    "order_messages": MESSAGE_SCHEMA,
    "order_file_lines": LINE_SCHEMA,
    "stored_orders": ORDER_SCHEMA,
    "shop_customers": CUSTOMER_RECORD_SCHEMA,
    "customer_file_lines": LINE_SCHEMA,
    "products": PRODUCT_SCHEMA,
    "link_submissions": SUBMISSION_SCHEMA,
    "link_votes": VOTE_SCHEMA,
    "backend_responses": RESPONSE_SCHEMA,
    "access_log_lines": LINE_SCHEMA,
    "app_log_lines": TIMESTAMPED_LINE_SCHEMA,
    "release_log_lines": TIMESTAMPED_LINE_SCHEMA,
}
