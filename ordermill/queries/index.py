"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermill.queries import (
    link_board,
    master_data,
    order_audits,
    order_feed,
    predictions,
    sales_reports,
    sales_totals,
    server_logs,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    order_feed,
    master_data,
    sales_totals,
    order_audits,
    sales_reports,
    predictions,
    link_board,
    server_logs,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
