"""Tokenization rules, document keys and result joins shared by all corpus operators."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    translate,
    xxhash64,
    zeroifnull,
)

from ordermill.plans.joins import join_lookup

# Words are delimited by ASCII whitespace, matching `bytes.split`.
WORD = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY = pa.struct([("id", pa.int64()), ("text_hash", pa.int64())])


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD))).cast("long")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def utf8_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite document key that sorts by integer id, nulls first.

    Rows with the same id and text share a key. Different texts with the same id sort by text hash.
    """
    return struct(
        col(id_column).cast("long").alias("id"),
        xxhash64(text_column).alias("text_hash"),
    )


def keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the document key as `doc` and the UTF-8 bytes as `text`."""
    return docs.select(
        document_key(id_column, text_column).alias("doc"),
        utf8_bytes(text_column).alias("text"),
    )


def left_join_results(
    df: DataFrame, join_key: Column, results: DataFrame, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Left join `results` to `df`. The first column of `results` must be a unique join key.

    Unmatched rows get nulls, and existing columns with the same name are replaced. For skewed
    keys, `spread_by` names the columns used to distribute a key's rows across tasks.
    """
    max_name_length = max(map(len, df.columns))
    key_name = "key".rjust(max_name_length + 3, "_")
    values_name = "values".rjust(max_name_length + 6, "_")
    result_key, *value_columns = results.columns
    lookup = results.select(
        col(result_key).alias(key_name), struct(*value_columns).alias(values_name)
    )
    if spread_by:
        wrapped = df.select(struct("*").alias("row"), join_key.alias(key_name))
        row_id_columns = [f"row.{name}" for name in spread_by]
        joined = join_lookup(wrapped, lookup, key_name, row_id_columns, "left").select(
            "row.*", values_name
        )
    else:
        # Compute the key before the join so that text needed only for the key isn't shuffled.
        joined = (
            df.withColumn(key_name, join_key)
            .join(lookup, key_name, "left")
            .drop(key_name)
        )
    return joined.withColumns(
        {name: col(values_name)[name] for name in value_columns}
    ).drop(values_name)
