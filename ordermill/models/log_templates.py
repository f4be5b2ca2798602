"""Mine message templates from the link board's logs.

Words with a digit or a slash (ids, timings, URLs) are always masked. Other variables are inferred:
when many messages differ in only one position, that position is a variable. A second pass finds a
second such position. A template always keeps more fixed words than it has inferred variables, so
distinct errors that merely look alike are not merged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    col,
    concat_ws,
    expr,
    lit,
    lower,
    max_by,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)

from ordermill.functions.key_values import extract_keys
from ordermill.functions.times import DAY, micros_between
from ordermill.operators.app_logs import parse_app_logs
from ordermill.plans.joins import join_lookup
from ordermill.plans.reuse import materialize, with_columns_once

WILDCARD = "<*>"
_ERROR_SEPARATOR = "|"

# These keys make up the template. The values of all others are parameters.
_TEMPLATE_KEYS = ("level", "msg", "err")
_MASKED_WORD = r"(?<!\S)[^\s\d/]*+[\d/]\S*+"


def mine_templates(
    lines: DataFrame, min_variants: int = 5, new_within: int = DAY
) -> DataFrame:
    """Return one row per template, with its `line_count`, first and last time and `example` line.

    Every non-empty line belongs to exactly one template. A template `is_new` if it first appeared
    within `new_within` microseconds of the end of the logs.
    """
    words = col("words")
    templates = _merge_duplicate_templates(_masked_lines(lines))
    for min_fixed in (2, 3):
        templates = _merge_duplicate_templates(
            _mask_one_word(templates, min_variants, min_fixed)
        )

    logs_end = templates.agg(F.max("last_seen")).scalar()
    return templates.select(
        substring(_template_hash(), 1, 16).alias("template_id"),
        "level",
        array_join(words, " ").alias("template"),
        "parameters",
        "line_count",
        "first_seen",
        "last_seen",
        (micros_between("first_seen", logs_end) < new_within).alias("is_new"),
        "example",
    )


def _masked_lines(lines: DataFrame) -> DataFrame:
    """Mask and tokenise each non-empty line's message.

    A line that isn't key=value pairs, such as part of a stack trace, is used whole as the message.
    """
    events = parse_app_logs(lines.filter(col("line") != ""), _TEMPLATE_KEYS)
    is_valid, line = col("is_valid"), col("line")
    message = concat_ws(f" {_ERROR_SEPARATOR} ", "msg", nullif("err", lit("")))
    text = when(is_valid, message).otherwise(line)
    masked = regexp_replace(text, _MASKED_WORD, WILDCARD)
    parameter_keys = array_except(extract_keys(line), lit(list(_TEMPLATE_KEYS)))
    return events.select(
        when(is_valid, lower("level")).alias("level"),
        when(is_valid, array_join(sort_array(parameter_keys), " ")).alias("parameters"),
        regexp_extract_all(masked, lit(r"\S+"), 0).alias("words"),
        lit(1).alias("line_count"),
        col("logged_at").alias("first_seen"),
        col("logged_at").alias("last_seen"),
        line.alias("example"),
    )


def _merge_duplicate_templates(templates: DataFrame) -> DataFrame:
    return materialize(
        templates.groupBy("level", "parameters", "words").agg(
            F.sum("line_count").alias("line_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("example").alias("example"),
        )
    )


def _mask_one_word(
    templates: DataFrame, min_variants: int, min_fixed: int
) -> DataFrame:
    """Mask each template's most variable word, if at least `min_fixed` fixed words remain."""
    templates = templates.withColumn("shape", _template_hash())
    # Combine hashes with XOR so that any single word can be removed from the message hash.
    word_hashes = transform("words", lambda word, pos: xxhash64(pos, word))
    base_hash = xxhash64("level", "parameters", size("words"))
    message_hash = aggregate(word_hashes, base_hash, lambda acc, x: acc.bitwiseXOR(x))
    fixed_count = size(
        F.filter("words", lambda word: ~word.isin(WILDCARD, _ERROR_SEPARATOR))
    )
    positions = (
        with_columns_once(templates, whole=message_hash, fixed=fixed_count)
        .select("shape", "whole", "fixed", posexplode("words"))
        .filter(col("fixed") - (col("col") != WILDCARD).cast("int") >= min_fixed)
        .select("shape", "pos", expr("whole ^ xxhash64(pos, col) AS family"))
    )
    variant_counts = (
        positions.groupBy("family").count().filter(col("count") >= min_variants)
    )
    by_template = join_lookup(positions, variant_counts, "family", ["shape"]).groupBy(
        "shape"
    )
    variables = by_template.agg(max_by("pos", struct("count", "pos")).alias("variable"))
    masked = transform(
        "words",
        lambda word, pos: when(pos == col("variable"), WILDCARD).otherwise(word),
    )
    return templates.join(variables, "shape", "left").withColumn("words", masked)


def _template_hash() -> Column:
    return sha2(to_json(struct("level", "parameters", "words")), 256)
