"""Detect the license of every file in a directory tree, using only DataFrame functions.

Notices are matched to license templates by cosine similarity of sparse TF-IDF vectors over unigrams
and bigrams. A file without a notice inherits from the nearest enclosing directory's license file.
"""

import json
import math
import re
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    lead,
    lit,
    log,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ordermill.llm.documents import left_join_results
from ordermill.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from ordermill.llm.workspace import workspace
from ordermill.plans.joins import join_lookup
from ordermill.plans.reuse import materialize_as_table

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(\A|/)((un)?licen[cs]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser))?\z"
)
_TOKEN = r"[a-z]+|[0-9]+(?:\.[0-9]+)?"
# A paragraph ends at a blank line or a line containing only comment markers.
_PARAGRAPH_BREAK = r"\n[ \t\r#*/;-]*\n"
# Out-of-vocabulary terms get the same IDF as terms that occur in every template.
_MIN_IDF = 1.0
# Exceeds the largest increase that rounding can cause in a similarity score.
_ROUNDING_TOLERANCE = 1e-8

_TextPredicate = Callable[[Column], Column]


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    min_similarity: float = 0.7,
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Add `license`, its `similarity`, the source `license_path` and an `inherited` flag.

    Every paragraph and line is a candidate notice, regardless of position. So is every window of
    consecutive paragraphs with no more words between its first and last paragraph than the longest
    template has. A license file is also matched as a whole.

    Each notice matches its most similar template, provided it meets `min_similarity`. A file gets
    the license of the notice with the most matching text, with ties broken by template order. An
    unrecognized license file gets `NOASSERTION`, which is inherited like any other license. If a
    directory has several license files, they are ranked by highest similarity, then by path. Files
    with no detected or inherited license get nulls.

    Null text is treated as empty. A file with a null path is classified by its text alone. Rows
    with the same path and text get the same result. Empty input produces empty output, and other
    columns are preserved.
    """
    word_counts = [
        len(re.findall(_TOKEN, template.text.lower())) for template in templates
    ]
    if not word_counts or not all(word_counts):
        raise ValueError("give templates that each contain a word")
    may_match = _build_similarity_prefilter(templates, min_similarity)
    key = struct(
        col(path_column).alias("path"), xxhash64(text_column).alias("text_hash")
    )

    with workspace(files.sparkSession, "licenses") as store:
        texts = files.select(key.alias("file"), lower(text_column).alias("text"))
        texts = store(
            texts.withColumn("text", when(may_match(col("text")), col("text")))
        )
        matches = _best_matches(
            _candidate_notices(texts, max(word_counts), may_match),
            templates,
            min_similarity,
        )
        detected = texts.select("file").distinct().join(matches, "file", "left")
        fallback_license = when(_is_license_file(), UNRECOGNISED)
        detected = store(
            detected.withColumn("license", coalesce("license", fallback_license))
        )
        resolved = materialize_as_table(_with_inherited_licenses(detected), "licenses")
    return left_join_results(files, key, resolved)


def _is_license_file() -> Column:
    return col("file.path").rlike(_LICENSE_FILE_PATTERN)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return transform(array(value), func)[0]


def _unigrams_and_bigrams(text: Column) -> Column:
    """Tokenize text into word unigrams and bigrams."""

    def with_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    return _evaluate_once(regexp_extract_all(text, lit(_TOKEN), 0), with_bigrams)


def _build_similarity_prefilter(
    templates: Sequence[LicenseTemplate], min_similarity: float
) -> _TextPredicate:
    """Build a predicate that rejects a text only if no passage of it can meet `min_similarity`.

    By the Cauchy-Schwarz inequality, cosine similarity is at most the norm of the template's unit
    vector restricted to the shared terms. A passage's terms are a subset of the full text's, so the
    bound holds for both.
    """
    idf, vectors = _unit_vectors(templates)
    weights = from_json(lit(json.dumps(vectors)), "array<map<string, double>>")
    vocabulary = from_json(lit(json.dumps(list(idf))), "array<string>")

    def may_match_template(vector: Column, shared_terms: Column) -> Column:
        shared_weights = transform(
            shared_terms, lambda term: coalesce(vector[term], lit(0.0))
        )
        norm = aggregate(
            shared_weights, lit(0.0), lambda acc, weight: acc + weight * weight, sqrt
        )
        return norm >= min_similarity - _ROUNDING_TOLERANCE

    def may_match_any(shared_terms: Column) -> Column:
        return exists(weights, lambda vector: may_match_template(vector, shared_terms))

    return lambda text: _evaluate_once(
        array_intersect(_unigrams_and_bigrams(text), vocabulary), may_match_any
    )


def _candidate_notices(
    texts: DataFrame, max_words: int, may_match: _TextPredicate
) -> DataFrame:
    """Return the `file`, `notice` key and `text` of each passage that passes the prefilter."""
    full_text = array(when(_is_license_file(), col("text")))
    parts = concat(full_text, split("text", _PARAGRAPH_BREAK), split("text", "\n"))
    passages = texts.select(
        "file", posexplode(array_distinct(parts)).alias("place", "text")
    )
    windows = _paragraph_windows(texts, max_words, may_match)
    notices = passages.withColumn("added", lit(0)).unionByName(windows)
    notice_key = struct("place", "added").alias("notice")
    return notices.filter(may_match(col("text"))).select("file", notice_key, "text")


def _paragraph_windows(
    texts: DataFrame, max_words: int, may_match: _TextPredicate
) -> DataFrame:
    """Concatenate the paragraph at index `place` with the next `added` paragraphs as `text`.

    Each window has at most `max_words` words between its first and last paragraph.
    """
    exploded = posexplode(split("text", _PARAGRAPH_BREAK)).alias("place", "text")
    paragraphs = texts.filter(col("text").rlike(_PARAGRAPH_BREAK)).select(
        "file", exploded
    )
    word_count = regexp_count("text", lit(_TOKEN))
    paragraphs = paragraphs.filter(word_count > 0).distinct()

    position_window = Window.partitionBy("file").orderBy("place")
    paragraphs = paragraphs.withColumns(
        {
            "end": F.sum(word_count).over(position_window),
            "next": lead("text").over(position_window),
        }
    )
    lookahead_window = (
        Window.partitionBy("file").orderBy("end").rangeBetween(0, max_words)
    )
    starts = paragraphs.withColumn(
        "following", collect_list("next").over(lookahead_window)
    )
    longest_text = concat_ws("\n", "text", "following")
    starts = starts.filter((size("following") > 0) & may_match(longest_text))

    windows = starts.withColumn("added", explode(sequence(lit(1), size("following"))))
    text = concat_ws("\n", "text", F.slice("following", 1, col("added")))
    return windows.select("file", "place", "added", text.alias("text"))


def _unit_vectors(templates: Sequence[LicenseTemplate]) -> tuple[dict, list[dict]]:
    """Return the IDF of every template term and each template's L2-normalized TF-IDF vector."""
    term_counts = []
    for template in templates:
        words = re.findall(_TOKEN, template.text.lower())
        term_counts.append(Counter([*words, *map(" ".join, zip(words, words[1:]))]))
    doc_freqs = Counter(term for terms in term_counts for term in terms)
    idf = {
        term: _MIN_IDF + math.log(len(templates) / freq)
        for term, freq in doc_freqs.items()
    }

    vectors = []
    for terms in term_counts:
        vector = {
            term: (1 + math.log(freq)) * idf[term] for term, freq in terms.items()
        }
        norm = math.hypot(*vector.values())
        vectors.append({term: weight / norm for term, weight in vector.items()})
    return idf, vectors


def _template_vectors(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return each `term` with its `idf` and its `weights` in the templates' unit vectors."""
    idf, vectors = _unit_vectors(templates)
    rows = []
    for template_id, vector in enumerate(vectors):
        rows += [
            f"('{t}', {idf[t]}D, {template_id}, {weight}D)"
            for t, weight in vector.items()
        ]
    entries = spark.sql(f"VALUES {', '.join(rows)}").toDF(
        "term", "idf", "template", "weight"
    )
    weights = collect_list(struct("template", "weight"))
    return entries.groupBy("term", "idf").agg(weights.alias("weights"))


def _similarities(
    notices: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Compute the dot `product` and cosine `similarity` of notice-template pairs sharing a term."""
    notices = notices.repartition("file", "notice").distinct()
    terms = notices.withColumn("term", explode(_unigrams_and_bigrams(col("text"))))
    term_counts = terms.groupBy("file", "notice", "term").count()

    # Safe to broadcast: the vocabulary size depends on the templates, not the corpus.
    vocabulary = broadcast(_template_vectors(notices.sparkSession, templates))
    tf_idf = (1 + log("count")) * coalesce("idf", lit(_MIN_IDF))
    norm = sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy("file", "notice")))
    vectors = term_counts.join(vocabulary, "term", "left").withColumns(
        {"value": tf_idf, "norm": norm}
    )
    products = vectors.select("file", "notice", "value", "norm", inline("weights"))
    return products.groupBy("file", "notice", "template").agg(
        expr("round(sum(value * weight), 9) AS product"),
        expr("round(sum(value * weight / norm), 9) AS similarity"),
    )


def _best_matches(
    notices: DataFrame, templates: Sequence[LicenseTemplate], min_similarity: float
) -> DataFrame:
    """Return the best `license` and its `similarity` for each `file` with a matching notice."""
    candidates = _similarities(notices, templates).filter(
        col("similarity") >= min_similarity
    )
    match = struct("template", "product", "similarity")
    template_priority = -col("template")
    closest = max_by(match, struct("similarity", template_priority)).alias("match")
    per_notice = (
        candidates.groupBy("file", "notice").agg(closest).select("file", "match.*")
    )

    grants = lit([template.grants for template in templates])[col("template")]
    match_score = col("product") * col("similarity")
    best = max_by(
        match, struct(grants, match_score, template_priority, "similarity")
    ).alias("match")
    license_id = lit([template.license for template in templates])[
        col("match.template")
    ]
    per_file = per_notice.groupBy("file").agg(best)
    return per_file.select("file", license_id.alias("license"), "match.similarity")


def _with_inherited_licenses(detected: DataFrame) -> DataFrame:
    """Return the files that declare or inherit a license, with the license's source path."""
    path_parts = array_remove(split("file.path", "/"), "")
    directory = F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0)))
    license_info = struct(
        "license", "similarity", col("file.path").alias("license_path")
    )
    detected = detected.withColumns({"directory": directory, "statement": license_info})

    sort_key = struct(-zeroifnull("similarity"), "file")
    dir_licenses = detected.filter(_is_license_file()).groupBy(
        col("directory").alias("ancestor")
    )
    dir_licenses = dir_licenses.agg(min_by("statement", sort_key).alias("statement"))

    unmatched = detected.filter("license IS NULL AND directory IS NOT NULL").select(
        "file", "directory"
    )
    ancestors = expr(
        "transform(sequence(0, size(directory)), n -> slice(directory, 1, n))"
    )
    dir_ancestors = (
        unmatched.select("directory")
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    nearest = join_lookup(
        dir_ancestors, dir_licenses, "ancestor", ["directory"]
    ).groupBy("directory")
    nearest = nearest.agg(max_by("statement", size("ancestor")).alias("statement"))
    inherited = join_lookup(unmatched, nearest, "directory", ["file"])

    declared = detected.filter("license IS NOT NULL").selectExpr(
        "file", "statement.*", "false inherited"
    )
    return declared.union(inherited.selectExpr("file", "statement.*", "true"))
