"""Classify URLs by rules, falling back to two character language models when no rule matches.

The rules label the URLs they match. One variable-order Markov model is trained on the allowed
URLs and one on the blocked, each smoothed by Witten-Bell interpolation. A URL's score is the
difference of its log-likelihoods per character. Platt scaling on held-out labelled URLs converts
it to a probability. The models are stored as tables, so they can be of any size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    left,
    length,
    lit,
    log,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from ordermill.llm.documents import left_join_results, lower_ascii
from ordermill.llm.workspace import workspace
from ordermill.plans.joins import join_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_START_MARK, _END_MARK = "\x02", "\x03"
_UNSEEN_CHARACTER_PROBABILITY = 1 / 256
# Log ratios are summed as integers so that summation order can't change a verdict.
_UNITS_PER_NAT = 1_000_000
# Calibration uses a histogram of scores, which stays small regardless of the number of URLs.
_SCORE_STEPS_PER_NAT = 100


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host and its subdomains, on all paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with this host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 5,
    held_out_percent: int = 20,
    min_probability: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the longest matching `rule`, `score`, `allow_probability` and `verdict`.

    A matching rule determines the verdict. Otherwise, a URL is allowed if its probability is at
    least `min_probability`. Ties in rule length go to the rule listed first. The models use n-grams
    of up to `order` characters and are trained on the distinct labelled URLs that aren't held out.

    A null URL is treated as empty. Without `://`, host and path are empty and the models determine
    the verdict. URLs are never truncated. If no rule matches any URL, all are allowed. Duplicate
    URLs get identical results, empty input returns no rows, and other columns pass through.
    """
    url = coalesce(url_column, lit(""))
    with workspace(pages.sparkSession, "urls") as store:
        urls = _with_longest_matching_rule(
            pages.select(url.alias("url")).distinct(), rules
        )
        is_held_out = pmod(xxhash64("url"), lit(100)) < held_out_percent
        urls = store(urls.withColumn("trains", when(~is_held_out, col("label"))))

        ngrams = urls.select(
            "digest", "trains", explode(_char_ngrams("url", order)).alias("gram")
        )
        counts = (
            count_if(col("trains") == label).alias(label) for label in (ALLOW, BLOCK)
        )
        ratios = _log_ratios(store(ngrams.groupBy("gram").agg(*counts)), order)
        score = F.sum("log_ratio") / count("*") / _UNITS_PER_NAT
        ratios_by_url = join_lookup(ngrams, ratios, "gram", ["digest"]).groupBy(
            "digest"
        )
        scored = store(urls.join(ratios_by_url.agg(score.alias("score")), "digest"))

        slope, intercept = _calibrate(
            scored.filter(is_held_out & col("label").isNotNull())
        )
        probability = 1 / (1 + exp(-(slope * col("score") + intercept)))
        predicted_label = when(probability >= min_probability, ALLOW).otherwise(BLOCK)
        classified = scored.select(
            *("url", "host", "path", "rule"),
            coalesce("label", predicted_label).alias("verdict"),
            "score",
            probability.alias("allow_probability"),
        )
        return left_join_results(pages, url, classified, spread_by=[id_column])


def _with_longest_matching_rule(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    host, path = (regexp_extract("url", _HOST_AND_PATH, group) for group in (1, 2))
    parsed = urls.withColumns(
        {"digest": unhex(md5("url")), "host": lower_ascii(host), "path": path}
    )
    matches = (
        when(rule.fits(col("host"), col("path")), lit([str(rule), rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    )
    longest_match = coalesce(*matches, lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": longest_match[0], "label": longest_match[1]})


def _char_ngrams(url_column: str, order: int) -> Column:
    """Return the `order`-character n-grams of the lowercased URL, padded with start/end markers."""
    padded = concat(
        lit(_START_MARK * (order - 1)), lower_ascii(url_column), lit(_END_MARK)
    )
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order}}}))"), 1)


def _log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Compute the allowed-to-blocked log-likelihood ratio of each n-gram's last character."""
    lengths = explode(sequence(lit(1), lit(order)))
    suffixes = counts.withColumn("length", lengths).withColumn(
        "ending", right("gram", "length")
    )
    totals = suffixes.groupBy("ending").agg(
        *(F.sum(label).alias(label) for label in (ALLOW, BLOCK))
    )

    # A context has at most one row per character of the alphabet.
    context_window = Window.partitionBy(left("ending", length("ending") - 1))
    stats = {
        label: struct(
            col(label).alias("times"),
            F.sum(label).over(context_window).alias("context_times"),
            count_if(col(label) > 0).over(context_window).alias("followers"),
        )
        for label in (ALLOW, BLOCK)
    }
    levels = join_lookup(
        suffixes.select("gram", "length", "ending"),
        totals.withColumns(stats),
        "ending",
        ["gram"],
    )
    sorted_levels = sort_array(collect_list(struct("length", ALLOW, BLOCK)))
    allow_likelihood, block_likelihood = (
        aggregate(
            col("levels")[label], lit(_UNSEEN_CHARACTER_PROBABILITY), _interpolate
        )
        for label in (ALLOW, BLOCK)
    )
    log_ratio = F.round(log(allow_likelihood / block_likelihood) * _UNITS_PER_NAT).cast(
        "long"
    )
    per_ngram = levels.groupBy("gram").agg(sorted_levels.alias("levels"))
    return per_ngram.select("gram", log_ratio.alias("log_ratio"))


def _interpolate(shorter: Column, level: Column) -> Column:
    """Apply Witten-Bell interpolation to this level and the lower-order probability `shorter`."""
    numerator = level["times"] + level["followers"] * shorter
    return coalesce(
        try_divide(numerator, level["context_times"] + level["followers"]), shorter
    )


def _calibrate(held_out: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept of the log-odds of being allowed, using Newton's method.

    Weak L2 regularisation towards the raw score keeps them defined with few or no labels.
    """
    score_bin = F.round(col("score") * _SCORE_STEPS_PER_NAT) / _SCORE_STEPS_PER_NAT
    counts = (count_if(col("label") == label) for label in (ALLOW, BLOCK))
    histogram = sorted(held_out.groupBy(score_bin).agg(*counts).collect())
    scores, allowed, blocked = np.array(histogram, float).reshape(-1, 3).T

    # Platt's targets lie strictly between 0 and 1, so separable classes get a finite slope.
    targets = allowed * (allowed.sum() + 1) / (allowed.sum() + 2) + blocked / (
        blocked.sum() + 2
    )
    trials = allowed + blocked
    design = np.column_stack([scores, np.ones_like(scores)])
    weights = np.zeros(2)
    prior = np.array([1.0, 0.0])
    reg_param = 0.01
    for _ in range(50):
        fitted = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (trials * fitted - targets) + reg_param * (
            weights - prior
        )
        hessian = (
            design.T * (trials * fitted * (1 - fitted))
        ) @ design + reg_param * np.eye(2)
        weights -= np.linalg.solve(hessian, gradient)
    return float(weights[0]), float(weights[1])
