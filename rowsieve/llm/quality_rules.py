"""Rule-based quality filtering of documents and their hosts, in pure Spark SQL.

Rules catch only some of what a spam site publishes, so a host is rejected entirely if most of its documents fail.
Failure rates are noisy for small hosts, so each rate is shrunk towards the mean across hosts, using a beta prior
fitted to the between-host variance.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.functions import sql
from rowsieve.llm.frames import column, sanitize_text
from rowsieve.plans.joins import join_lookup
from rowsieve.plans.shaping import aggregate, evaluate_once
from rowsieve.plans.storage import materialize

# Maps each rule name to a SQL predicate on the ``compute_text_metrics`` columns that is true when a document fails.
RULES = {
    "too_short": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "n_dup_lines > 3 AND 2 * n_dup_lines > n_lines",
    "symbols": "10 * n_symbols > word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on host failure rates, given by its ``mean`` and its ``strength`` as a pseudo-count of documents."""

    mean: float
    strength: float


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    *,
    max_host_rate: float = 0.5,
    host_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``host``, text metrics, ``failed_rules``, ``host_rate``, ``host_ok`` and ``kept`` for every row.

    A document is kept if it passes every rule and its host's smoothed failure rate is at most ``max_host_rate``.
    ``host_column`` holds URLs or hostnames. Rows without a host have a null ``host_rate`` and are evaluated on their
    text alone. All metrics are 0 for null or empty text. Duplicate rows each count towards their host's rate.
    """
    metrics = compute_text_metrics(
        docs,
        [column(id_column).alias("id"), extract_domain(host_column).alias("host")],
        text_column,
    )
    failed_rules = sql.array(
        (
            f"IF({condition}, {sql.text(name)}, NULL)"
            for name, condition in rules.items()
        ),
        "STRING",
    )
    evaluated = materialize(
        metrics.selectExpr("*", f"array_compact({failed_rules}) AS failed_rules")
    )
    results = join_lookup(
        evaluated,
        compute_host_failure_rates(evaluated).select("host", "host_rate"),
        ["host"],
        unique="id",
        how="left",
    )
    host_ok = f"coalesce(host_rate <= {sql.double(max_host_rate)}, true)"
    results = results.selectExpr(
        *evaluated.columns,
        "host_rate",
        f"{host_ok} AS host_ok",
        f"{host_ok} AND size(failed_rules) = 0 AS kept",
    )
    return results.withColumnRenamed("id", id_column)


def extract_domain(column_name: str) -> Column:
    """Extract the lowercase host from a URL or bare hostname, without a leading ``www.``; null if there is none."""
    url = F.lower(F.trim(column(column_name).cast("string")))
    host = F.regexp_extract(
        url,
        r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[.*?\]|[^/?#:]*)",
        1,
    )
    return F.nullif(host, F.lit(""))


def compute_text_metrics(
    docs: DataFrame, passthrough_columns: list[Column], text_column: str = "text"
) -> DataFrame:
    """Return ``passthrough_columns`` and the following metrics, with words split on ASCII whitespace.

    - ``n_words``: number of words.
    - ``word_chars``: total code points in those words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_lines``: lines with at least one word.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any occurrence of an 8-gram that appears more than once.
    """
    texts = docs.select(
        F.struct(*passthrough_columns).alias("kept"),
        sanitize_text(text_column).alias("text"),
    )
    tokenized = evaluate_once(texts, "words", r"array_remove(split(text, '\\s'), '')")
    tokenized = evaluate_once(
        tokenized, "lines", r"filter(split(text, '\n'), line -> line RLIKE '\\S')"
    )
    return tokenized.selectExpr(
        "kept.*",
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        "bigint(regexp_count(text, '[#*$%&|<>]')) AS n_symbols",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"IF({_may_have_repeated_ngrams('words')}, {_count_words_in_repeats('words')}, 0L) AS n_repeat_words",
    )


def compute_host_failure_rates(evaluated_docs: DataFrame) -> DataFrame:
    """Compute ``(host, n_docs, n_failed, host_rate)`` from documents with ``host`` and ``failed_rules`` columns."""
    docs_with_host = evaluated_docs.where("host IS NOT NULL")
    hosts = materialize(
        aggregate(
            docs_with_host,
            ["host"],
            n_docs="count(*)",
            n_failed="count_if(size(failed_rules) > 0)",
        )
    )
    prior = fit_beta_prior(hosts)
    smoothed_rate = (F.col("n_failed") + prior.mean * prior.strength) / (
        F.col("n_docs") + prior.strength
    )
    return hosts.withColumn("host_rate", smoothed_rate)


def fit_beta_prior(hosts: DataFrame) -> BetaPrior:
    """Fit the prior to the hosts' ``n_docs`` and ``n_failed`` by the method of moments.

    Hosts are weighted equally, so that a very large one does not dominate the prior. Only the variance in their rates
    that exceeds sampling noise is used. The strength is clamped between 2 and the larger of 100 and the mean number of
    documents per host, and defaults to 2 when it cannot be estimated.
    """
    rate = "n_failed / n_docs"
    moments = hosts.selectExpr(
        f"avg({rate})", f"var_samp({rate})", "avg(1 / n_docs)", "avg(n_docs)"
    )
    mean, variance, sampling_noise, mean_docs = moments.first()
    if variance is None or not 0 < mean < 1 or sampling_noise == 1:
        return BetaPrior(mean or 0.0, 2.0)
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    max_strength = max(mean_docs, 100.0)
    return BetaPrior(
        mean,
        (
            min(max(1 / correlation - 1, 2.0), max_strength)
            if correlation > 0
            else max_strength
        ),
    )


def _may_have_repeated_ngrams(words: str) -> str:
    """Return SQL that checks whether any two 8-grams have the same hash.

    Hashes of 2-, 4- and 8-grams are each built from two hashes of half the width.
    """
    hashes = f"transform({words}, word -> xxhash64(word))"
    for width in (1, 2, 4):
        halves = (
            f"slice(h, 1, size(h) - {width}), slice(h, {width + 1}, size(h) - {width})"
        )
        hashes = _let("h", hashes, f"zip_with({halves}, (a, b) -> xxhash64(a, b))")
    return f"size({words}) > 8 AND size(array_distinct({hashes})) < size({words}) - 7"


def _count_words_in_repeats(words: str) -> str:
    """Return SQL that counts the words covered by repeated 8-grams.

    Sorting makes equal 8-grams adjacent. Each repeated one contributes the words up to the next, capped at eight.
    """
    ngrams = f"regexp_extract_all(concat_ws(' ', '', {words}, ''), ' (?=((?:[^ ]++ ){{8}}))', 1)"
    sorted_ngrams = f"sort_array(transform({ngrams}, (run, place) -> named_struct('run', run, 'place', place)))"
    is_repeated = "w.run = get(ordered, i - 1).run OR w.run = get(ordered, i + 1).run"
    positions = _let(
        "ordered",
        sorted_ngrams,
        f"sort_array(filter(ordered, (w, i) -> {is_repeated}).place)",
    )
    covered_lengths = (
        "transform(places, (place, i) -> least(get(places, i + 1) - place, 8))"
    )
    return _let(
        "places",
        positions,
        f"aggregate({covered_lengths}, 0L, (total, n) -> total + n)",
    )


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in SQL so that it is evaluated once, however often the lambdas in ``body`` use it."""
    return f"transform(array({value}), {name} -> {body})[0]"
