"""Detect and redact credentials in documents, using regexes for known formats and Shannon entropy for unknown ones."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.frames import column, fields, unique_column_name, apply_text_udf

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, "
    "secret_start: bigint, secret_end: bigint, entropy: double>>"
)


@dataclass(frozen=True)
class PatternRule:
    """Flag the last group of ``pattern`` (or the whole match, if it has none) when at least ``min_length`` long."""

    kind: str
    pattern: str
    min_length: int = 1


@dataclass(frozen=True)
class EntropyRule:
    """Flag a run of ``alphabet`` characters if any ``window`` has at least ``min_bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        return f"[{self.alphabet}]{{{self.window},}}"


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. Rule patterns and alphabets must be valid in both Python's ``re`` and RE2.

    ``allowed`` is an allowlist for the entropy rules (``classes``): strings that fully match one of its patterns are
    not reported. It does not apply to the pattern rules (``shapes``).
    """

    shapes: Sequence[PatternRule]
    classes: Sequence[EntropyRule]
    allowed: Sequence[str]


# Matches a word, acronym or camelCase identifier with an optional short numeric suffix, or a plain number.
_IDENTIFIER_PATTERN = r"(?:(?:[A-Z]++|[A-Z]?+[a-z]++(?:[A-Z][a-z]{2,}+|(?:To|Of|In|On|Is|By|At|Or|Id)(?![a-z]))*+)\d{0,4}+|\d++)"
DEFAULT_RULES = SecretRules(
    shapes=(
        PatternRule(
            "assign",
            r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        PatternRule("access", r"AKIA[A-Z0-9]{12,}"),
        PatternRule("hex", r"[0-9a-f]{32,}"),
    ),
    # Ordered by alphabet size, smallest first. Over 90% of random window-length strings reach each entropy threshold.
    classes=(
        EntropyRule("entropy_hex", "0-9A-Fa-f", 20, 3.0),
        EntropyRule("entropy_base32", "A-Z2-7", 20, 3.5),
        EntropyRule("entropy_base64", "A-Za-z0-9+/_-", 20, 3.75),
    ),
    # Identifiers, paths and numbers; UUIDs; Subresource Integrity hashes; sequential characters; placeholders.
    allowed=(
        rf"[-_/+]*+{_IDENTIFIER_PATTERN}(?:[-_/+]++{_IDENTIFIER_PATTERN})*+[-_/+]*+",
        r"(?i)(?:[a-z/]*[-_/])?[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
        r"sha(?:1|256|384|512)-.*",
        r"(?i).*(?:abcdefgh|01234567).*",
        r"(?i).*(?:example|placeholder|changeme|xxxxxx).*",
    ),
)


def scan_secrets(
    docs: DataFrame,
    rules: SecretRules = DEFAULT_RULES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``(id, spans)`` for every row. Null or empty text yields no spans.

    Each span has a ``kind`` and the ``start`` and exclusive ``end`` offsets of the full match, in code points.
    ``secret_start`` and ``secret_end`` delimit the secret value, which excludes the key name in an assignment. Spans
    found by an entropy rule also carry their maximum window ``entropy``.

    Spans are sorted by start offset, then by rule order. Each pattern rule reports its leftmost non-overlapping
    matches. Entropy rules skip runs that are already fully covered by detected secrets.
    """
    scanner = _SecretScanner(rules)
    scan_result = apply_text_udf(
        lambda texts: {"spans": scanner.spans(texts)}, _SPANS_SCHEMA, text_column
    )
    return docs.select(column(id_column), fields(scan_result))


def redact_secrets(
    docs: DataFrame,
    rules: SecretRules = DEFAULT_RULES,
    *,
    placeholder: str = "[REDACTED]",
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret found by ``scan_secrets`` with ``placeholder``, merging overlapping or adjacent secrets.

    ``length_column``, if given, is updated for redacted rows. All other rows, including null texts, are unchanged.
    """
    scanner = _SecretScanner(rules)

    def redact(texts: pa.Array) -> dict:
        row_spans = enumerate(scanner.spans(texts))
        return {
            "text": [
                _redact_spans(texts[row].as_py(), spans, placeholder) if spans else None
                for row, spans in row_spans
            ]
        }

    temp_column = unique_column_name(docs, "redacted")
    scanned_df = docs.select(
        "*",
        fields(apply_text_udf(redact, "text string", text_column)).alias(temp_column),
    )
    updates: dict[str, Column] = {
        text_column: F.coalesce(temp_column, column(text_column))
    }
    if length_column:
        updates[length_column] = F.coalesce(
            F.length(temp_column), column(length_column)
        )
    return scanned_df.withColumns(updates).drop(temp_column)


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits, of each sliding window of ``window`` characters, in O(1) per window.

    Entropy is ``log2(w) - sum(c * log2(c)) / w`` over the character counts ``c``. Each step updates only two terms.
    """
    terms = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    counts, total = Counter(), 0.0
    for i, char_in in enumerate(text):
        counts[char_in] += 1
        total += terms[counts[char_in]] - terms[counts[char_in] - 1]
        if i >= window - 1:
            yield (terms[window] - total) / window
            char_out = text[i - window + 1]
            total -= terms[counts[char_out]] - terms[counts[char_out] - 1]
            counts[char_out] -= 1


class _SecretSpan(NamedTuple):
    kind: str
    start: int
    end: int
    secret_start: int
    secret_end: int
    entropy: float | None = None


class _SecretScanner:
    def __init__(self, rules: SecretRules):
        self.rules = rules
        self.allowed = [re.compile(pattern, re.ASCII) for pattern in rules.allowed]

    def spans(self, texts: pa.Array) -> list[list[_SecretSpan]]:
        row_spans = [[] for _ in range(len(texts))]
        for pattern_rule in self.rules.shapes:
            for row, _, matches in _iter_regex_matches(texts, pattern_rule.pattern):
                spans = (
                    _SecretSpan(
                        pattern_rule.kind, *match.span(), *match.span(match.re.groups)
                    )
                    for match in matches
                )
                row_spans[row] += [
                    span
                    for span in spans
                    if span.secret_end - span.secret_start >= pattern_rule.min_length
                ]
        for entropy_rule in self.rules.classes:
            for row, text, matches in _iter_regex_matches(texts, entropy_rule.pattern):
                row_spans[row] += list(
                    self._random_runs(
                        matches, entropy_rule, _span_mask(text, row_spans[row])
                    )
                )
        return [sorted(spans, key=lambda span: span.start) for spans in row_spans]

    def _random_runs(
        self, matches: Iterator[re.Match], rule: EntropyRule, covered: np.ndarray
    ) -> Iterator[_SecretSpan]:
        for match in matches:
            if (
                any(pattern.fullmatch(match[0]) for pattern in self.allowed)
                or covered[match.start() : match.end()].all()
            ):
                continue
            entropy = max(window_entropies(match[0], rule.window))
            if entropy >= rule.min_bits:
                yield _SecretSpan(rule.kind, *match.span(), *match.span(), entropy)


def _iter_regex_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, str, Iterator[re.Match]]]:
    """Yield ``(row, text, matches)`` for each matching text. Prefilters in Arrow, which is much faster than Python."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        text = texts[row].as_py()
        yield row, text, re.finditer(pattern, text, re.ASCII)


def _span_mask(text: str, spans: list[_SecretSpan]) -> np.ndarray:
    covered = np.zeros(len(text), bool)
    for span in spans:
        covered[span.secret_start : span.secret_end] = True
    return covered


def _redact_spans(text: str, spans: list[_SecretSpan], placeholder: str) -> str:
    boundaries = [
        0,
        *np.flatnonzero(
            np.diff(_span_mask(text, spans), prepend=False, append=False)
        ).tolist(),
        len(text),
    ]
    return placeholder.join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
