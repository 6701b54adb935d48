"""Detect license notices in documents with fuzzy matching that tolerates typos and OCR errors.

A phrase that allows k edits is split into k + 1 seeds, so any match contains at least one seed unchanged. An
Aho-Corasick automaton finds all seeds in a single pass over the text, and fuzzy matching runs only in the windows
around them.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.frames import column, fields, apply_text_udf

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
# Translation table for UTF-8 bytes: lowercases A-Z and maps non-word bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SCHEMA = (
    "n_words bigint, "
    "notices array<struct<label: string, phrase: string, word: bigint, start: bigint, end: bigint, edits: int>>"
)


@dataclass(frozen=True)
class LicenseNotice:
    """A ``phrase`` that identifies a license, with the maximum Levenshtein distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# Phrases that refer to common licenses. Short ones must match exactly, as a single edit could match ordinary prose.
NOTICES = (
    LicenseNotice("agpl", "affero general public license", 3),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("apache", "under the apache license", 3),
    LicenseNotice("bsd", "bsd license"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 5),
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("cc-by", "licensed under cc by", 2),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc0", "cc0 1.0"),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "mit license"),
    LicenseNotice("mit", "under the mit license", 2),
    LicenseNotice("mit", "permission is hereby granted, free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("reserved", "all rights reserved", 2),
)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = NOTICES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan for license notices and return ``(id, n_words, notices, labels, score)`` for every row.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. Matches span whole words and
    ignore the separators between them. Each entry in ``notices`` has a ``label`` and ``phrase``, the zero-based index
    of its first ``word``, ``start`` and exclusive ``end`` offsets in code points, and the number of ``edits``. All
    exact matches are listed; a fuzzy match is listed only if it overlaps no better or earlier match of the same phrase.

    ``labels`` is deduplicated and sorted. ``score`` is the fraction of unchanged characters in the best match. A null
    or empty text has no words, no notices and score 0.
    """
    result = apply_text_udf(_LicenseScanner(notices).scan, _SCHEMA, text_column)
    return docs.select(column(id_column), fields(result)).select(
        "*",
        F.expr("array_sort(array_distinct(notices.label)) AS labels"),
        F.expr(
            "coalesce(array_max(transform(notices, n -> 1 - n.edits / length(n.phrase))), 0D) AS score"
        ),
    )


class _LicenseScanner:
    def __init__(self, notices: Sequence[LicenseNotice]):
        self.notices = tuple(notices)
        self.phrases = [_normalize_words(notice.phrase)[1:-1] for notice in notices]
        if not notices or any(
            len(phrase) <= notice.max_edits
            for phrase, notice in zip(self.phrases, notices)
        ):
            raise ValueError(
                "give at least one notice, each with a phrase that is longer than its edits"
            )
        self.patterns = [
            regex.compile(
                rf"(?b) (?! )(?:{regex.escape(phrase)}){{e<={notice.max_edits}}}(?<! ) "
            )
            for phrase, notice in zip(self.phrases, notices)
        ]
        postings_by_seed = defaultdict(list)
        for notice_idx, (phrase, notice) in enumerate(zip(self.phrases, notices)):
            boundaries = [
                len(phrase) * i // (notice.max_edits + 1)
                for i in range(notice.max_edits + 2)
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                postings_by_seed[phrase[start:end]].append((notice_idx, end))
        self.seeds = ahocorasick.Automaton()
        for seed, postings in postings_by_seed.items():
            self.seeds.add_word(seed, postings)
        self.seeds.make_automaton()

    def scan(self, texts: pa.Array) -> dict:
        raw_texts = texts.to_pylist()
        normalized_texts = [_normalize_words(text) for text in raw_texts]
        n_words = [normalized.count(" ") - 1 for normalized in normalized_texts]
        return {
            "n_words": n_words,
            "notices": list(map(self._find, raw_texts, normalized_texts)),
        }

    def _find(self, text: str, normalized: str) -> list[tuple]:
        candidates = defaultdict(set)
        for hit_end, postings in self.seeds.iter(normalized):
            for notice_idx, seed_end in postings:
                candidates[notice_idx].add(hit_end - seed_end)
        matches = sorted(
            match
            for candidate in candidates.items()
            for match in self._verify(normalized, *candidate)
        )
        if not matches:
            return []
        spans = np.array([word.span() for word in _WORD.finditer(text)])
        space_offsets = np.concatenate([[0], np.cumsum(spans[:, 1] - spans[:, 0] + 1)])
        results = []
        for match_start, match_end, notice_idx, edits in matches:
            start_word, end_word = np.searchsorted(
                space_offsets, [match_start, match_end]
            )
            notice = self.notices[notice_idx]
            results.append(
                (
                    notice.label,
                    notice.phrase,
                    start_word,
                    spans[start_word, 0],
                    spans[end_word - 1, 1],
                    edits,
                )
            )
        return results

    def _verify(
        self, normalized: str, notice_idx: int, offsets: set[int]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield a phrase's matches near the candidate ``offsets`` of its leading space, each spanning space to space."""
        exact = f" {self.phrases[notice_idx]} "
        fuzzy = self.patterns[notice_idx]
        margin = self.notices[notice_idx].max_edits
        matches = set()
        for offset in offsets:
            if offset >= 0 and normalized.startswith(exact, offset):
                matches.add((0, offset, offset + len(exact) - 1))
            elif margin and (
                match := fuzzy.search(
                    normalized, max(offset - margin, 0), offset + len(exact) + margin
                )
            ):
                matches.add((sum(match.fuzzy_counts), match.start(), match.end() - 1))
        covered = set()
        for edits, start, end in sorted(matches):
            if edits == 0 or covered.isdisjoint(range(start, end)):
                covered.update(range(start, end))
                yield start, end, notice_idx, edits


def _normalize_words(text: str) -> str:
    """Return the words of ``text`` lowercased and joined by single spaces, with a leading and a trailing space."""
    return b" ".join(
        [b"", *text.encode().translate(_NORMALIZATION_TABLE).split(), b""]
    ).decode()
