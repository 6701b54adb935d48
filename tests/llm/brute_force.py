"""Brute-force reference implementations of the text operators, in plain Python."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def token_ngrams(tokens, n):
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def shingles(text, shingle_size):
    tokens = words((text or "").translate(_LOWER))
    return frozenset(
        token_ngrams(tokens, min(shingle_size, len(tokens))) if tokens else ()
    )


def duplicate_groups(texts, shingle_size, threshold):
    """Map each document ID to the smallest ID in its connected component of near-duplicates.

    ``texts`` is keyed by ID. Jaccard similarity is computed for every pair that shares a shingle.
    """
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (a, b), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        similarity = Fraction(
            overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )
        if groups[a] is not groups[b] and similarity >= Fraction(str(threshold)):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {doc_id: min(group) for doc_id, group in groups.items()}


def find_exact_notices(text):
    """Return the word count and the ``(word index, label)`` of each exact match of a base license phrase."""
    tokens = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    return len(tokens), sorted(
        (position, label)
        for phrase, label in phrases.items()
        for position, ngram in enumerate(token_ngrams(tokens, len(phrase.split())))
        if " ".join(ngram) == phrase
    )


def edit_distance(a, b):
    previous = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        current = [i]
        for j, right in enumerate(b, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (left != right))
            )
        previous = current
    return previous[-1]


def text_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = token_ngrams(tokens, 8)
    counts = Counter(ngrams)
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + i
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for i in range(8)
            }
        ),
    }


def find_secrets_by_pattern(text):
    """Return ``(kind, start, end)`` for each secret that matches a known pattern, sorted by start and then kind."""
    text = text or ""
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assign_pattern, text.translate(_LOWER))
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def contained_items(texts, items, shingle_size, threshold):
    """Map each document ID to the ``(item ID, containment)`` pairs that meet the threshold.

    ``texts`` and ``items`` are both keyed by ID.
    """

    def term_shingles(text):
        return set(
            token_ngrams(re.findall(r"[^\W_]+", (text or "").lower()), shingle_size)
        )

    item_shingles = {
        item_id: ngrams
        for item_id, text in items.items()
        if (ngrams := term_shingles(text))
    }
    matches = {}
    for doc_id, text in texts.items():
        doc_shingles = term_shingles(text)
        scores = (
            (item_id, len(ngrams & doc_shingles) / len(ngrams))
            for item_id, ngrams in item_shingles.items()
        )
        matches[doc_id] = sorted(match for match in scores if match[1] >= threshold)
    return matches


def source_targets(sizes, weights, budget, max_repeats):
    """Allocate the budget by weight, repeatedly capping sources at their repeat limit and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: weight and remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped
            if targets[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped
