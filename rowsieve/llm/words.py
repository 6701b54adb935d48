"""Vectorised tokenisation and n-gram hashing for batches of texts, backed by flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rowsieve.kernels.batches import flat, list_lengths

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Runs:
    """A ragged array: variable-length lists concatenated in ``values``, with their lengths in ``sizes``."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array | pa.ChunkedArray) -> "Runs":
        return cls(flat(lists), list_lengths(lists))

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    @property
    def owners(self) -> np.ndarray:
        """The index of the parent list of each value."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def take(self, indices: np.ndarray) -> "Runs":
        return Runs(
            self.values[concat_ranges(self.starts[indices], self.sizes[indices])],
            self.sizes[indices],
        )

    def where(self, mask: np.ndarray) -> "Runs":
        return Runs(self.values[mask], segment_sums(mask.astype(np.int64), self.sizes))

    def split(self) -> list[np.ndarray]:
        return [
            self.values[start : start + size]
            for start, size in zip(self.starts.tolist(), self.sizes.tolist())
        ]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive segments along the last axis. Empty segments sum to 0."""
    sums = np.zeros((*values.shape[:-1], len(sizes)), values.dtype)
    is_nonempty = sizes > 0
    sums[..., is_nonempty] = np.add.reduceat(
        values, (np.cumsum(sizes) - sizes)[is_nonempty], axis=-1
    )
    return sums


@dataclass(frozen=True)
class Words:
    """Each text's words, dictionary-encoded as ``vocabulary`` indices so that each distinct word is processed once."""

    vocabulary: pa.StringArray
    codes: Runs

    def hashes(self) -> Runs:
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return Runs(word_hashes[self.codes.values], self.codes.sizes)

    def rewritten(self, pattern: str, replacement: str) -> "Words":
        """Lowercase each word, replace matches of ``pattern``, and split again on any resulting whitespace."""
        normalized = split_words(
            pc.replace_substring_regex(
                pc.utf8_lower(self.vocabulary), pattern, replacement
            )
        )
        subtokens = normalized.codes.take(self.codes.values)
        return Words(
            normalized.vocabulary,
            Runs(subtokens.values, segment_sums(subtokens.sizes, self.codes.sizes)),
        )


def split_words(texts: pa.Array) -> Words:
    """Tokenise on ASCII whitespace, without normalising the tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = pc.list_flatten(token_lists)
    is_nonempty = np.asarray(pc.binary_length(tokens)) > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    sizes = segment_sums(is_nonempty.astype(np.int64), list_lengths(token_lists))
    return Words(encoded.dictionary, Runs(np.asarray(encoded.indices), sizes))


def split_terms(texts: pa.Array) -> Words:
    """Tokenise into lowercase runs of Unicode letters and digits."""
    return split_words(texts).rewritten(r"[^\pL\pM\pN]+", " ")


def ngram_hashes(tokens: Runs, n: int, *, keep_short: bool = False) -> Runs:
    """Return a 64-bit hash of each n-gram per list. With ``keep_short``, lists of 1 to n - 1 tokens yield one hash."""
    values, sizes = tokens.values, tokens.sizes
    if keep_short:
        padding = np.where(sizes > 0, np.maximum(n - sizes, 0), 0)
        values = np.insert(values, np.repeat(np.cumsum(sizes), padding), 0)
        sizes = sizes + padding
    hashes = np.full(max(len(values) - n + 1, 0), n << 32, np.uint64)
    for offset in range(n):
        hashes += values[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    counts = np.maximum(sizes - n + 1, 0)
    return Runs(hashes[concat_ranges(np.cumsum(sizes) - sizes, counts)], counts)


def ngram_buckets(tokens: Runs, n: int, bits: int) -> Runs:
    """Hash the n-grams of each list into ``2 ** bits`` buckets."""
    ngrams = ngram_hashes(tokens, n)
    return Runs((ngrams.values >> np.uint64(64 - bits)).view(np.int64), ngrams.sizes)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes, this is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]
