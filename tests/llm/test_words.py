import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowsieve.llm import frames
from rowsieve.llm.sketches import JaccardSimilarity, pairwise_intersection_sizes
from rowsieve.llm.words import split_terms, split_words
from tests.llm import brute_force

TEXTS = st.lists(st.text("abAÉé .\t\n\x0b\x1c\xa0\0😀", max_size=30), max_size=6)
quick_settings = settings(deadline=None, database=None)


def decode_words(words):
    return [words.vocabulary.take(codes).to_pylist() for codes in words.codes.split()]


@quick_settings
@given(TEXTS)
def test_words_are_split_on_ascii_whitespace(texts):
    assert decode_words(split_words(pa.array(texts, pa.string()))) == list(
        map(brute_force.words, texts)
    )


def test_terms_are_lowercase_unicode_alphanumerics():
    assert decode_words(split_terms(pa.array(["«Été», n°5—ДА!", "?!", ""]))) == [
        ["été", "n", "5", "да"],
        [],
        [],
    ]


@quick_settings
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashes = JaccardSimilarity(width, 0.8, 64).shingle_sets(
        pa.array(texts, pa.string())
    )["hashes"]
    shingles = [brute_force.shingles(text, width) for text in texts]
    assert [[len(np.intersect1d(a, b)) for a in hashes] for b in hashes] == [
        [len(a & b) for a in shingles] for b in shingles
    ]


@quick_settings
@given(st.lists(st.sets(st.integers(-9, 9), min_size=1), min_size=1, max_size=6))
def test_pairwise_intersection_sizes_exclude_self_pairs(sets):
    expected = [
        [len(a & b) * (i != j) for i, a in enumerate(sets)] for j, b in enumerate(sets)
    ]
    assert (
        pairwise_intersection_sizes(
            [np.array(sorted(values)) for values in sets]
        ).tolist()
        == expected
    )


@quick_settings
@given(st.lists(st.sets(st.integers(0, 9), min_size=4), min_size=3, max_size=8))
def test_similarity_from_symmetric_differences_is_exact_for_any_reference_set(sets):
    differences = [np.array(list(values ^ sets[0]), np.int64) for values in sets]
    is_similar = JaccardSimilarity(5, 0.6, 64).linked_across(
        differences, np.array(list(map(len, sets))), 2
    )
    assert is_similar.tolist() == [
        [10 * len(a & b) >= 6 * len(a | b) for b in sets[2:]] for a in sets[:2]
    ]


def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    similarity = JaccardSimilarity(5, 0.8, 64)
    rng = np.random.default_rng(0)

    def is_candidate_pair(n_common, n_exclusive):
        values = rng.integers(-(2**63), 2**63, n_common + 2 * n_exclusive)
        sketches = [
            np.sort(values[:-n_exclusive])[:64],
            np.sort(values[n_exclusive:])[:64],
        ]
        return similarity.plausible(sketches, np.full(2, n_common + n_exclusive))[0, 1]

    assert all(is_candidate_pair(8 * n, n) for n in range(1, 1500))
    assert not any(is_candidate_pair(n, 3 * n) for n in range(1, 500))


def test_slices_cover_every_row_once(monkeypatch):
    monkeypatch.setattr(frames, "SLICE_BYTES", 10)
    texts = ["x" * size for size in (0, 50, 3, 3, 3, 3, 0, 25)]
    chunks = [texts[row_slice] for row_slice in frames.slice_by_bytes(pa.array(texts))]
    assert sum(chunks, []) == texts and all(
        sum(map(len, chunk[1:])) < 10 for chunk in chunks
    )
