import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.fm_index import FMIndex, WaveletTree
from riskloom.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    generate_random_text,
    as_multiset,
    make_dataframe,
    split_words,
)


def reference_substring_dedup(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed.update(range(start, start + window) if ngram in seen else ())
            seen.add(ngram)
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def collect_dedup_results(df):
    return as_multiset(
        df.select("doc_id", "n_words", "n_removed", "kept_text").collect()
    )


def dense_ranks(values):
    return np.unique(values, return_inverse=True)[1]


@settings(deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 40), min_size=1, max_size=200))
def test_wavelet_ranks_count_occurrences(values):
    symbols = dense_ranks(values)
    alphabet = np.arange(symbols.max() + 1)
    positions = np.repeat(np.arange(len(symbols) + 1)[:, None], len(alphabet), axis=1)
    expected = np.vstack(
        [0 * alphabet, np.cumsum(symbols[:, None] == alphabet, axis=0)]
    )
    assert np.array_equal(WaveletTree(symbols).rank(alphabet, positions), expected)


def test_wavelet_tree_size_is_near_entropy_bound():
    symbols = dense_ranks(np.random.default_rng(0).zipf(1.5, 50_000))
    probabilities = np.bincount(symbols) / len(symbols)
    total_bits = sum(8 * level.words.nbytes for level in WaveletTree(symbols).levels)
    assert (
        total_bits / len(symbols)
        < 1 - probabilities @ np.log2(probabilities)
        < np.log2(len(probabilities)) * 0.6
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=12), min_size=1, max_size=8
    )
)
def test_matching_statistics_match_brute_force(passages):
    codes = dense_ranks(sum(passages, []))
    lengths = np.array([len(passage) for passage in passages])
    positions = np.arange(len(codes))
    max_lengths = np.concatenate([np.arange(length) + 1 for length in lengths])
    expected = [
        max(
            size
            for size in range(max_lengths[end - 1] + 1)
            if size == 0
            or any(
                max_lengths[prior_end - 1] >= size
                and np.array_equal(
                    codes[prior_end - size : prior_end], codes[end - size : end]
                )
                for prior_end in range(1, end)
            )
        )
        for end in positions + 1
    ]
    index = FMIndex(codes, lengths, positions)
    assert (
        index.matching_statistics(codes, positions, positions + 1, max_lengths).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("window", "group_passages"), [(20, 1024), (20, 2), (6, 3), (1, 1024)]
)
def test_matches_brute_force(spark, window, group_passages):
    shared = generate_random_text(0, 60)
    texts = [
        *(
            f"{generate_random_text(n, n)} {' '.join(shared.split()[n % 7 : 15 + n])} {generate_random_text(-n, 9)}"
            for n in range(1, 40)
        ),
        *[shared.replace(" ", " \n\t")] * 12,
        *(generate_random_text(n, 300, vocabulary=2) for n in range(5)),
        *(
            " ".join([word] * count)
            for word, count in (
                ("twenty", 20),
                ("once", 21),
                ("often", 500),
                ("to fro", 11),
            )
        ),
        f"{generate_random_text(77, 25)} between {generate_random_text(77, 25)}",
        "größe ähnlich " * 30,
    ]
    rows = [(i * 37 % 101, text) for i, text in enumerate(texts)]
    deduplicated = remove_duplicate_substrings(
        make_dataframe(spark, rows), window, group_passages=group_passages
    )
    assert collect_dedup_results(deduplicated) == as_multiset(
        reference_substring_dedup(rows, window)
    )


def test_very_long_text_is_not_truncated(spark):
    long_text = generate_random_text(1, 900_000)
    rows = [(1, long_text), (2, " ".join(long_text.split()[-25:]))]
    assert collect_dedup_results(
        remove_duplicate_substrings(make_dataframe(spark, rows))
    ) == {(1, 900_000, 0, long_text): 1, (2, 25, 25, ""): 1}


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [
        (None, "a b c"),
        (5, "a b c"),
        (5, "a b c"),
        (6, "x a b c y a b c"),
        (7, None),
        (8, ""),
        (None, None),
    ]
    schema = "doc_id long, text string, key int, found int, record int, n_words int"
    deduplicated = remove_duplicate_substrings(
        make_dataframe(spark, [(*row, 1, 2, 3, 4) for row in rows], schema), 3
    ).cache()
    assert collect_dedup_results(deduplicated) == {
        (None, 3, 3, ""): 1,
        (5, 3, 0, "a b c"): 2,
        (6, 8, 6, "x y"): 1,
        **{(doc_id, 0, 0, ""): 1 for doc_id in (7, 8, None)},
    }
    assert deduplicated.filter("doc_id = 6").first().removed_spans == [(1, 4), (5, 8)]
    assert as_multiset(deduplicated.select("key", "found", "record").collect()) == {
        (1, 2, 3): 7
    }


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_dataframe(spark, [])).collect() == []
