import random
import re
from collections import Counter
from itertools import product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from airshed.llm import spelling
from airshed.llm.fm_index import LEFT, RIGHT, WordIndex
from airshed.llm.spelling import count_words, extract_words, group_variants
from airshed.session import create_small_df
from tests.llm.support import EDGE_CASE_ROWS, make_documents, make_edge_case_documents


def is_spelling_variant(left, right):
    prefix_len = len(commonprefix([left, right]))
    left = left[prefix_len:]
    right = right[prefix_len:]
    return left != right and (left[1:] in (right, right[1:]) or left == right[1:])


def brute_force_group_variants(counts):
    """Compute the expected ``group_variants`` rows by comparing all pairs of words."""
    neighbors = {
        word: [other for other in counts if is_spelling_variant(word, other)]
        for word in counts
    }
    best = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbors[word]
    }
    parents = {
        word: parent
        for word, parent in best.items()
        if counts[parent] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def vocabulary(spark, rows):
    return create_small_df(spark, rows, "word string, n bigint")


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.text("ab\0é🙂", min_size=1, max_size=5), min_size=1, max_size=60, unique=True
    )
)
def test_bidirectional_search_finds_all_words_at_edit_distance_one(words):
    index = WordIndex(words)
    queries = np.arange(len(words))
    actual = np.hstack(
        [*index.one_edit_away(queries, LEFT), *index.one_edit_away(queries, RIGHT)]
    )
    expected = {
        (a, b)
        for a, b in product(words, words)
        if len(a) >= len(b) and is_spelling_variant(a, b)
    }
    assert {(words[query], words[match]) for query, match in actual.T} == expected


@pytest.mark.parametrize("shard_letters", [200, spelling.SHARD_LETTERS])
def test_groups_match_brute_force_with_skewed_blocking_keys(spark, shard_letters):
    rng = random.Random(0)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(600)]
    words += [
        "inter" + "".join(rng.choices("abcd", k=rng.randint(4, 5))) for _ in range(300)
    ]
    counts = {word: 5 ** rng.randint(0, 5) for word in words}
    result_df = group_variants(
        vocabulary(spark, counts.items()), shard_letters=shard_letters
    )
    assert sorted(result_df.collect()) == brute_force_group_variants(counts)


def test_skewed_blocking_key_is_split_until_blocks_fit_in_a_shard(spark):
    words = [("inter" + "".join(suffix), 1) for suffix in product("abcd", repeat=5)]
    block_sizes = (
        spelling._blocking_keys(vocabulary(spark, words), 200).groupBy("key").count()
    )
    assert block_sizes.agg(F.max("count")).first()[0] <= 22


def test_variants_resolve_to_root_and_ties_break_lexicographically(spark):
    chain = [("a" * length, 5**length) for length in range(1, 12)]
    tied = [("xyz", 2), ("xyzé", 10), ("xyzz", 10), ("xzy", 99), ("pq", 2), ("pr", 9)]
    actual = {
        row.word: row
        for row in group_variants(vocabulary(spark, chain + tied)).collect()
    }
    assert {actual[word].root for word, _ in chain} == {"a" * 11}
    assert actual["xyz"] == ("xyz", "xyzz", "xyzz", 2, 2, 10)
    assert actual["pq"] == ("pq", None, "pq", 2, 1, None)


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    docs = make_documents(spark, [(1, "ÉCOLES short WINDOW_window2×ABCDE šabcdef")] * 5)
    counts = dict(count_words(extract_words(docs)).collect())
    assert counts == {"Écoles": 5, "window": 10, "×abcde": 5, "abcdef": 5}


def test_handles_edge_case_rows(spark):
    corpus = (
        " ".join(text or "" for _, text, *_ in EDGE_CASE_ROWS).encode().lower().decode()
    )
    expected = Counter(re.findall("[a-zÀ-ÿ]{2,}", corpus))
    docs = make_edge_case_documents(spark).withColumns(
        dict.fromkeys(["word", "run"], lit(1))
    )
    assert dict(count_words(extract_words(docs, 2), 2, 1).collect()) == expected

    long_word = "ab" * 2000
    rows = [
        (None, 9),
        ("", 9),
        ("a", None),
        ("b", 0),
        (long_word, 3),
        (long_word, 2),
        (long_word[1:], 1),
    ]
    result_df = group_variants(
        vocabulary(spark, rows).withColumn("key", lit("x")), shard_letters=99
    )
    assert sorted(result_df.collect()) == brute_force_group_variants(
        {long_word: 5, long_word[1:]: 1}
    )
    assert group_variants(vocabulary(spark, [])).collect() == []
    with pytest.raises(ValueError):
        group_variants(vocabulary(spark, rows), min_ratio=1)
