import re
import zlib
from collections import Counter

import numpy as np
import pytest

from airshed.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_filters,
)
from airshed.llm.queries import document_languages
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_parquet_table,
)
from tests.support import get_data_dir


def test_predicts_language_of_held_out_documents(spark):
    result = (
        document_languages(spark, get_data_dir("sf0.001"))
        .toPandas()
        .merge(read_parquet_table("documents"))
    )
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in result.doc_id
    ]
    assert (result.lang == result.lang_pred)[result.held_out].mean() > 0.95
    assert result.score.between(0, 1).all()


def test_scores_match_exact_ngram_sets(spark):
    def ngrams(text):
        normalized = f" {' '.join(re.findall('[a-z]+', text))} "
        return [
            normalized[i : i + n]
            for n in (2, 4)
            for i in range(len(normalized) - n + 1)
        ]

    texts = {
        alphabet: generate_text(1, 500, alphabet)
        for alphabet in ("abcdef", "defghi", "aaabhij")
    }
    filters = train_language_filters(
        make_documents(spark, [(0, text, lang) for lang, text in texts.items()])
    )
    counts = {lang: Counter(ngrams(text)) for lang, text in texts.items()}

    def is_typical(gram, lang):
        rates = {
            name: counter[gram] / counter.total() for name, counter in counts.items()
        }
        return 4 * rates[lang] >= max(rates.values()) > 0

    for seed, alphabet in enumerate(["abcde", "cdefgh", "abhij", "efghij"] * 3):
        grams = ngrams(text := generate_text(seed + 2, 40, alphabet))
        scores = {
            lang: np.mean([is_typical(gram, lang) for gram in grams]) for lang in texts
        }
        best = max(scores, key=scores.get)
        assert filters.identify(text.encode()) == (
            best,
            pytest.approx(scores[best], abs=1e-6),
        )


def test_saturated_filter_false_positives_do_not_bias_predictions(spark):
    alphabets = [
        "".join(map(chr, range(0x4E00 + 4 * n, 0x4E04 + 4 * n))) for n in range(10)
    ]
    rows = [
        (n, generate_text(n, 900, alphabet), f"l{n}")
        for n, alphabet in enumerate(alphabets)
    ]
    rows.append((10, generate_text(10, 2500, "abcdefghijklmnopqrstuvwxyz"), "crowded"))
    filters = train_language_filters(make_documents(spark, rows), address_bits=13)
    assert filters.false_positive_rates[0] > 0.5

    for n, alphabet in enumerate(alphabets):
        assert filters.identify(generate_text(99, 30, alphabet).encode())[0] == f"l{n}"
    unknown_text = generate_text(0, 900, "αβγδεζηθικλμνξοπ")
    assert filters.identify(unknown_text.encode())[1] < 0.15
    docs = make_documents(spark, [(1, unknown_text), rows[9], rows[10]])
    assert set(collect_by_doc_id(filter_by_language(docs, filters))) == {9, 10}
    assert set(collect_by_doc_id(filter_by_language(docs, filters, wanted=["l9"]))) == {
        9
    }


def test_tie_break_prefers_language_with_more_training_text(spark):
    rows = [(1, "same", "aa"), (2, "same", "zz"), (3, "same", "zz")]
    assert train_language_filters(make_documents(spark, rows)).identify(b"same") == (
        "zz",
        1,
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    filters = train_language_filters(docs)
    predictions = collect_by_doc_id(identify_languages(docs, filters))
    assert [predictions[doc_id][1:] for doc_id in (1, 2, 3, 4)] == [("und", 0)] * 4
    assert {predictions[doc_id].lang_pred for doc_id in (5, 6, 7, None)} == {"en"}
    assert np.isclose(predictions[2**62].score, predictions[7].score)
    filtered_df = filter_by_language(docs, filters)
    assert (filtered_df.columns, filtered_df.count()) == (docs.columns, 6)


def test_handles_empty_training_data(spark):
    filters = train_language_filters(make_documents(spark, []))
    assert filters.identify(b"words") == ("und", 0)
    assert identify_languages(make_documents(spark, []), filters).collect() == []
    assert (
        filter_by_language(make_documents(spark, [(1, "words")]), filters).count() == 1
    )
