"""Test Kneser-Ney models against the textbook recursion, and language ID on held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from epitally.llm import characters, kneser_ney, queries
from epitally.llm.language import (
    fit_language_model,
    identify_language,
    filter_identified,
)
from epitally.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_dir

# Synthetic languages.
SYLLABLES = {
    "aa": "ka ri to mu sen".split(),
    "bb": "ble ist or un ka".split(),
    "cc": "ло ми да рус".split(),
    "unseen": "zy qu wex ph jj".split(),
}


def random_language_text(lang, seed, n_words=40):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(words)


def make_labelled_df(spark, records):
    return with_conflicting_columns(
        create_local_df(spark, records, "lang string, text string")
    )


def predict_languages(spark, model, *texts):
    predictions_df = identify_language(
        make_documents_df(spark, list(enumerate(texts))), model
    ).orderBy("doc_id")
    return [(row.lang_pred, row.rejected) for row in predictions_df.collect()]


def grams(text):
    blocks = characters.iter_symbol_blocks([text], characters.alphabet(), 3)
    return np.concatenate([kneser_ney.extract_ngrams(block)[1] for block in blocks])


def make_reference_probability_fn(texts):
    padded_texts = [f"^^^ {text} " for text in texts]
    counts = {
        4: Counter(
            text[i : i + 4] for text in padded_texts for i in range(len(text) - 3)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 1 / characters.NUM_SYMBOLS
        order_counts = counts[len(ngram)]
        context_counts = [
            n for other, n in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        count_of_counts = Counter(order_counts.values())
        discount = min(
            0.95,
            max(
                0.1,
                (count_of_counts[1] + 1)
                / (count_of_counts[1] + 2 * count_of_counts[2] + 2),
            ),
        )
        return (
            max(order_counts[ngram] - discount, 0)
            + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return probability


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (lang, random_language_text(lang, seed))
        for lang in ("aa", "bb", "cc")
        for seed in range(100)
    ]
    records += [
        (None, random_language_text("unseen", 1)),
        ("digits", "123"),
        ("aa", None),
        ("aa", ""),
    ]
    return fit_language_model(make_labelled_df(spark, records + records[:5]))


def test_probabilities_match_textbook_recursion(spark):
    texts = [random_language_text("aa", seed, 8) for seed in range(12)]
    eval_text = "kari tomu zebra senka k"
    models = kneser_ney.fit_models(
        make_labelled_df(spark, [("aa", text) for text in texts]), 10_000
    )
    probability = make_reference_probability_fn(texts)
    padded_text = f"^^^ {eval_text} "
    expected = [
        -math.log2(probability(padded_text[i : i + 4]))
        for i in range(len(padded_text) - 3)
    ]
    actual = kneser_ney.compute_surprisals([models["aa"]], grams(eval_text))[0]
    assert actual == pytest.approx(expected, abs=1e-5)


def test_pruned_model_probabilities_sum_to_one(spark):
    model = kneser_ney.fit_models(
        make_labelled_df(spark, [("aa", random_language_text("aa", 1, 400))]), 120
    )["aa"]
    assert 0 < sum(len(level.grams.hashes) for level in model) <= 120
    for ngram in grams("kari zz"):
        continuations = ngram >> 16 << 16 | np.arange(
            characters.NUM_SYMBOLS, dtype=np.uint64
        )
        assert np.exp2(
            -kneser_ney.compute_surprisals([model], continuations)
        ).sum() == pytest.approx(1)


def test_ngrams_are_independent_of_block_size(monkeypatch):
    text = "Ünï,  code!!!!!!!!!!!!!!!! \U00020000 and \U0010ffff more"
    expected = grams(text)
    monkeypatch.setattr(characters, "_BLOCK_CHARS", 5)
    assert np.array_equal(grams(text), expected)


def test_identifies_known_languages_and_rejects_unknown(spark, model):
    texts = [random_language_text(lang, 1000) for lang in ("aa", "bb", "cc")] + [
        random_language_text("bb", 7).upper()
    ]
    assert predict_languages(spark, model, *texts) == [
        (lang, False) for lang in ("aa", "bb", "cc", "bb")
    ]
    unknown_predictions = predict_languages(
        spark, model, random_language_text("unseen", 2), "東京は日本の首都です"
    )
    assert all(
        lang in model.languages and rejected for lang, rejected in unknown_predictions
    )
    assert (
        predict_languages(spark, model, None, "", "12 + 3 = 15!") == [("und", True)] * 3
    )


def test_scores_very_long_text_without_truncation(spark, model):
    text = f"{random_language_text('aa', 1, 50_000)} {random_language_text('bb', 2, 150_000)}"
    assert predict_languages(spark, model, text)[0][0] == "bb"


def test_preserves_columns_of_edge_case_rows(spark, model):
    duplicate_rows = [(None, random_language_text("aa", 500))] * 2
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS + duplicate_rows)
    scored_df = identify_language(docs_df, model).filter("score BETWEEN 0 AND 1")
    assert to_multiset(scored_df.select("doc_id", "text")) == to_multiset(
        EDGE_CASE_ROWS + duplicate_rows
    )
    assert to_multiset(filter_identified(docs_df, model)) == to_multiset(
        make_documents_df(spark, duplicate_rows)
    )


def test_fits_single_document_languages_and_breaks_ties_by_name(spark):
    letters = "bcdfghjklmnpqrstvwxz"
    records = [(letter, f"{letter}a{letter} " * 5) for letter in letters]
    fitted_model = fit_language_model(
        make_labelled_df(spark, [*records, ("twin", records[0][1])])
    )
    predictions = predict_languages(spark, fitted_model, *(text for _, text in records))
    assert predictions == [(letter, False) for letter in letters]


def test_empty_training_set_predicts_undetermined(spark):
    fitted_model = fit_language_model(make_labelled_df(spark, []))
    assert predict_languages(spark, fitted_model, "text", "") == [
        ("und", False),
        ("und", True),
    ]
    assert predict_languages(spark, fitted_model) == []


def test_identifies_held_out_documents(spark):
    true_labels = dict(sample_rows("documents", "doc_id", "lang"))
    predictions = (
        queries.language_predictions(spark, get_data_dir("sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in predictions])
        >= 0.98
    )
    assert np.mean([row.rejected for row in predictions]) <= 0.01
