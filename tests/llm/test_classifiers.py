import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tastemill.llm import language_id, quality
from tests.llm.samples import EDGE_CASE_TEXTS, random_words, random_text
from tests.support import assert_rows

LABELED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def languages(table):
    """Fit a language ID model for `aa` and for `mixed`, which is written in two scripts."""
    rng = random.Random(2)
    script_labels = [("aa", "aa"), ("bb", "mixed"), ("cc", "mixed"), ("dd", None)]
    rows = [
        (random_text(rng, rng.randint(3, 80), script), label)
        for script, label in script_labels * 60
    ]
    rows += [(None, "aa"), ("123", "digits")]
    return language_id.fit_language_model(
        table(LABELED_SCHEMA, rows), clusters=2, sample_size=40
    )


def test_identifies_language_of_held_out_texts_in_either_script(documents, languages):
    rng = random.Random(3)
    scripts = ["aa", "bb", "cc"] * 20
    texts = [random_text(rng, rng.randint(5, 300), script) for script in scripts]
    predictions_df = language_id.identify_languages(documents(texts), languages)
    expected = [
        (n, "aa" if script == "aa" else "mixed", False)
        for n, script in enumerate(scripts)
    ]
    assert_rows(predictions_df.select("doc_id", "lang_pred", "rejected"), expected)
    # A single centroid midway between two scripts would have a cosine of at most 0.71 with either.
    assert (
        languages.nearest(pa.array([random_text(rng, 300, "cc")]))[0]["cosine"].as_py()
        > 0.85
    )


def test_rejects_texts_far_from_all_centroids_or_without_letters(documents, languages):
    texts = [
        random_text(random.Random(4), 50, "dd"),
        None,
        "",
        "12 + 3 = 15 € \U0001f600",
    ]
    unknown_row, *no_letter_rows = language_id.identify_languages(
        documents(texts), languages
    ).collect()
    assert unknown_row.rejected and unknown_row.lang_pred in ("aa", "mixed")
    assert {row[2:] for row in no_letter_rows} == {("und", 0.0, True)}


def test_batch_predictions_match_individual_predictions(languages):
    texts = pa.array([*EDGE_CASE_TEXTS, random_text(random.Random(5), 9)])
    individual_predictions = [
        languages.predict(texts[i : i + 1], 0.5) for i in range(len(texts))
    ]
    assert languages.predict(texts, 0.5) == pa.concat_arrays(individual_predictions)


def test_model_without_labeled_text_predicts_und_and_rejects_only_null_text(table):
    docs_df = table(LABELED_SCHEMA, [("some words", None), (None, "aa")])
    predictions_df = language_id.identify_languages(
        docs_df, language_id.fit_language_model(docs_df)
    ).drop("lang")
    assert_rows(
        predictions_df, [("some words", "und", 0.0, False), (None, "und", 0.0, True)]
    )


def l2_normalize(vector):
    return {key: value / math.hypot(*vector.values()) for key, value in vector.items()}


def test_predictions_match_nearest_centroid_reference(table, documents):
    def count_trigrams(text):
        data = f" {text} ".encode()
        codes = (
            int.from_bytes(data[i : i + 3], "little") for i in range(len(data) - 2)
        )
        return Counter(code * 0x9E3779B1 % 2**32 >> 16 for code in codes)

    def vectorize(text):
        idf = {
            g: 1 + math.log((1 + len(rows)) / (1 + doc_freq[g]))
            for g in count_trigrams(text)
        }
        return l2_normalize(
            {
                g: (1 + math.log(count)) * idf[g]
                for g, count in count_trigrams(text).items()
            }
        )

    rng, langs = random.Random(27), ["aa", "bb", "cc"]
    rows = [(random_text(rng, rng.randint(1, 30), lang), lang) for lang in langs * 15]
    rows += rows[:4] * 9
    doc_freq = Counter(trigram for text, _ in rows for trigram in count_trigrams(text))
    vector_sums = {lang: Counter() for lang in langs}
    for text, lang in set(rows):
        vector_sums[lang].update(vectorize(text))
    centroids = {
        lang: l2_normalize(vector_sum) for lang, vector_sum in vector_sums.items()
    }
    texts = [
        " ".join(random_text(rng, 3, rng.choice(langs)) for _ in range(3))
        for _ in range(50)
    ]
    expected = []
    for doc_id, vector in enumerate(map(vectorize, texts)):
        cosines = {
            lang: sum(w * centroids[lang].get(g, 0) for g, w in vector.items())
            for lang in langs
        }
        nearest = max(langs, key=cosines.get)
        expected.append((doc_id, nearest, pytest.approx(cosines[nearest], 1e-5)))
    model = language_id.fit_language_model(table(LABELED_SCHEMA, rows), clusters=1)
    predictions_df = language_id.identify_languages(documents(texts), model).orderBy(
        "doc_id"
    )
    assert (
        list(
            map(tuple, predictions_df.select("doc_id", "lang_pred", "score").collect())
        )
        == expected
    )


def test_breaks_language_ties_alphabetically(table):
    docs_df = table(LABELED_SCHEMA, [("x", "later"), ("x", "first")])
    predictions_df = language_id.identify_languages(
        docs_df, language_id.fit_language_model(docs_df)
    )
    assert_rows(predictions_df.select("lang_pred"), [("first",)] * 2)


def make_spam_text(rng):
    words = random_words(rng, 30)
    return rng.choice([" !! ".join(words).upper(), " ".join(sorted(words[:3] * 15))])


def test_quality_model_fit_on_bounded_sample_generalizes_to_held_out_texts(
    table, documents
):
    rng = random.Random(6)
    texts = [
        make_spam_text(rng) if n % 4 == 0 else random_text(rng, rng.randint(20, 90))
        for n in range(600)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(400)]
    labels += [(0, 0), (None, 1), (401, None), (402, 7), (10**9, 1)]
    docs_df = documents(texts)
    labels_df = table("doc_id bigint, quality int", labels)
    scored_df = quality.score_quality(
        docs_df, quality.fit_quality_model(docs_df, labels_df, sample_rows=150)
    )
    held_out = scored_df.filter("doc_id >= 400").collect()
    assert np.mean([row.predicted == (row.doc_id % 4 > 0) for row in held_out]) >= 0.98
    assert all(0 <= row.score <= 1 for row in held_out)


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([1] * 9, 0.6, 1), ([0] * 9, 0, 0.4)]
)
def test_quality_model_handles_empty_or_single_class_labels(
    table, documents, labels, low, high
):
    docs_df = documents(EDGE_CASE_TEXTS)
    model = quality.fit_quality_model(
        docs_df, table("doc_id bigint, quality int", enumerate(labels))
    )
    assert all(
        low <= row.score <= high
        for row in quality.score_quality(docs_df, model).collect()
    )


def test_margins_match_dense_reference_model(table, documents, monkeypatch):
    monkeypatch.setattr(quality, "_GRADIENT_TOLERANCE", 1e-9)
    monkeypatch.setattr(quality, "_MAX_EPOCHS", 5000)
    rng = random.Random(28)
    texts = [
        make_spam_text(rng) if n % 3 == 0 else random_text(rng, rng.randint(2, 20))
        for n in range(45)
    ]
    labels = np.array([(n % 3 > 0) != (n % 10 == 0) for n in range(30)], int)
    features, offsets = quality.extract_features(pa.array(texts))
    vocab = np.unique(features[: offsets[len(labels)]])
    indicators = np.array(
        [
            np.isin(vocab, doc_features)
            for doc_features in np.split(features, offsets[1:-1])
        ]
    )

    neg_counts, pos_counts = (
        1 + indicators[: len(labels)][labels == label].sum(axis=0) for label in (0, 1)
    )
    scaled = indicators * np.log(
        pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())
    )
    inputs = np.column_stack(
        (scaled / np.linalg.norm(scaled, axis=1)[:, None], [1] * len(texts))
    )
    signed_inputs = inputs[: len(labels)] * (2 * labels - 1)[:, None]
    alphas = np.zeros(len(labels))
    gram_matrix = signed_inputs @ signed_inputs.T
    for _ in range(100_000):
        alphas = np.clip(
            alphas + (1 - gram_matrix @ alphas) / np.trace(gram_matrix), 0, 1
        )

    labels_df = table("doc_id bigint, quality int", enumerate(labels.tolist()))
    model = quality.fit_quality_model(documents(texts).repartition(3), labels_df)
    expected = inputs @ (alphas @ signed_inputs)
    np.testing.assert_allclose(model.margins(features, offsets), expected, atol=1e-4)


def test_log_count_ratios_match_hand_computed_values():
    ratios = quality.log_count_ratios(np.array([[3, 1, 0], [0, 4, 0]]), smoothing=1)
    np.testing.assert_allclose(ratios, [np.log(1 / 4), np.log(5 / 2), 0])


def test_coordinate_descent_minimizes_regularized_hinge_loss(monkeypatch):
    monkeypatch.setattr(quality, "_GRADIENT_TOLERANCE", 1e-9)
    monkeypatch.setattr(quality, "_MAX_EPOCHS", 5000)
    rng = np.random.default_rng(7)
    indicators = rng.random((40, 6)) < 0.6
    ratios = rng.normal(size=6)
    signs = rng.choice([-1, 1], 40)
    model = quality.dual_coordinate_descent(
        list(map(np.flatnonzero, indicators)), signs, ratios, 2.0
    )
    scaled = indicators * ratios
    inputs = scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-12)

    def loss(params):
        hinge = np.maximum(0, 1 - signs * (inputs @ params[:-1] + params[-1]))
        return params @ params / 2 + 2.0 * hinge.sum()

    fitted_params = np.append(model.weights, model.bias)
    assert all(
        loss(fitted_params) <= loss(fitted_params + 0.01 * step)
        for step in rng.normal(size=(500, 7))
    )
