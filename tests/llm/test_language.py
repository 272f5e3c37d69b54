"""Tests for language identification."""

import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from restitch.llm.language import (
    identify_languages,
    keep_known_languages,
    train_language_model,
)
from restitch.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    read_stored_rows,
)

TRAINING_ROWS = [
    (n, generate_text(n, 60, lang), lang) for n in range(5) for lang in SYLLABLES
]
TRAINING_ROWS += [(None, None, "ka"), (7, "unlabelled", None), TRAINING_ROWS[0]]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(create_documents_df(spark, TRAINING_ROWS))


def features(word, size):
    padded = f" {word} " if size > 1 else word
    return (
        [padded[start : start + size] for start in range(len(padded) - size + 1)]
        if size
        else [word]
    )


def brute_force_scores(text):
    words_by_lang = defaultdict(list)
    for _, training_text, lang in TRAINING_ROWS:
        words_by_lang[lang] += re.findall(r"[^\W\d_]+", (training_text or "").lower())
    log_probs_by_size = {}
    for size in range(5):
        for lang in SYLLABLES:
            counts = Counter(
                f
                for word in (set(words_by_lang[lang]) if size else words_by_lang[lang])
                for f in features(word, size)
            )
            log_probs_by_size.setdefault(size, {}).update(
                {(f, lang): math.log(n / counts.total()) for f, n in counts.items()}
            )

    totals = dict.fromkeys(SYLLABLES, 0.0)
    words = re.findall(r"[^\W\d_]+", text.lower())
    for word in words:
        for size in (0, 4, 3, 2, 1):
            log_probs = log_probs_by_size[size]
            if known_features := [
                f
                for f in features(word, size)
                if any((f, lang) in log_probs for lang in SYLLABLES)
            ]:
                for lang in SYLLABLES:
                    totals[lang] += sum(
                        log_probs.get((f, lang), min(log_probs.values()) - 1)
                        for f in known_features
                    ) / len(known_features)
                break
    exp_scores = {
        lang: math.exp(total / math.sqrt(len(words))) for lang, total in totals.items()
    }
    return {
        lang: value / sum(exp_scores.values()) for lang, value in exp_scores.items()
    }


@pytest.mark.parametrize(
    "text", ["Ka sv", "kakakikutoto öröröd", "qqqö", "Жазошеливу, kaki! ki", "xk"]
)
def test_scores_match_brute_force(model, text):
    expected = brute_force_scores(text)
    actual = model.predict(pa.array([text]))
    assert actual["lang_pred"].to_pylist() == [max(expected, key=expected.get)]
    assert actual["score"] == pytest.approx([max(expected.values())])


def test_handles_edge_case_texts(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "東京"),
        (None, generate_text(9, 30_000, "sv")),
        (None, generate_text(9, 30_000, "sv")),
    ]
    result = identify_languages(create_documents_df(spark, rows), model).collect()
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in result}
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    assert {
        doc_id for doc_id, prediction in predictions.items() if prediction == ("und", 0)
    } == {0, 1, 2, 5}
    assert predictions[20] == ("ka", pytest.approx(1 / 3)) and predictions[None] == (
        "sv",
        1,
    )


def test_filter_keeps_known_languages_and_preserves_columns(spark, model):
    documents = create_documents_df(
        spark, [(1, generate_text(50, 5, "zh")), (2, "東京"), (3, None), (4, "42")]
    )
    assert (
        keep_known_languages(documents, model).collect()
        == documents.filter("doc_id = 1").collect()
    )


def test_small_model_falls_back_to_ngrams(spark):
    small_model = train_language_model(
        create_documents_df(spark, TRAINING_ROWS), max_features=300
    )
    assert (
        sum(
            len(table.gains)
            for table in [small_model.words, *small_model.ngrams.values()]
        )
        <= 300
    )
    texts = pa.array([generate_text(99, 8, lang) for lang in SYLLABLES])
    assert small_model.predict(texts)["lang_pred"].to_pylist() == list(SYLLABLES)


def test_model_trained_without_labels_rejects_only_texts_without_letters(spark):
    documents = create_documents_df(spark, [(1, "some words"), (2, "42"), (3, None)])
    empty_model = train_language_model(documents)
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(documents, empty_model).collect()
    } == {("und", 0)}
    assert [
        row.doc_id for row in keep_known_languages(documents, empty_model).collect()
    ] == [1]


def test_held_out_accuracy(spark, data_root):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_stored_rows(data_root / "sf0.01", "documents")
    }
    result = document_languages(spark, str(data_root / "sf0.01")).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert (
        len(result) == len(labels)
        and len(is_correct) > 200
        and sum(is_correct) >= 0.99 * len(is_correct)
    )
