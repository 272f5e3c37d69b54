"""Tests for lexicon matching and toxicity scoring. All insults, plain or obfuscated, are synthetic test data."""

import random
import re
from collections import Counter
from statistics import fmean

import pyarrow as pa
import pytest

from restitch.llm.lexicon import Matcher, fold
from restitch.llm.queries import document_toxicity
from restitch.llm.toxicity import Lexicon, score_toxicity, train_lexicon
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_stored_rows,
)

MATCHER = Matcher(
    ["idiot*", "ass", "loser", "shut up", "trash", "fail", "bête"], ["trash can*"]
)
LABELS_SCHEMA = "doc_id LONG, label INT"


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("IDIOT!! Idiots, idiot$$$", {"idiot*": 3}),
        ("1d10t l0s3r 1oser a$$ @ss", {"idiot*": 1, "loser": 2, "ass": 2}),
        ("іdіоt ＬＯＳＥＲ 𝐚𝐬𝐬 id​iot ídìot", {"idiot*": 3, "loser": 1, "ass": 1}),
        ("Shut \n up", {"shut up": 1}),
        ("class assets closer 455 fall bete", {}),
        ("trash cans, tr4sh can, just trash", {"trash": 1}),
        ("BÊTE bête", {"bête": 2}),
    ],
)
def test_matcher_handles_obfuscation_word_boundaries_and_allowlist(text, expected):
    assert MATCHER.count(fold(text)) == expected


def test_match_counts_equal_per_term_regex_search():
    terms = ["ka", "kaki", "ka*", "to ni", "mori*", "ya ya"]
    text = fold(generate_text(1, 5_000))
    patterns = {
        term: rf"(?=\b{term[:-1]})" if term.endswith("*") else rf"(?=\b{term}\b)"
        for term in terms
    }
    assert Matcher(terms).count(text) == Counter(
        {term: len(re.findall(patterns[term], text)) for term in terms}
    )
    assert Matcher([]).count(text) == {}


def test_scores_increase_with_term_weight_and_decrease_with_length():
    texts = [
        "you scumbag",
        "you fool",
        "you fool " + generate_text(1, 2_000),
        "take out the trash",
    ]
    scores = Lexicon().assess(pa.array(texts))["score"].tolist()
    assert scores == sorted(set(scores), reverse=True) and scores[1] > 0.3 > scores[2]


def test_edge_case_texts_score_at_base_rate(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "idiot " * 50_000)] * 2]
    result = score_toxicity(create_documents_df(spark, rows)).collect()
    assert Counter((round(row.score, 2), *row.terms) for row in result) == {
        (0.01,): len(EDGE_CASE_TEXTS),
        (1.0, "idiot*"): 2,
    }


def test_training_learns_new_stems_and_downweights_benign_terms(spark):
    rng = random.Random(1)
    slurs = [
        " ".join("grumb" + rng.choice(["le", "o", "ix"]) for _ in range(2))
        for _ in range(200)
    ]
    rows = [
        (n, f"{generate_text(n)} garbage {slurs[n] if n % 5 == 0 else ''}")
        for n in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(200)], LABELS_SCHEMA
    )
    lexicon = train_lexicon(create_documents_df(spark, rows), labels_df)
    texts = pa.array(
        [f"{generate_text(900)} {term}" for term in ("grumbaz", "garbage", "idiot")]
    )
    unseen_form_score, benign_score, seed_term_score = lexicon.assess(texts)["score"]
    assert unseen_form_score > 0.3 and seed_term_score > 0.3 and benign_score < 0.1


def test_single_class_training_returns_seed_lexicon(spark):
    assert (
        train_lexicon(
            create_documents_df(spark, [(1, "a")]),
            spark.createDataFrame([(1, 0)], LABELS_SCHEMA),
        )
        == Lexicon()
    )


def test_held_out_precision_and_recall(spark, data_root):
    labels = {
        row["doc_id"]: row for row in read_stored_rows(data_root / "sf0.1", "labels")
    }
    result = document_toxicity(spark, str(data_root / "sf0.1")).collect()
    eval_pairs = [
        (labels[row.doc_id], row.predicted)
        for row in result
        if row.held_out and row.doc_id in labels
    ]
    assert all(row.predicted == (row.score >= 0.3) for row in result)
    assert fmean(label["toxic"] for label, predicted in eval_pairs if predicted) >= 0.95
    assert (
        fmean(
            predicted
            for label, predicted in eval_pairs
            if label["toxic"] and label["quality"]
        )
        >= 0.95
    )
    # Overall recall is lower: some low-quality documents are labelled toxic but no longer contain abusive text.
    assert fmean(predicted for label, predicted in eval_pairs if label["toxic"]) >= 0.9
