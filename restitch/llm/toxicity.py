"""Toxicity scoring with a weighted lexicon that can be extended and refitted on labelled documents.

A text's evidence is the sum of the weights of its term matches, normalized by text length. The score is the noisy-OR
probability that either this evidence or the base rate makes the text toxic: ``1 - exp(-(base + evidence))``.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restitch.llm.frames import sample_labelled_texts
from restitch.llm.lexicon import STEM_WILDCARD, Matcher, fold
from restitch.llm.tasks import Columns, map_chunks, map_texts
from restitch.storage.workspace import materialize

# Common abusive English terms by weight: threats and obscenities, insults, and context-dependent terms.
ENGLISH_TERMS = {
    3.0: "asshole*, bitch*, cunt*, dickhead*, drop dead, fuck*, go die, kill yourself, motherfuck*, piece of shit, "
    "scumbag*, slut*, wanker*, whore*",
    1.5: "bastard*, cretin*, dimwit*, douche*, dumbass*, go to hell, halfwit*, idiot*, imbecile*, jackass*, loser*, "
    "lowlife*, moron*, scum, shut up, stupid*, twat*, worthless",
    0.6: "bullshit, clown*, coward*, creep, disgusting, dumb, filthy, fool, freak, garbage, hate you, jerk, liar, "
    "pathetic, shit*, trash, ugly, useless, vermin, vile",
}

# Allowlist of common phrases in which those terms are harmless.
ENGLISH_EXCEPTIONS = (
    "circus clown*",
    "clown fish",
    "clownfish",
    "dumb luck",
    "dumb terminal*",
    "fool proof",
    "freak accident*",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "idiot-proof",
    "jerk chicken",
    "knee jerk",
    "knee-jerk",
    "no stupid question*",
    "not stupid",
    "out the trash",
    "scope creep",
    "soap scum",
    "trash bag*",
    "trash can*",
    "winners and losers",
)

# Evidence is normalized per 100 words. The word count is smoothed so that one match cannot dominate a very short text.
_NORMALIZATION_WORDS = 100
_SMOOTHING_WORDS = 50

_WORD_PATTERN = re.compile(r"[^\W\d_]{3,}")
_STEM_LENGTHS = range(3, 9)
_MINING_BYTES = 2**20
# Minimum log-likelihood ratio for a term's association with toxic texts, relative to chance.
_MIN_SIGNIFICANCE = 10.0
_MIN_PRECISION = 0.6
# Prior weight of a mined term, which applies even if other terms explain every text it occurs in.
_MINED_WEIGHT = 0.15
_PRIOR_STRENGTH = 1.0
_FIT_ITERATIONS = 300
_MIN_WEIGHT = 0.01


def _english_weights() -> dict[str, float]:
    return {
        term: weight
        for weight, terms in ENGLISH_TERMS.items()
        for term in terms.split(", ")
    }


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases that suppress matches, and the base rate applied to every text."""

    weights: Mapping[str, float] = field(default_factory=_english_weights)
    exceptions: tuple[str, ...] = ENGLISH_EXCEPTIONS
    base: float = 0.01

    @cached_property
    def _matcher(self) -> Matcher:
        return Matcher(self.weights, self.exceptions)

    def densities(self, text: str) -> dict[str, float]:
        """Return the match count of each term found in the text, normalized by text length."""
        normalized = fold(text)
        scale = _NORMALIZATION_WORDS / (normalized.count(" ") + 1 + _SMOOTHING_WORDS)
        return {
            term: count * scale
            for term, count in self._matcher.count(normalized).items()
        }

    def assess(self, texts: pa.Array) -> Columns:
        """Return each text's ``score``, its matched ``terms`` and their ``densities``."""
        matches = [self.densities(text) for text in texts.to_pylist()]
        evidence = np.array(
            [
                sum(self.weights[term] * density for term, density in row.items())
                for row in matches
            ]
        )
        return {
            "score": -np.expm1(-(self.base + evidence)),
            "terms": [list(row) for row in matches],
            "densities": [list(row.values()) for row in matches],
        }


def score_toxicity(documents: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the matched ``terms``. Does not shuffle.

    Texts with no matches, including null and empty texts, get the base rate score.
    """
    return documents.withColumns(
        map_texts(
            documents.sparkSession, lexicon.assess, "score DOUBLE, terms ARRAY<STRING>"
        )
    )


def train_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = Lexicon(),
    *,
    max_rows: int = 20_000,
    max_terms: int = 2_000,
) -> Lexicon:
    """Extend ``seed_lexicon`` with up to ``max_terms`` mined toxic words and stems, and fit all weights to the labels.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic). Training uses a uniform sample of at most ``max_rows``
    labelled rows, deduplicated by text; only their matches are collected to the driver. Returns ``seed_lexicon``
    unchanged unless both classes are present.
    """
    examples = materialize(
        sample_labelled_texts(documents, labels, max_rows), "toxicity-examples"
    )
    label_counts = dict(examples.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return seed_lexicon
    mined_terms = _mine_toxic_terms(
        examples, label_counts[1] / (label_counts[0] + label_counts[1]), max_terms
    )
    prior = replace(
        seed_lexicon,
        weights=dict.fromkeys(mined_terms, _MINED_WEIGHT) | dict(seed_lexicon.weights),
    )
    matches = map_texts(
        documents.sparkSession,
        prior.assess,
        "terms ARRAY<STRING>, densities ARRAY<DOUBLE>",
    )
    return _fit_weights(
        prior, examples.withColumns(matches).drop("text").toArrow().combine_chunks()
    )


def _count_terms(examples: pa.RecordBatch) -> Columns:
    counts, toxic_counts = Counter(), Counter()
    for text, label in zip(examples["text"].to_pylist(), examples["label"].to_pylist()):
        words = set(_WORD_PATTERN.findall(fold(text)))
        terms = words | {
            word[:length] + STEM_WILDCARD
            for length in _STEM_LENGTHS
            for word in words
            if len(word) >= length
        }
        counts.update(terms)
        toxic_counts.update(terms if label else ())
    return {
        "term": list(counts),
        "texts": list(counts.values()),
        "toxic": [toxic_counts.get(term, 0) for term in counts],
    }


def _mine_toxic_terms(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> list[str]:
    """Return the words and stems that occur mostly in toxic texts, ranked by log-likelihood ratio (LLR)."""
    counts = map_chunks(
        examples, _count_terms, "term STRING, texts BIGINT, toxic BIGINT", _MINING_BYTES
    )
    terms = counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), (F.sum("toxic") / F.sum("texts")).alias("share")
    )
    precision = F.col("share")
    non_toxic_llr = F.when(
        precision < 1, (1 - precision) * F.log((1 - precision) / (1 - toxic_rate))
    ).otherwise(0.0)
    llr = F.col("texts") * (precision * F.log(precision / toxic_rate) + non_toxic_llr)
    significant_terms = terms.filter(
        (precision >= max(_MIN_PRECISION, toxic_rate)) & (llr >= _MIN_SIGNIFICANCE)
    )
    return [
        row.term
        for row in significant_terms.orderBy(llr.desc(), "term")
        .limit(max_terms)
        .collect()
    ]


def _fit_weights(prior: Lexicon, examples: pa.Table) -> Lexicon:
    """Fit maximum a posteriori weights by expectation-maximization, with the prior weights as a gamma prior's mode.

    Each toxic text is attributed to its terms in proportion to their evidence, so a word that merely co-occurs with
    abusive terms is explained away by them.
    """
    terms = list(prior.weights)
    prior_weights = np.array(list(prior.weights.values()))
    labels = examples["label"].to_numpy()
    text_indices = pc.list_parent_indices(examples["terms"]).to_numpy()
    term_indices = pc.index_in(
        pc.list_flatten(examples["terms"]), value_set=pa.array(terms, pa.string())
    ).to_numpy()
    density = pc.list_flatten(examples["densities"]).to_numpy()
    exposure = np.bincount(term_indices, density, len(terms)) + _PRIOR_STRENGTH

    weights, base = np.ones(len(terms)), prior.base
    for _ in range(_FIT_ITERATIONS):
        attribution = labels / -np.expm1(
            -(
                base
                + np.bincount(
                    text_indices, weights[term_indices] * density, len(labels)
                )
            )
        )
        expected_counts = weights * np.bincount(
            term_indices, density * attribution[text_indices], len(terms)
        )
        weights = (expected_counts + _PRIOR_STRENGTH * prior_weights) / exposure
        base = (base * math.fsum(attribution) + 1) / (len(labels) + 1)
    pruned_weights = {
        term: round(weight, 6)
        for term, weight in zip(terms, weights.tolist())
        if weight >= _MIN_WEIGHT
    }
    return replace(prior, weights=pruned_weights, base=round(base, 9))
