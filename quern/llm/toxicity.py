"""Toxic passage detection using maximal scoring segments of token log-odds.

Tokens that are significantly more frequent in toxic documents are scored by their log-odds under a
Dirichlet prior; all others get a small negative background score. One linear scan finds every
maximal segment (Ruzzo and Tompa 1999). A clean text of ``n`` tokens is expected to contain
``K n exp(-S)`` segments that score ``S`` or more (Karlin and Altschul 1990), which gives each
segment an extreme-value p-value adjusted for text length. The combined evidence is calibrated on
held-out folds.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    desc,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    struct,
)

from quern.functions.seeded import seeded_hash
from quern.llm.rows import arrow_schema, flat_map_rows, text_or_empty
from quern.llm.shingles import shingle_hashes
from quern.llm.small_models import fit_logistic, sigmoid
from quern.sources.tables import snapshot

TOKEN_PATTERN = re.compile(r"\w+")
MAX_EXAMPLES, MAX_TOKENS = 50_000, 50_000
FOLDS = 5
FAMILY_SHINGLE_WORDS = 5
# Dirichlet pseudo-count per token, in documents, split between the classes in proportion to size.
PRIOR_DOCUMENTS = 5.0
# Minimum likelihood-ratio statistic and log-odds for a token to be included in the lexicon.
MIN_G_STATISTIC, MIN_LOG_ODDS = 12.0, 1.5
SIGNIFICANCE = 0.01

SCORE_SCHEMA = "score double, passages array<struct<start: int, stop: int, log_odds: double, p_value: double>>"


class Segment(NamedTuple):
    """The token range ``[start, stop)``, with the cumulative score before and after it."""

    start: int
    stop: int
    low: float
    high: float

    @property
    def score(self) -> float:
        """The sum of the tokens' scores."""
        return self.high - self.low


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], background: float
) -> list[Segment]:
    """Find all maximal scoring segments in time linear in the number of ``hits``.

    ``hits`` are (position, score) pairs with positive scores. Every other position scores
    ``background``, which is negative.
    """
    segments, predecessors, hit_sum = [], [], 0.0
    for hit_idx, (pos, score) in enumerate(hits):
        low = hit_sum + (pos - hit_idx) * background
        segment = Segment(pos, pos + 1, low, low + score)
        hit_sum = hit_sum + score
        candidate_idx = len(segments) - 1
        while candidate_idx >= 0:
            candidate = segments[candidate_idx]
            predecessor_idx = predecessors[candidate_idx]
            if candidate.low < segment.low:
                if candidate.high >= segment.high:
                    break
                segment = Segment(
                    candidate.start, segment.stop, candidate.low, segment.high
                )
                del segments[candidate_idx:], predecessors[candidate_idx:]
            candidate_idx = predecessor_idx
        segments.append(segment)
        predecessors.append(candidate_idx)
    return segments


@dataclass(frozen=True)
class Lexicon:
    """The log-odds of discriminative tokens, and the ``background`` score for all others."""

    log_odds: Mapping[str, float]
    background: float

    def segments(self, tokens: Sequence[str]) -> list[Segment]:
        """Return the maximal scoring segments of a token sequence."""
        hits = compress(count(), map(self.log_odds.__contains__, tokens))
        return find_maximal_segments(
            ((pos, self.log_odds[tokens[pos]]) for pos in hits), self.background
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with a logistic calibration from evidence to log-odds.

    ``chance_rate`` is the Karlin-Altschul constant K for clean text.
    """

    lexicon: Lexicon
    chance_rate: float
    intercept: float
    slope: float

    def assess(self, text: str) -> tuple[float, list[tuple[int, int, float, float]]]:
        """Return a text's toxicity probability and its significant passages as token ranges."""
        tokens = _tokenize(text)
        segments = self.lexicon.segments(tokens)
        neg_log_ps = _neg_log_p_values(
            [s.score for s in segments], self.chance_rate * len(tokens)
        )
        passages = [
            (segment.start, segment.stop, segment.score, math.exp(-neg_log_p))
            for segment, neg_log_p in zip(segments, neg_log_ps, strict=True)
            if math.exp(-neg_log_p) <= SIGNIFICANCE
        ]
        return (
            float(sigmoid(self.intercept + self.slope * _combine_evidence(neg_log_ps))),
            passages,
        )

    def assessment(self) -> Column:
        """Apply ``assess`` to the ``text`` column, giving a ``score`` and ``passages`` struct."""
        result_type = pa.struct(arrow_schema(SCORE_SCHEMA))

        @arrow_udf(SCORE_SCHEMA)
        def assess_toxicity(texts: pa.Array) -> pa.Array:
            return pa.array([self.assess(text.as_py()) for text in texts], result_type)

        return assess_toxicity(make_valid_utf8(text_or_empty()))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used to measure accuracy."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on a deterministic sample of at most ``max_examples`` labelled ids.

    ``labels`` has ``doc_id`` and a 0/1 ``toxic``. Null ids and labels are skipped, and an id with
    both labels counts as toxic. If either class has no examples, the lexicon is empty and every
    text gets the same probability, which is below 0.5 unless the examples are toxic.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    tokens, doc_freqs, token_totals = _count_tokens(examples)
    fold_lexicons = [
        _build_lexicon(
            tokens,
            doc_freqs.sum(axis=1) - doc_freqs[:, fold],
            token_totals.sum(axis=0) - token_totals[fold],
        )
        for fold in range(FOLDS)
    ]

    def score_out_of_fold(
        fold: int, toxic: int, n_tokens: int, text: str
    ) -> Iterator[tuple]:
        yield toxic, n_tokens, [
            s.score for s in fold_lexicons[fold].segments(_tokenize(text))
        ]

    scored = flat_map_rows(
        examples, score_out_of_fold, "toxic int, n_tokens long, scores array<double>"
    )
    rows = sorted(scored.limit(max_examples).collect())
    n_clean_segments = sum(len(row.scores) for row in rows if not row.toxic)
    chance_rate = float(
        (n_clean_segments + 1) * math.exp(MIN_LOG_ODDS) / (token_totals[:, 0].sum() + 1)
    )

    evidence = [
        _combine_evidence(_neg_log_p_values(r.scores, chance_rate * r.n_tokens))
        for r in rows
    ]
    x = np.column_stack([np.ones(len(rows)), evidence])
    coefs = fit_logistic(
        x, np.array([r.toxic for r in rows]), np.array([-2.0, 1.0]), penalty=0.1
    )
    # Drop tokens selected in only a minority of folds, since the calibration does not reflect them.
    is_stable = [
        2 * sum(token in lex.log_odds for lex in fold_lexicons) > FOLDS
        for token in tokens
    ]
    stable_tokens = list(compress(tokens, is_stable))
    lexicon = _build_lexicon(
        stable_tokens, doc_freqs[is_stable].sum(axis=1), token_totals.sum(axis=0)
    )
    return ToxicityModel(lexicon, chance_rate, *coefs.tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1 and significant toxic ``passages``.

    Null or empty text gets the same score as any text with no lexicon tokens. Rows are scored
    independently, so null and duplicate ids are preserved. Texts are never truncated; other
    columns are not read.
    """
    return docs.select("doc_id", model.assessment().alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows whose ``score_toxicity`` score is below ``threshold``."""
    return docs.filter(model.assessment()["score"] < threshold)


def _tokenize(text: str) -> list[str]:
    return TOKEN_PATTERN.findall(text.lower())


def _neg_log_p_values(scores: Iterable[float], search_space: float) -> list[float]:
    """Return ``-log(p)`` for each Gumbel p-value ``p = 1 - exp(-search_space * exp(-score))``."""
    normalized_scores = (score - math.log(search_space) for score in scores)
    return [
        x if x > 30 else -math.log(-math.expm1(-math.exp(-x)))
        for x in normalized_scores
    ]


def _combine_evidence(neg_log_ps: Sequence[float]) -> float:
    """Return ``log1p`` of the sum of significant values, or of the maximum if there are none."""
    significant_sum = sum(
        value for value in neg_log_ps if math.exp(-value) <= SIGNIFICANCE
    )
    return math.log1p(significant_sum or max(neg_log_ps, default=0.0))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a deduplicated sample with ``fold``, ``toxic``, ``n_tokens`` and ``text``.

    Near-duplicates are grouped by minimum shingle hash, keeping one text per group and label.
    Counting every copy would make all of the group's rare words look discriminative.
    """

    def fingerprint_example(toxic: int, text: str) -> Iterator[tuple]:
        tokens = _tokenize(text)
        shingles = shingle_hashes(tokens, min(FAMILY_SHINGLE_WORDS, len(tokens)))
        yield int(shingles.min()) >> 1, toxic, len(tokens), text

    sample = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(seeded_hash("toxicity", "doc_id"))
        .limit(max_examples)
    )
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    labelled = texts.join(broadcast(snapshot(sample)), "doc_id").select("toxic", "text")
    return snapshot(
        flat_map_rows(
            labelled,
            fingerprint_example,
            "family long, toxic int, n_tokens long, text string",
        )
        .groupBy("family", "toxic")
        .agg(F.max(struct("n_tokens", "text")).alias("longest"))
        .select(pmod("family", lit(FOLDS)).alias("fold"), "toxic", "longest.*")
    )


def _count_tokens(examples: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return candidate tokens, plus document frequencies and token totals by fold and class."""
    token_totals = np.zeros((FOLDS, 2))
    for fold, toxic, n_tokens in (
        examples.groupBy("fold", "toxic").sum("n_tokens").collect()
    ):
        token_totals[fold, toxic] = n_tokens

    def extract_distinct_tokens(cell: int, text: str) -> Iterator[tuple]:
        yield cell, list(set(_tokenize(text)))

    cells = examples.select(2 * col("fold") + col("toxic"), "text")
    clean, toxic = (count_if(col("cell") % 2 == label) for label in (0, 1))
    cell_counts = array(*(count_if(col("cell") == cell) for cell in range(2 * FOLDS)))
    clean_total, toxic_total = token_totals.sum(axis=0).tolist()
    excess = toxic - math.e * clean * toxic_total / max(clean_total, 1)
    candidates = (
        flat_map_rows(cells, extract_distinct_tokens, "cell int, tokens array<string>")
        .select("cell", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(cell_counts.alias("holders"), excess.alias("excess"))
        .filter(col("excess") > 1)
        .orderBy(desc("excess"), "token")
        .limit(MAX_TOKENS)
        .collect()
    )
    doc_freqs = np.array([row.holders for row in candidates]).reshape(-1, FOLDS, 2)
    return [row.token for row in candidates], doc_freqs, token_totals


def _build_lexicon(
    tokens: Sequence[str], doc_freqs: np.ndarray, token_totals: np.ndarray
) -> Lexicon:
    """Build a lexicon from per-class document frequencies and token totals."""
    if not token_totals.all():
        return Lexicon({}, -1.0)
    priors = token_totals / token_totals.sum()
    rates = (doc_freqs + PRIOR_DOCUMENTS * priors) / (
        token_totals + PRIOR_DOCUMENTS * priors * len(tokens)
    )
    log_odds = np.log(rates[:, 1] / rates[:, 0])
    expected = np.maximum(doc_freqs.sum(axis=1, keepdims=True), 1) * priors
    g_statistic = 2 * (doc_freqs * np.log(np.maximum(doc_freqs, 1) / expected)).sum(
        axis=1
    )
    is_selected = (g_statistic >= MIN_G_STATISTIC) & (log_odds >= MIN_LOG_ODDS)
    scores = dict(
        zip(compress(tokens, is_selected), log_odds[is_selected].tolist(), strict=True)
    )
    clean_rate, toxic_rate = rates[is_selected].sum(axis=0).tolist()
    # When hits are rare, the log-odds of a non-hit is approximately the difference in hit rates.
    return Lexicon(scores, clean_rate - toxic_rate)
