"""A toxicity classifier trained by weak supervision.

1. Lexicon voters are grown from labelled documents: again and again the word, or beginning
   of words, that marks the most toxic documents not yet explained, and hardly any clean
   one. Shorter and longer beginnings of each join as further, strongly correlated voters,
   beside pattern voters for shouting, masked words and direct insults.
2. A generative label model learns from the votes on short passages, which have no labels
   of their own, how often each voter is right. Voters that fire together more often than
   the label explains share one voice. Passages with the same votes are counted, not kept,
   so that long texts don't need more memory.
3. A linear classifier is trained on the model's posterior labels of the passages.

Only the fit sees labels, and it reads at most ``max_rows`` labelled documents. A score
depends on the text alone, and on the whole of it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm.tables import id_and_text, read_table, stored

WORD = re.compile(r"\w+")
PREFIXES = (4, 5, 6)
PASSAGE_WORDS = 40
# Pattern voters: what a text must contain for the pattern to be tried, and the pattern.
PATTERNS = {
    "!shouting": ((), re.compile(r"(?:[A-ZÀ-ÖØ-Þ]{3,}\W+){4}")),
    "!masked": (("**", "##", "$$", "@@"), re.compile(r"[^\W\d_][*#$@]{2,}[^\W\d_]")),
    "!insult": (
        ("you", "You", "YOU"),
        re.compile(r"\byou(?:['’]re| are)? (?:an? )?(?:idiot|moron|loser|fool|clown)s?\b", re.IGNORECASE),
    ),
}
CLEAN_PRIOR = 0.05


def terms(text: str) -> set[str]:
    """The words of a text, and their beginnings marked with a star."""
    found = set(WORD.findall(text.lower()))
    return found | {w[:k] + "*" for w in found for k in PREFIXES if len(w) > k}


@dataclass(frozen=True)
class Classifier:
    """A bias and one weight per voter; the score is the logistic function of their sum."""

    bias: float
    weights: dict[str, float]

    def scores(self, texts: list[str]) -> np.ndarray:
        votes = voter_hits(texts, list(self.weights))
        return 1 / (1 + np.exp(-(self.bias + votes @ np.fromiter(self.weights.values(), float, len(self.weights)))))


def voter_hits(texts: list[str], voters: list[str]) -> np.ndarray:
    """A 0/1 matrix: which voter fires on which text."""
    column = {v: k for k, v in enumerate(voters)}
    stems = {len(v) - 1 for v in voters if v.endswith("*")}
    starts = {v.rstrip("*") for v in voters if not v.startswith("!")}
    starts = sorted(s for s in starts if not any(s != t and s.startswith(t) for t in starts))
    patterns = [(column[name], *p) for name, p in PATTERNS.items() if name in column]
    hits = np.zeros((len(texts), len(voters)), np.float64)
    for row, text in enumerate(texts):
        lower = text.lower()
        for start in starts:
            for word in _words_from(lower, start):
                for name in (word, *(word[:k] + "*" for k in stems if len(word) > k)):
                    if name in column:
                        hits[row, column[name]] = 1
        for k, needed, pattern in patterns:
            if not needed or any(n in text for n in needed):
                hits[row, k] = pattern.search(text) is not None
    return hits


def _words_from(text: str, start: str) -> set[str]:
    """The different words of ``text`` that begin with ``start``."""
    found, at = set(), text.find(start)
    while at >= 0:
        if at == 0 or not WORD.match(text, at - 1):
            found.add(WORD.match(text, at).group())
        at = text.find(start, at + 1)
    return found


def grow_lexicon(texts: list[str], toxic: np.ndarray, least: int = 3, most: int = 200) -> list[str]:
    """Terms that together explain the toxic texts, with their longer and shorter beginnings.

    Equal texts count once.
    """
    marks = dict(zip(texts, toxic))
    bad = [terms(t) for t, mark in marks.items() if mark]
    total = Counter({w: n for w, n in Counter(w for f in bad for w in f).items() if n >= least})
    clean = Counter(w for t, mark in marks.items() if not mark for w in total.keys() & terms(t))
    gain, chosen = {w: n - 20 * clean[w] for w, n in total.items()}, []
    while gain and len(chosen) < most:
        best = max(gain, key=lambda w: (gain[w], total[w] - 20 * clean[w], -len(w), w))
        if gain[best] < least:
            break
        chosen.append(best)
        for found in bad:
            if best in found:
                for w in found & gain.keys():
                    gain[w] -= 1
        bad = [f for f in bad if best not in f]
    # Words that mark toxic texts nearly as often as the chosen ones, though these explain them already.
    floor = max(least, min((total[w] for w in chosen), default=0) // 2, len(marks) // 200)
    chosen += [w for w in total if not w.endswith("*") and total[w] >= floor and not clean[w] and w not in chosen][:most]
    related = {w[:k] + "*" for w in chosen for k in PREFIXES if len(w.rstrip("*")) > k}
    return sorted({*chosen, *(w for w in related if total[w] >= least and not clean[w])})


def counted_votes(texts: Iterable[str], voters: list[str], block: int = 10_000) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of votes that the texts get, and how many texts get each."""
    counts, texts = Counter(), iter(texts)
    while part := list(islice(texts, block)):
        counts.update(map(bytes, voter_hits(part, voters).astype(np.uint8)))
    rows = np.frombuffer(b"".join(counts), np.uint8).reshape(len(counts), len(voters))
    return rows.astype(np.float64), np.fromiter(counts.values(), np.float64, len(counts))


def passages(texts: list[str]) -> Iterator[str]:
    """The texts in pieces of ``PASSAGE_WORDS`` words."""
    for text in texts:
        cuts = [m.start() for m in WORD.finditer(text)][::PASSAGE_WORDS]
        yield from (text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)]))


def label_model(
    votes: np.ndarray, counts: np.ndarray, known: np.ndarray, toxic: np.ndarray, rounds: int = 25
) -> np.ndarray:
    """P(toxic) of each row of ``votes``, which stands for ``counts`` passages, by expectation maximisation.

    A voter that fires is evidence, a silent one abstains. How often each one is right is
    learned from how the votes agree, starting from its votes on texts with ``known`` votes
    and ``toxic`` labels. The evidence of a voter is divided by how many voters it is
    correlated with, given the label.
    """
    right, wrong = known[toxic == 1].sum(axis=0) + 0.05, known[toxic == 0].sum(axis=0) + 0.05
    posterior = np.where(votes.any(axis=1), 0.9, CLEAN_PRIOR / 10)
    for _ in range(rounds):
        on_toxic, on_clean = (counts * posterior) @ votes + right, (counts * (1 - posterior)) @ votes + wrong
        rates = np.minimum(on_toxic / (counts @ posterior + len(known)), 1), on_clean / (counts.sum() + len(known))
        rest = votes - np.outer(posterior, rates[0]) - np.outer(1 - posterior, rates[1])
        cov = (rest.T * counts) @ rest
        scale = np.sqrt(np.maximum(np.diag(cov), 1e-9))
        related = np.abs(cov / np.outer(scale, scale))
        voice = 1 / np.maximum(1, np.where(related > 0.3, related, 0).sum(axis=1))
        prior = np.log(CLEAN_PRIOR / (1 - CLEAN_PRIOR))
        odds = prior + votes @ ((np.log(on_toxic / on_clean) - prior) * voice)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def logistic_fit(
    votes: np.ndarray, counts: np.ndarray, target: np.ndarray, decay: float = 1e-5, rounds: int = 60
) -> tuple[float, np.ndarray]:
    """Bias and weights by Newton's method, with a small penalty on the weights."""
    x = np.hstack([np.ones((len(votes), 1)), votes])
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], decay * counts.sum())
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (p - target)) + penalty * w
        step = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), w[1:]


def fit(texts: list[str], toxic: np.ndarray) -> Classifier:
    """A classifier from labelled texts; without toxic ones every score is near zero."""
    voters = [*grow_lexicon(texts, toxic), *PATTERNS]
    votes, counts = counted_votes(passages(texts), voters)
    if not len(votes):
        return Classifier(float(np.log(CLEAN_PRIOR)), {})
    marks, known = np.asarray(toxic), voter_hits(texts, voters)
    bias, weights = logistic_fit(votes, counts, label_model(votes, counts, known, marks))
    # Small weights count too: voters that fire together share one strong weight.
    return Classifier(bias, dict(zip(voters, weights.tolist())))


def toxicity(text: Column, model: Classifier) -> Column:
    """The score of each text, from 0 to 1; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()), dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 6_000) -> Classifier:
    """Fit on labelled documents that aren't held out, ``max_rows`` at most, chosen by a hash of the id."""
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    chosen = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows), "labels")
    rows = id_and_text(docs, "doc_id", "text").join(F.broadcast(chosen), F.col("id") == F.col("doc_id"))
    rows = rows.select("id", "text", "toxic").toPandas().sort_values(["id", "text", "toxic"])
    return fit(rows["text"].tolist(), rows["toxic"].to_numpy())


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its toxicity score, learned from labels of documents that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
