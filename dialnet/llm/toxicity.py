"""Score texts for toxicity with a learned lexicon that tolerates misspellings.

Terms that labelled toxic texts use far more often than others form a trie.
Intersecting it with a Levenshtein automaton finds every word within one edit of a
term.  Each hit counts with its term's weight, apart for exact and misspelled
words and for words that are quoted or reported rather than used, and a logistic
model learned from the same labels turns the counts into a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialnet.llm.common import stored
from dialnet.sources.tables import read_table

# Labelled texts that the lexicon and the model are fitted on, about so many at most.
TRAINING_ROWS = 40_000
# Toxic texts that must use a term of the lexicon.
MIN_TEXTS = 3
# Log odds from which a term is telling.
MIN_WEIGHT = 2.0
# Shorter terms must be spelled exactly.
MIN_FUZZY_CHARS = 5

WORD = re.compile(r"[^\W_]+")
# Characters before a hit that may show it to be quoted or reported.
WINDOW_CHARS = 60
# A quotation opens after white space and closes before white space or punctuation; between its
# marks stand at most three words before the hit and three after it.
OPEN_QUOTE = re.compile(r"""(?:\A|(?<=[\s(\[]))["'`“„«»‘‹›]\s*(?:[^\s"`“”„«»‹›]+\s+){0,3}\Z""")
CLOSE_QUOTE = re.compile(r"""(?:\s+[^\s"`“”„«»‹›]+?){0,3}\s*[.,;:!?]?["'`“”«»’‹›](?!\w)""")
REPORTING = re.compile(r"\b(?:quot\w+|said|says|wrote|called|the (?:word|term)|zitat\w*|sagte|nannte|das wort|citation|"
                       r"disait|appelé|le mot|cita\w*|dijo|llamó|la palabra)\b")


def words_of(text: str | None) -> list[str]:
    """Lower-case words; null and empty texts have none."""
    return WORD.findall((text or "").lower())


class FuzzyLexicon:
    """A lexicon trie intersected with a Levenshtein automaton of one edit.

    A state is the set of trie nodes a prefix can have reached and the edits it
    took.  Transitions are worked out when first needed and kept, so that words
    are then read one table lookup per character; most leave the trie early.
    """

    KEPT_TRANSITIONS = 1_000_000

    def __init__(self, weights: dict[str, float]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.weights = weights
        for term in weights:
            node = 0
            for char in term:
                node = self.children[node].setdefault(char, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.term.append(None)
            self.term[node] = term
        self._forget()

    def _forget(self) -> None:
        self.states: dict[frozenset, int] = {}
        self.sets: list[dict[int, int]] = []
        self.moves: list[dict[str, int]] = []
        self.matches: list[tuple[float, bool] | None] = []
        self.kept = 0
        self.start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        """The number of a state; -1 if nothing can match any more."""
        for node, edits in list(reached.items()):
            if edits == 0:  # a character of the term may be missing from the word
                for child in self.children[node].values():
                    reached.setdefault(child, 1)
        if not reached:
            return -1
        key = frozenset(reached.items())
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(reached)
            self.moves.append({})
            ends = [(edits, -self.weights[t]) for node, edits in reached.items()
                    if (t := self.term[node]) and (edits == 0 or len(t) >= MIN_FUZZY_CHARS)]
            self.matches.append((-min(ends)[1], min(ends)[0] == 0) if ends else None)
        return self.states[key]

    def _move(self, state: int, char: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.sets[state].items():
            if char in self.children[node]:
                child = self.children[node][char]
                reached[child] = min(edits, reached.get(child, edits))
            if edits == 0:  # another character, or one too many
                for child in self.children[node].values():
                    reached.setdefault(child, 1)
                reached.setdefault(node, 1)
        self.moves[state][char] = target = self._state(reached)
        self.kept += 1
        return target

    def match(self, word: str) -> tuple[float, bool] | None:
        """Weight of the closest term and whether the word spells it exactly."""
        if self.kept > self.KEPT_TRANSITIONS:
            self._forget()
        state = self.start
        for char in word:
            target = self.moves[state].get(char)
            state = self._move(state, char) if target is None else target
            if state < 0:
                return None
        return self.matches[state]


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether a word stands between quotation marks or after a word that reports speech."""
    first = max(0, start - WINDOW_CHARS)
    if REPORTING.search(text, first, start):
        return True
    return bool(CLOSE_QUOTE.match(text, end) and OPEN_QUOTE.search(text, first, start))


def hit_features(text: str | None, lexicon: FuzzyLexicon) -> list[float]:
    """Summed weights of distinct exact, misspelled and quoted hits, and their density."""
    exact: dict[str, float] = {}
    fuzzy: dict[str, float] = {}
    quoted: dict[str, float] = {}
    n, hits = 0, 0
    lower = (text or "").lower()
    for m in WORD.finditer(lower):
        n += 1
        found = lexicon.match(m[0])
        if found:
            weight, spelled = found
            hits += spelled
            (quoted if is_quoted(lower, m.start(), m.end()) else exact if spelled else fuzzy)[m[0]] = weight
    # Random near misses grow with a text's length, so misspelled hits count by share.
    share = 100 / (n + 100)
    return [sum(exact.values()) / 10, share * sum(exact.values()) / 10, share * sum(fuzzy.values()) / 10,
            sum(quoted.values()) / 10, math.log1p(100 * hits / (n + 20))]


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights and the logistic model over ``hit_features`` (bias last)."""

    terms: dict[str, float]
    coefficients: tuple[float, ...]

    def scorer(self) -> Column:
        """A vectorised function from texts to scores between 0 and 1."""
        terms, coefficients = self.terms, np.array(self.coefficients)

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            lexicon = FuzzyLexicon(terms)
            for texts in batches:
                x = np.array([[*hit_features(t, lexicon), 1.0] for t in texts]).reshape(-1, len(coefficients))
                yield pd.Series(1 / (1 + np.exp(-np.clip(x @ coefficients, -30, 30))))

        return score


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Coefficients of a ridge logistic regression by Newton's method."""
    beta = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge + 1e-9), x.T @ (y - p) - ridge * beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return beta


def count_words(labelled: DataFrame) -> DataFrame:
    """(word, toxic0, clean0, toxic1, clean1): texts of each half that use a word.

    Only words that ``MIN_TEXTS`` toxic texts use are kept.
    """

    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(words_of(t))) for t in texts], dtype=object)

    texts = [F.count(F.when((F.col("half") == half) & (F.col("toxic") == toxic), 1)).alias(f"{name}{half}")
             for half in (0, 1) for name, toxic in (("toxic", 1), ("clean", 0))]
    counts = labelled.select("half", "toxic", F.explode(distinct_words("text")).alias("word")).groupBy("word").agg(*texts)
    return stored(counts.where(F.col("toxic0") + F.col("toxic1") >= MIN_TEXTS), "word-counts")


def telling_terms(counts: DataFrame, sizes: dict[tuple[int, int], int], halves: tuple[int, ...]) -> dict[str, float]:
    """Words that toxic texts of these halves use much more often than others, with their log odds.

    ``sizes`` has the number of texts by (half, toxic).
    """
    used = lambda name: sum((F.col(f"{name}{half}") for half in halves), F.lit(0))
    n_toxic, n_clean = (sum(sizes.get((half, toxic), 0) for half in halves) for toxic in (1, 0))
    odds = F.log((used("toxic") + 0.5) / F.lit(n_toxic + 1.0)) - F.log((used("clean") + 0.5) / F.lit(n_clean + 1.0))
    telling = counts.select("word", used("toxic").alias("n"), odds.alias("weight")).where((F.col("n") >= MIN_TEXTS) & (F.col("weight") >= MIN_WEIGHT))
    return {r["word"]: r["weight"] for r in telling.orderBy("word").collect()}


def training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic, half): one text for each label of a sample of about ``TRAINING_ROWS`` labels.

    Labels are drawn by a hash of their doc_id, so copies of a text are drawn
    apart, and before the texts are read, so that no other text is moved.  An id
    labelled twice is toxic if any of its labels says so; of several texts with
    one id, the first in order is taken.
    """
    labels = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    share = TRAINING_ROWS / max(labels.count(), 1)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(1_000_000))
    drawn = labels.where(draw < F.lit(1e6 * min(1.0, share))).withColumn("half", draw % 2)
    return (docs.join(F.broadcast(drawn), "doc_id").groupBy("doc_id", "toxic", "half").agg(F.min("text").alias("text"))
            .select("text", "toxic", "half"))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from documents (doc_id, text) and their labels (doc_id, toxic: 0 or 1).

    Terms are learned on one half of the training texts and the model on the
    other, so that the model sees how terms do on new texts; the final terms then
    come from both.  Without labelled documents no text is toxic.
    """
    rows = stored(training_texts(docs, labels), "toxicity-training")
    counts, sizes = count_words(rows), {(r["half"], r["toxic"]): r["count"] for r in rows.groupBy("half", "toxic").count().collect()}
    halves = [telling_terms(counts, sizes, (half,)) for half in (0, 1)]

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        lexicons = [FuzzyLexicon(terms) for terms in halves]
        for texts, own in batches:
            yield pd.Series([hit_features(t, lexicons[1 - h]) for t, h in zip(texts, own)], dtype=object)

    fitted = rows.select(features("text", "half").alias("x"), "toxic").collect()
    if not fitted:
        return ToxicityModel({}, (0.0,) * len(hit_features("", FuzzyLexicon({}))) + (-5.0,))
    x = np.array([[*r["x"], 1.0] for r in fitted])
    y = np.array([r["toxic"] for r in fitted], dtype=float)
    return ToxicityModel(telling_terms(counts, sizes, (0, 1)), tuple(map(float, fit_logistic(x, y))))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation; rows without an id are."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(5)) == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out fifth.

    Every row has a score of its own, repeated rows the same one; null and empty
    texts score like any text without telling words.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    model = fit_toxicity(docs, labels)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.scorer()("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
