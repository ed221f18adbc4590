"""Toxicity scores learned by weak supervision.

Many weak voters look at each training text: lexicons of insults, patterns of
hostile writing, word stems that are much more common in texts marked toxic, and
the mark itself.  A generative label model estimates how often each voter is
right and which voters say the same thing, and gives every text a probability of
being toxic.  A linear classifier over the text's words and word stems learns
these probabilities and scores any text.
"""

import re
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulefleet.llm.text import per_text

# Labelled rows that the models are fitted on at most, drawn by a hash of their id.
TRAIN_ROWS = 20_000
STEM_VOTERS = 150
# Standard errors by which a word must set toxic texts apart to take part.
TELLING = 5.0
# Share of labels taken to be right.
MARK_ACCURACY = 0.95
_BUCKETS = 1 << 20
_MAX_WORDS = 400_000

LEXICONS = {
    "insults": "idiot moron stupid dumb fool imbecile jerk clown loser dummy",
    "contempt": "trash garbage scum vermin filth worthless pathetic disgusting despicable",
    "threats": "kill die hurt destroy strangle stab",
    "german": "idiot dumm trottel abschaum ekelhaft wertlos versager arschloch",
    "french": "idiot stupide imbécile ordure dégoûtant minable crétin connard",
    "spanish": "idiota estúpido imbécil basura asqueroso patético inútil cabrón",
}
PATTERNS = {
    "shouting": r"(?:\b[A-Z]{3,}\b\W+){3}",
    "exclaiming": r"!{3,}",
    "addressing": r"(?i)\byou(?:'re| are)? (?:an? |such an? )?\w+ (?:idiot|moron|loser|fool)\b",
}
_WORD = re.compile(r"[^\W\d_]+")


class Model(NamedTuple):
    """Weights by feature number, and the score of a text without any known feature."""

    weights: dict[int, float]
    bias: float


def _number(feature: str) -> int:
    return zlib.crc32(feature.encode()) % _BUCKETS


def word_features(word: str) -> tuple[int, int]:
    """Feature numbers of a word and of its stem, the first four letters."""
    return _number(word), _number(word[:4] + "*")


def text_features(text: str) -> list[int]:
    """The distinct features of a text; patterns follow the words as numbers of their own."""
    found = {f for word in set(_WORD.findall(text.lower())) for f in word_features(word)}
    return [*found, *(_BUCKETS + n for n, p in enumerate(PATTERNS.values()) if re.search(p, text))]


def _lexicon_numbers() -> list[list[int]]:
    return [[_number(w) for w in words.split()] for words in LEXICONS.values()]


def label_posteriors(votes: np.ndarray, marks: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability of being toxic for each row of ``votes`` (rows by voters, 0 or 1).

    Expectation maximisation over each voter's rates among toxic and other
    texts.  A voter that is silent says nothing; ``marks``, the labels, always
    vote, and are right with a known share.  Voters that still agree once their
    rates are known repeat each other: the model estimates their correlation
    and shares their weight.
    """
    marked = np.where(marks > 0, 1, -1) * np.log(MARK_ACCURACY / (1 - MARK_ACCURACY))
    toxic = 1 / (1 + np.exp(-marked))
    for _ in range(rounds):
        rates = [(votes.T @ q + 0.5) / (q.sum() + 1) for q in (toxic, 1 - toxic)]
        left = votes - np.outer(toxic, rates[0]) - np.outer(1 - toxic, rates[1])
        spread = np.sqrt((left ** 2).mean(axis=0)) + 1e-9
        correlation = np.clip(left.T @ left / len(left) / np.outer(spread, spread), 0, 1)
        share = 1 / correlation.sum(axis=1).clip(1)
        odds = marked + votes @ (share * np.log(rates[0] / rates[1]))
        toxic = 1 / (1 + np.exp(-odds.clip(-30, 30)))
    return toxic


def fit(features: list[np.ndarray], labels: np.ndarray, rounds: int = 200) -> Model:
    """Label model and classifier from rows of feature numbers and their 0/1 marks.

    Weights start from the lexicons and are drawn back to them, so without rows
    the model is the lexicons.
    """
    prior = {f: 3.0 for numbers in _lexicon_numbers() for f in numbers}
    if not len(labels):
        return Model(prior, -2.0)
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    known, column, count = np.unique(np.concatenate(features), return_inverse=True,
                                     return_counts=True)
    n_toxic, n_other = labels.sum() + 1, (1 - labels).sum() + 1
    toxic_share = np.bincount(column, labels[row]) / n_toxic
    other_share = np.bincount(column, 1 - labels[row]) / n_other
    share = (count + 1) / (len(labels) + 2)
    # How far the shares lie apart, in standard errors of chance.
    apart = (toxic_share - other_share) / np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_other))
    apart[count < 4] = 0
    stems = [c for c in np.argsort(-apart)[:STEM_VOTERS] if apart[c] > TELLING]
    groups = [np.flatnonzero(np.isin(known, numbers)) for numbers in _lexicon_numbers()]
    groups += [np.flatnonzero(known == _BUCKETS + n) for n in range(len(PATTERNS))]
    groups += [np.array([c]) for c in stems]
    votes = np.zeros((len(labels), len(groups)))
    for n, group in enumerate(groups):
        member = np.zeros(len(known), bool)
        member[group] = True
        votes[row[member[column]], n] = 1
    target = label_posteriors(votes, labels)

    # Logistic regression by gradient steps scaled to each weight's own gradients.
    anchor = np.array([prior.get(f, 0.0) for f in known.tolist()])
    used = (np.abs(apart) > TELLING) | (anchor > 0)
    weights, bias, seen = anchor.copy(), -2.0, np.full(len(known), 1e-8)
    keep = used[column]
    row, column = row[keep], column[keep]
    for _ in range(rounds):
        score = bias + np.bincount(row, weights[column], len(labels))
        miss = 1 / (1 + np.exp(-score.clip(-30, 30))) - target
        slope = np.bincount(column, miss[row], len(known)) + 0.5 * (weights - anchor)
        seen += slope ** 2
        weights -= 0.5 * slope / np.sqrt(seen)
        bias -= 0.5 * miss.mean()
    kept = np.abs(weights) > 1e-3
    return Model(prior | dict(zip(known[kept].tolist(), weights[kept].tolist())), float(bias))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic", most: int = TRAIN_ROWS) -> Model:
    """Fit a model on up to ``most`` labelled documents, drawn by a hash of their id.

    Rows without an id or label are left out; a document that is labelled or
    listed more than once counts once, as toxic if any label says so.
    """
    sample = labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull()) \
        .groupBy(key).agg(F.max(label).alias("_label")) \
        .orderBy(F.xxhash64(key), key).limit(most)
    features = per_text(lambda: text_features, pa.list_(pa.int32()), "array<int>")
    # The sample is bounded by ``most`` rows.
    rows = docs.select(key, text).join(F.broadcast(sample), key) \
        .select(key, "_label", features(F.col(text)).alias("_features")) \
        .dropDuplicates([key]).select("_label", "_features").toArrow()
    found = rows["_features"].combine_chunks()
    ends, values = found.offsets.to_numpy(), found.values.to_numpy()
    return fit(np.split(values[ends[0]:ends[-1]], ends[1:-1] - ends[0]) if len(found) else [],
               rows["_label"].to_numpy().astype(float))


class _WordScores(dict):
    """The weight of a word with its stem, worked out when first asked for."""

    def __init__(self, weights: dict[int, float]):
        super().__init__()
        self._weights = weights

    def __missing__(self, word: str) -> list[tuple[int, float]]:
        if len(self) >= _MAX_WORDS:
            self.clear()
        found = [(f, self._weights[f]) for f in word_features(word) if f in self._weights]
        self[word] = found
        return found


def toxicity(text: Column, model: Model) -> Column:
    """Probability that each whole text is toxic; texts without words get the model's base rate."""

    def make():
        scores = _WordScores(model.weights)

        def score(body: str) -> float:
            found = dict(f for word in set(_WORD.findall(body.lower())) for f in scores[word])
            total = model.bias + sum(found.values()) + sum(
                model.weights[_BUCKETS + n] for n, p in enumerate(PATTERNS.values())
                if _BUCKETS + n in model.weights and re.search(p, body))
            return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

        return score

    return per_text(make, pa.float64(), "double")(text)
