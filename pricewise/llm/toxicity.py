"""Convolutional classifier for toxic texts.

Words are embedded by hashing them and their beginnings, so inflected and
unseen forms of a known insult are recognised.  Filters over one, two and three
neighbouring words are pooled by their maximum, which makes one insult count in
a text of any length.  Every labelled text is learned from: tasks train on their
share of the texts from common weights, which are averaged after each pass.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count, islice
from operator import add

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.labelled import labelled_texts

WORD = re.compile(r"[^\W\d_]+")
#: The same for texts of Latin-1 characters alone: a short list of letters is matched faster.
LATIN_WORD = re.compile(f"[{''.join(c for c in map(chr, range(256)) if WORD.match(c))}]+")
BUCKETS, DIMENSIONS, FILTERS, WIDTHS = 1 << 18, 8, 8, (1, 2, 3)
#: Lengths of the word beginnings that are hashed besides the word.
BEGINNINGS = (4, 5, 6, 7)
STORED_WORDS, BLOCK = 150_000, 20_000
#: Texts learned from before weights are averaged (more on large tables), and most tasks that train at once.
TEXTS_A_TASK, TRAINING_TASKS = 2000, 256
#: Small tables are read up to ``MOST_PASSES`` times, until this many texts were learned from.
TEXTS_TO_LEARN, MOST_PASSES = 27_000, 6

#: Frequent words by which a text's language is guessed; a text with none counts as "other".
LANGUAGE_WORDS = {
    "en": "the of and to is that it for with was",
    "de": "der die und das den von zu mit nicht ist",
    "fr": "le les des et dans pour est du une sur",
    "es": "el los las y que del una por se con",
}
LANGUAGES = ["other", *LANGUAGE_WORDS]
_LANGUAGE_OF = {word: i for i, name in enumerate(LANGUAGES[1:], 1) for word in LANGUAGE_WORDS[name].split()}


def text_words(text: str) -> list[str]:
    """The words of a text in lower case."""
    text = text.lower()
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return WORD.findall(text)
    return LATIN_WORD.findall(text)


def hashed_words(words: list[str]) -> np.ndarray:
    """Hash buckets of words and their beginnings, a row for each word; short words repeat the whole."""
    parts = ["\n".join(words), *["-\n".join([w[:n] for w in words]) + "-" for n in BEGINNINGS]]
    hashes = np.fromiter(map(zlib.crc32, "\n".join(parts).encode().split(b"\n")), "i8", len(parts) * len(words))
    return (hashes % BUCKETS).astype("i4").reshape(len(parts), -1).T


def word_buckets(word: str) -> list[int]:
    return hashed_words([word])[0].tolist()


class WordTable:
    """An array row for each word met so far; starts anew when there are too many."""

    def __init__(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.stored = np.zeros((0, 0))

    def rows(self, words: list[str], made: Callable[[list[str]], np.ndarray]) -> np.ndarray:
        """The rows of some words; ``made`` gives those of words not met before."""
        if len(self.numbers) > STORED_WORDS:
            self.__init__()
        start = len(self.numbers)
        found = np.fromiter(map(self.numbers.__getitem__, words), "i8", len(words))
        end = len(self.numbers)
        if end > start:
            new = made(list(islice(reversed(self.numbers), end - start))[::-1])
            if end > len(self.stored):
                # Untouched rows take no memory, so there is room for many words from the start.
                larger = np.zeros((max(end, STORED_WORDS + BLOCK), new.shape[1]), new.dtype)
                larger[:start] = self.stored[:start] if start else 0
                self.stored = larger
            self.stored[start:end] = new
        return self.stored.take(found, 0)


_bucket_table = WordTable()


def text_buckets(text: str) -> np.ndarray:
    """The buckets of each word of a text; a text without words has one empty word."""
    words = text_words(text)
    return _bucket_table.rows(words, hashed_words) if words else np.zeros((1, 1 + len(BEGINNINGS)), "i4")


def class_weights(totals: np.ndarray) -> np.ndarray:
    """Weights by which both labels count the same."""
    return totals.sum() / (2 * np.maximum(1, totals))


class ToxicityModel:
    """Network weights, and the thresholds by language that map a text's activation to a score."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype("f4")
        self.filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype("f4") for w in WIDTHS]
        self.output = np.full(FILTERS * len(WIDTHS), 0.1, "f4")
        self.bias = -1.0
        self.thresholds = np.zeros(len(LANGUAGES))
        self.squares = np.full(BUCKETS, 1e-2)
        self._words = WordTable()

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._words = WordTable()

    def fit(self, texts: list[str], labels: list[int], rounds: int = MOST_PASSES) -> None:
        buckets, totals = [text_buckets(t) for t in texts], np.bincount(labels, minlength=2)
        counts = np.zeros((2, BUCKETS))
        for b, y in zip(buckets, labels):
            counts[y][b] += 1  # once for each text, however often it has the bucket
        self.start_from_odds(counts, totals)
        order, weight = np.random.default_rng(11), class_weights(totals)
        for _ in range(rounds):
            for i in order.permutation(len(texts)):
                self.step(buckets[i], labels[i], weight[labels[i]])

    def start_from_odds(self, counts: np.ndarray, totals: np.ndarray) -> None:
        """Let the first dimension tell how much more often a bucket occurs in toxic texts.

        ``counts`` holds the texts with each bucket and ``totals`` all texts, by label.
        """
        totals = totals + 1.0
        expected = 4 * totals / totals.sum()
        odds = np.log((counts[1] + expected[1]) / totals[1]) - np.log((counts[0] + expected[0]) / totals[0])
        self.embedding[:, 0] = odds
        for bank in self.filters:
            bank[:, 0, :] = 1.0 / len(bank)
        self.squares = np.full(BUCKETS, 1e-2)

    def weights(self) -> np.ndarray:
        """All that is learned, in rows: one for each bucket with its sum of squared slopes, then the filters, output and bias."""
        rest = np.concatenate([*[bank.ravel() for bank in self.filters], self.output, np.full(DIMENSIONS, self.bias)])
        rows = np.vstack([self.embedding, rest.reshape(-1, DIMENSIONS)])
        return np.column_stack([rows, np.concatenate([self.squares, np.zeros(len(rows) - BUCKETS)])])

    def set_weights(self, rows: np.ndarray) -> None:
        self.embedding, self.squares = rows[:BUCKETS, :DIMENSIONS].astype("f4"), rows[:BUCKETS, DIMENSIONS].copy()
        *banks, self.output, bias = np.split(
            rows[BUCKETS:, :DIMENSIONS].astype("f4").ravel(), np.cumsum([*[bank.size for bank in self.filters], self.output.size])
        )
        self.filters = [new.reshape(old.shape) for new, old in zip(banks, self.filters)]
        self.bias = float(bias[0])

    def step(self, buckets: np.ndarray, label: int, weight: float, rate: float = 0.05) -> None:
        """Learn from one text."""
        words = self.embedding.take(buckets.T, 0).mean(0)
        words = np.vstack([words, np.zeros((max(WIDTHS) - 1, DIMENSIONS), "f4")])
        pooled, best = [], []
        for bank in self.filters:
            n = len(words) - len(bank) + 1
            act = sum(words[j : j + n] @ bank[j] for j in range(len(bank)))
            best.append(act.argmax(0))
            pooled.append(act[best[-1], np.arange(FILTERS)])
        hidden = np.concatenate(pooled)
        error = weight * (1 / (1 + math.exp(-max(-30.0, min(30.0, float(np.maximum(hidden, 0) @ self.output + self.bias))))) - label)
        back = error * self.output * (hidden > 0)
        self.output -= 0.1 * rate * error * np.maximum(hidden, 0)
        self.bias -= 0.1 * rate * error
        slope = np.zeros_like(words)
        for k, bank in enumerate(self.filters):
            down = back[k * FILTERS : (k + 1) * FILTERS]
            for j in range(len(bank)):
                at = best[k] + j
                np.add.at(slope, at, down[:, None] * bank[j].T)
                bank[j] -= 0.1 * rate * words[at].T * down
        for at in np.unique(np.concatenate([b + j for k, b in enumerate(best) for j in range(WIDTHS[k])])):
            if at < len(buckets):
                rows = buckets[at]
                squares = self.squares[rows] + float(slope[at] @ slope[at])
                self.squares[rows] = squares
                self.embedding[rows] -= (rate / np.sqrt(squares))[:, None] * slope[at] / buckets.shape[1]

    def _projections(self, words: list[str]) -> np.ndarray:
        """What each part of each filter makes of a word, then the word's language; all zero for the empty word that pads a text."""
        vectors = self.embedding.take(hashed_words(words).T, 0).mean(0)
        projected = np.concatenate([vectors @ part for bank in self.filters for part in bank] + [np.zeros((len(words), 1), "f4")], 1)
        projected[:, -1] = [_LANGUAGE_OF.get(w, 0) for w in words]
        if "" in words:
            projected[words.index("")] = 0
        return projected

    def activation(self, text: str) -> tuple[float, int]:
        """Log-odds of a whole text before calibration, and its language."""
        words = text_words(text)
        best = np.full((len(WIDTHS), FILTERS), -np.inf)
        languages = np.zeros(len(LANGUAGES), "i8")
        reach = max(WIDTHS) - 1
        if words:
            words += [""] * reach  # only the text's own end is padded
        for start in range(0, len(words) - reach, BLOCK):
            # One line for each filter, so that sums and maxima run along the text.
            table = np.ascontiguousarray(self._words.rows(words[start : start + BLOCK + reach], self._projections).T)
            lines = table[:-1].reshape(-1, FILTERS, table.shape[1])
            languages += np.bincount(table[-1, :BLOCK].astype("i8"), minlength=len(LANGUAGES))
            slot = 0
            for k, width in enumerate(WIDTHS):
                n = table.shape[1] - width + 1
                best[k] = np.maximum(best[k], reduce(add, [lines[slot + j, :, j : j + n] for j in range(width)]).max(1))
                slot += width
        language = 1 + int(languages[1:].argmax())
        return float(np.maximum(best.ravel(), 0) @ self.output + self.bias), language if languages[language] else 0

    def graded(self, text: str) -> tuple[int, float]:
        """Language and activation of a text, as finely as thresholds are told apart."""
        activation, language = self.activation(text)
        return language, round(activation, 2)

    def calibrate(self, graded: dict[tuple[int, float, int], int], least: int = 10) -> None:
        """Choose each language's threshold; languages with fewer than ``least`` toxic texts share one.

        ``graded`` counts the texts of each language, activation and label.
        """
        common = best_threshold([(a, y, n) for (_, a, y), n in graded.items()])
        for i in range(len(LANGUAGES)):
            own = [(a, y, n) for (language, a, y), n in graded.items() if language == i]
            self.thresholds[i] = best_threshold(own) if sum(y * n for _, y, n in own) >= least else common

    def score(self, text: str, at_threshold: float = 0.7) -> float:
        """0 to 1, and ``at_threshold`` exactly on the threshold of the text's language."""
        activation, language = self.activation(text)
        odds = activation - self.thresholds[language] + math.log(at_threshold / (1 - at_threshold))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def best_threshold(scored: list[tuple[float, int, int]], false_alarm: int = 4) -> float:
    """The value with the lowest cost of errors, in the middle of the widest best gap.

    ``scored`` holds activations and labels with their number of texts.  A clean
    text called toxic costs ``false_alarm`` times a missed one: clean texts are
    far more common in a corpus than among the labelled ones.
    """
    saved: Counter[float] = Counter()
    for a, y, n in scored:
        saved[a] += n if y else -false_alarm * n
    values = sorted(saved)
    if not values:
        return 0.0
    cost = false_alarm * sum(n for _, y, n in scored if not y)  # all called toxic
    options = [(cost, 0.0, values[0] - 1)]
    for a, b in zip(values, [*values[1:], values[-1] + 2]):
        cost += saved[a]
        options.append((cost, a - b, (a + b) / 2))
    return min(options)[2]


def train(sample: list[tuple[str, int]]) -> ToxicityModel:
    """Train on three quarters of a short list of labelled texts and calibrate on the rest."""
    model = ToxicityModel()
    fit, rest = [x for i, x in enumerate(sample) if i % 4], sample[::4]
    if len({y for _, y in fit}) == 2:
        model.fit([t for t, _ in fit], [y for _, y in fit])
        model.calibrate(Counter((*model.graded(t), y) for t, y in rest))
    return model


def _bucket_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many texts of each label have a bucket."""
    counts = np.zeros((2, BUCKETS), "i8")
    for rows in batches:
        for text, label in zip(rows["text"], rows["label"]):
            counts[label][text_buckets(text)] += 1  # once for each text, however often it has the bucket
    found = np.flatnonzero(counts.any(0))
    yield pd.DataFrame({"row": found, "clean": counts[0][found], "toxic": counts[1][found]})


def _learned_together(texts: DataFrame, model: ToxicityModel, weight: np.ndarray) -> np.ndarray:
    """Weights after one pass over all texts; each is the mean of the tasks that changed it."""
    columns = [f"w{i}" for i in range(DIMENSIONS + 1)]

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = model.weights()
        for rows in batches:
            for text, label in zip(rows["text"], rows["label"]):
                model.step(text_buckets(text), label, weight[label])
        change = model.weights() - before
        changed = np.flatnonzero(change.any(1))
        yield pd.DataFrame(change[changed], columns=columns).assign(row=changed)

    changes = texts.mapInPandas(learn, ", ".join(["row long", *[f"{c} double" for c in columns]]))
    mean = changes.groupBy("row").agg(*[F.avg(c).alias(c) for c in columns]).toPandas()
    weights = model.weights()
    weights[mean["row"].to_numpy("i8")] += mean[columns].to_numpy("f8")
    return weights


def train_on_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> ToxicityModel:
    """Train on every document labelled 0 or 1; a quarter of them, by the hash of their id, sets the thresholds.

    Only weights, counts of buckets and counts of activations reach the driver;
    their size does not depend on the number of texts.
    """
    model = ToxicityModel()
    labelled = labelled_texts(docs, labels, label_col, TEXTS_A_TASK, TRAINING_TASKS).persist(StorageLevel.DISK_ONLY)
    try:
        fit, rest = labelled.where("order % 4 != 0"), labelled.where("order % 4 = 0")
        totals = np.zeros(2, "i8")
        for row in fit.groupBy("label").count().collect():
            totals[row["label"]] = row["count"]
        if not totals.all():
            return model
        found = fit.mapInPandas(_bucket_counts, "row long, clean long, toxic long")
        found = found.groupBy("row").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
        counts = np.zeros((2, BUCKETS))
        counts[:, found["row"].to_numpy("i8")] = found[["clean", "toxic"]].to_numpy("f8").T
        model.start_from_odds(counts, totals)
        for _ in range(min(MOST_PASSES, max(2, math.ceil(TEXTS_TO_LEARN / int(totals.sum()))))):
            model.set_weights(_learned_together(fit, model, class_weights(totals)))

        def grade(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                graded = [model.graded(text) for text in rows["text"]]
                yield pd.DataFrame(graded, columns=["language", "activation"]).assign(label=rows["label"].to_numpy())

        graded = rest.mapInPandas(grade, "language int, activation double, label int")
        counted = graded.groupBy("language", "activation", "label").count().collect()
        model.calibrate({(r["language"], r["activation"], r["label"]): r["count"] for r in counted})
        return model
    finally:
        labelled.unpersist()


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of a text column; a null text counts as empty."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t or "") for t in texts], dtype="float64")

    return scores(text)
