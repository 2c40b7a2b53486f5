"""Class-based n-gram language model.

Every word belongs to a class.  The model predicts the class of the next word
from the class before it, and the word from its class.  Classes come from
exchange clustering, which moves words between classes as long as the text
becomes more likely.  Each frequent word is moved on its own; rarer words are
moved together with all others of the same ending, so words never seen have a
class too.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.llm.text import quoted
from pricewise.sources.workspace import fresh_dir, write_table

#: Stands for the end of a text; no word can contain it.
END = b"\n"
#: Rarer words are grouped by so many last bytes.
ENDING_BYTES = 3
#: Words that make up at least this share of all tokens are sent to every task, so there are at most 250,000.
FREQUENT_SHARE, FREQUENT_BYTES = 1 / 250_000, 64
COUNTER_WORDS = 300_000
#: Tokens whose pairs a task counts at once, pairs packed together, and word groups that a task moves between classes.
PAIR_TOKENS, PACKED_PAIRS, GROUPS_PER_TASK = 4_000_000, 250_000, 2000
#: Clustering ends after so many turns in a row that gain less than this for each token; the least share of groups that move at once.
IDLE_TURNS, LEAST_GAIN, LEAST_SHARE = 8, 0.0005, 1 / 32
UNSEEN = 0.1


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return text.lower().split() if text else []


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over a binary column ``text``, the end of each text counted as a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                counts[END] += 1
                if len(counts) > COUNTER_WORDS:
                    yield packed(counts)
                    counts.clear()
        yield packed(counts)

    def packed(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary(dict):
    """Index of each frequent word, -1 for others.

    Word groups are numbered alike: first the frequent words, then one group for
    all endings that are not listed, then the listed endings of rarer words.
    """

    def __init__(self, frequent: list[tuple[bytes, int]], endings: list[bytes]):
        ranked = sorted(frequent, key=lambda x: (x[0] != END, -x[1], x[0]))
        super().__init__((word, i) for i, (word, _) in enumerate(ranked))
        self.counts = np.array([n for _, n in ranked], "i8")
        self.endings = {ending: i for i, ending in enumerate(sorted(endings), len(ranked) + 1)}
        self.groups = len(ranked) + 1 + len(endings)

    def __missing__(self, word: bytes) -> int:
        return -1

    def __reduce__(self):
        return Vocabulary, ([(word, int(self.counts[i])) for word, i in self.items()], list(self.endings))

    def look_up(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Indices of all tokens of a text, their groups, and the words that are not frequent."""
        words = [*words_of(text), END]
        index = np.fromiter(map(self.__getitem__, words), "i8", len(words))
        rare = [words[i] for i in np.flatnonzero(index < 0).tolist()]
        groups = index.copy()
        groups[index < 0] = [self.endings.get(word[-ENDING_BYTES:], len(self)) for word in rare]
        return index, groups, rare


def _packed(group: np.ndarray, neighbour: np.ndarray, n: np.ndarray) -> bytes:
    """Three columns of numbers, equal bytes of each side by side, compressed."""
    table = np.stack([group, neighbour, n]).astype("<i8")
    return zlib.compress(table.view("u1").reshape(3, -1, 8).transpose(0, 2, 1).tobytes(), 1)


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, np.ndarray]]:
    for batch in batches:
        for part, precedes, pairs in zip(*batch.columns):
            table = np.frombuffer(zlib.decompress(pairs.as_py()), "u1").reshape(3, 8, -1).transpose(0, 2, 1)
            yield part.as_py(), precedes.as_py(), np.ascontiguousarray(table).view("<i8")[:, :, 0]


def _parts(spark: SparkSession, groups: int) -> int:
    """Parts into which the word groups are dealt: more for more words, and for more text."""
    return min(groups, max(math.ceil(groups / GROUPS_PER_TASK), int(spark.conf.get("spark.sql.shuffle.partitions"))))


def group_pairs(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """How often each word group follows each other one; texts start after an end.

    Rows have ``part, precedes, pairs``: the packed ``group, neighbour, n`` of
    the groups of one part, for neighbours that follow or precede.  All rows of a
    part are in one partition.
    """
    groups, parts = vocabulary.groups, _parts(texts.sparkSession, vocabulary.groups)
    schema = "part int, precedes boolean, pairs binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, tokens = [], 0
        for batch in batches:
            for text in batch.column(0):
                found = vocabulary.look_up(text.as_py())[1]
                waiting.append(np.concatenate([[0], found[:-1]]) * groups + found)
                tokens += len(found)
                if tokens > PAIR_TOKENS:
                    yield packed(waiting)
                    waiting, tokens = [], 0
        if waiting:
            yield packed(waiting)

    def packed(waiting: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(waiting), return_counts=True)
        first, second = np.divmod(pairs, groups)
        rows = []
        for precedes, group, neighbour in ((False, first, second), (True, second, first)):
            order = np.argsort(group % parts, kind="stable")
            ends = np.searchsorted((group % parts)[order], np.arange(parts + 1))
            chosen = ((part, order[ends[part] : ends[part + 1]]) for part in range(parts))
            rows += [(part, precedes, _packed(group[at], neighbour[at], n[at])) for part, at in chosen if len(at)]
        return listed(rows)

    def listed(rows: list[tuple[int, bool, bytes]]) -> pa.RecordBatch:
        kinds = [pa.int32(), pa.bool_(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["part", "precedes", "pairs"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, bool], list[np.ndarray]] = {}
        for part, precedes, table in _unpacked(batches):
            found.setdefault((part, precedes), []).append(table)
        for (part, precedes), tables in found.items():
            group, neighbour, n = np.concatenate(tables, axis=1).astype("i8")
            pairs, at = np.unique(group * groups + neighbour, return_inverse=True)
            summed = np.bincount(at, n).astype("i8")
            for i in range(0, len(pairs), PACKED_PAIRS):
                some = slice(i, i + PACKED_PAIRS)
                yield listed([(part, precedes, _packed(*np.divmod(pairs[some], groups), summed[some]))])

    return texts.mapInArrow(count, schema).repartition(parts, "part").mapInArrow(merge, schema)


def class_pairs(pairs: DataFrame, class_of: np.ndarray, classes: int) -> np.ndarray:
    """How often each class follows each other one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes * classes)
        for _, _, (group, neighbour, n) in _unpacked(batches):
            total += np.bincount(class_of[group] * classes + class_of[neighbour], n, classes * classes)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found].astype("i8"), pa.int64())], ["pair", "n"])

    between = np.zeros(classes * classes)
    counted = pairs.where("not precedes").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    for row in counted.collect():
        between[row["pair"]] = row["n"]
    return between.reshape(classes, classes)


def _terms(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def _information(between: np.ndarray) -> float:
    """Log-likelihood of class pairs, but for a part that no exchange changes."""
    return float(_terms(between).sum() - _terms(between.sum(0)).sum() - _terms(between.sum(1)).sum())


def best_class(after: np.ndarray, before: np.ndarray, own: float, old: int, between: np.ndarray) -> int:
    """The class in which a word group makes the text most likely, all others staying where they are.

    ``after`` and ``before`` count the classes of its neighbours, ``own`` how
    often it follows itself.  Class 0 is closed.
    """
    after, before = after.copy(), before.copy()
    after[old] -= own
    before[old] -= own
    gain = np.zeros(len(between))
    for mine, other, table in ((after, before, between), (before, after, between.T)):
        near = np.flatnonzero(mine)
        rest = table[:, near]  # without the group itself
        rest[old] -= mine[near]
        if mine[old]:
            at = np.searchsorted(near, old)
            rest[:, at] -= other
            rest[old, at] -= own
        gain += (_terms(rest + mine[near]) - _terms(rest)).sum(1)
        size, n = table.sum(1), mine.sum() + own
        size[old] -= n
        gain -= _terms(size + n) - _terms(size)
    inner = between.diagonal().copy()
    inner[old] -= after[old] + before[old] + own
    gain += _terms(inner + after + before + own) + _terms(inner) - _terms(inner + after) - _terms(inner + before)
    gain[0] = -np.inf
    best = int(gain.argmax())
    return best if gain[best] > gain[old] + 1e-6 else old


def moved_groups(pairs: DataFrame, class_of: np.ndarray, between: np.ndarray, movable: np.ndarray) -> DataFrame:
    """``group, class`` of the movable word groups that fit another class better."""
    classes, parts = len(between), _parts(pairs.sparkSession, len(class_of))

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near: dict[int, np.ndarray] = {}
        own = np.zeros(len(class_of))
        for part, precedes, (group, neighbour, n) in _unpacked(batches):
            size = len(range(part, len(class_of), parts))
            table = near.setdefault(part, np.zeros((2, size * classes)))
            table[int(precedes)] += np.bincount(group // parts * classes + class_of[neighbour], n, size * classes)
            if not precedes:
                same = group == neighbour
                np.add.at(own, group[same], n[same])
        moves = []
        for part, table in near.items():
            after, before = table.reshape(2, -1, classes)
            for i, group in enumerate(range(part, len(class_of), parts)):
                if movable[group] and after[i].any():
                    best = best_class(after[i], before[i], own[group], class_of[group], between)
                    if best != class_of[group]:
                        moves.append((group, best))
        if moves:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int32()) for x in zip(*moves)], ["group", "class"])

    return pairs.mapInArrow(move, "group int, class int")


def exchange_classes(pairs: DataFrame, groups: int, classes: int, turns: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """The class of each word group, and how often each class follows each other one.

    The first group, the end of text, keeps class 0 to itself.  In each turn a
    random share of the groups moves at once.  Moves that are good one by one can
    be bad together, so a turn that makes the text less likely is undone, and
    smaller shares move from then on.
    """
    of = np.arange(groups) % (classes - 1) + 1
    of[0] = 0
    between = class_pairs(pairs, of, classes)
    value, share, idle, rng = _information(between), 0.5, 0, np.random.default_rng(0)
    for _ in range(turns):
        movable = rng.random(groups) < share
        movable[0] = False
        moves = moved_groups(pairs, of, between, movable).collect()
        tried = of.copy()
        tried[[r["group"] for r in moves]] = [r["class"] for r in moves]
        then = class_pairs(pairs, tried, classes) if moves else between
        gain = _information(then) - value
        if gain > 0:
            of, between, value = tried, then, value + gain
        if gain < 0:
            share = max(share / 2, LEAST_SHARE)
        idle = 0 if gain > LEAST_GAIN * between.sum() else idle + 1
        if idle == IDLE_TURNS:
            break
    return of, between


@dataclass
class ClassModel:
    """Log10 probabilities by class, and the word counts that they rest on."""

    vocabulary: Vocabulary
    counts: DataFrame
    tokens: int
    words: int
    class_of: np.ndarray
    step: np.ndarray  # log10 P(class | class before) less the log10 size of the class


def train(texts: DataFrame, classes: int | None = None) -> ClassModel:
    """Count and cluster the words of ``texts``, a table with one binary column ``text``.

    Unless given, the number of classes is the square root of that of the word groups.
    """
    spark = texts.sparkSession
    counts = write_table(count_words(texts), fresh_dir(spark, "word-counts"))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("word").alias("words")).first()
    least = totals["n"] * FREQUENT_SHARE
    frequent = (F.col("n") >= least) & (F.octet_length("word") <= FREQUENT_BYTES)
    chosen = counts.where(frequent | (F.col("word") == F.lit(END))).collect()
    rare = counts.where(~frequent & (F.col("word") != F.lit(END)))
    ending = F.substring("word", -ENDING_BYTES, ENDING_BYTES).alias("ending")
    endings = rare.groupBy(ending).agg(F.sum("n").alias("n"), F.count("word").alias("words")).where(F.col("n") >= least).collect()
    vocabulary = Vocabulary([(bytes(r["word"]), r["n"]) for r in chosen] or [(END, 0)], [bytes(r["ending"]) for r in endings])
    classes = classes or max(4, math.isqrt(vocabulary.groups))

    pairs = group_pairs(texts, vocabulary).persist(StorageLevel.DISK_ONLY)
    class_of, between = exchange_classes(pairs, vocabulary.groups, classes)
    pairs.unpersist()

    distinct = np.ones(vocabulary.groups)
    for row in endings:
        distinct[vocabulary.endings[bytes(row["ending"])]] = row["words"]
    distinct[len(vocabulary)] = totals["words"] - len(chosen) - sum(r["words"] for r in endings)
    sizes = between.sum(0) + UNSEEN * (np.bincount(class_of, distinct, classes) + 1)
    follow = (between + 0.5) / (between.sum(1, keepdims=True) + 0.5 * classes)
    return ClassModel(vocabulary, rare, totals["n"], totals["words"], class_of, np.log10(follow) - np.log10(sizes))


def score(docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id>, n_tokens, n_known, base_score, score`` of every row with an id.

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of its words alone; a null text counts as empty.  Repeated ids should be
    copies.  Counts of frequent words are at hand in each task; the others are
    looked up by a join.
    """
    key = docs.select(quoted(id_col).alias("id")).schema[0]
    word = T.StructType([T.StructField("word", T.BinaryType()), T.StructField("n", T.LongType())])
    fields = [key, T.StructField("n_tokens", T.LongType()), T.StructField("known", T.LongType())]
    fields += [T.StructField("frequent", T.DoubleType()), T.StructField("context", T.DoubleType()), T.StructField("rare", T.ArrayType(word))]
    vocabulary, class_of, step = model.vocabulary, model.class_of, model.step

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.log10(vocabulary.counts + UNSEEN)
        for batch in batches:
            rows, ends, rare_words, rare_counts = [], [0], [], []
            for text in batch.column(1):
                index, groups, rare = vocabulary.look_up(text.as_py())
                classes, seen = class_of[groups], index[index >= 0]
                context = step[np.concatenate([[0], classes[:-1]]), classes].sum()
                rows.append((len(index), int((vocabulary.counts[seen] > 0).sum()), weight[seen].sum(), context))
                counted = Counter(rare)
                rare_words.extend(counted.keys())
                rare_counts.extend(counted.values())
                ends.append(len(rare_words))
            listed = pa.StructArray.from_arrays([pa.array(rare_words, pa.binary()), pa.array(rare_counts, pa.int64())], ["word", "n"])
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), [pa.int64(), pa.int64(), pa.float64(), pa.float64()])]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), listed)], [f.name for f in fields])

    texts = docs.where(quoted(id_col).isNotNull()).select(quoted(id_col).alias("id"), quoted(text_col).cast("binary").alias("text"))
    looked_up = write_table(texts.mapInArrow(look_up, T.StructType(fields)), fresh_dir(docs.sparkSession, "looked-up-words"))
    rare = looked_up.select("id", F.explode("rare").alias("r")).select("id", "r.word", F.col("r.n").alias("times")).distinct()
    found = F.coalesce("n", F.lit(0))
    summed = rare.join(model.counts, "word", "left").groupBy("id").agg(
        F.sum(F.col("times") * F.log10(found + UNSEEN)).alias("infrequent"), F.sum(F.when(found > 0, F.col("times")).otherwise(0)).alias("more_known")
    )
    words = F.col("frequent") + F.coalesce("infrequent", F.lit(0.0))
    size = float(np.log10(model.tokens + UNSEEN * (model.words + 1)))
    return looked_up.drop("rare").join(summed, "id", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (words - F.col("n_tokens") * F.lit(size)).alias("base_score"),
        (words + F.col("context")).alias("score"),
    )
