"""Spelling variants: words one letter apart, each tied to its most frequent form.

Words that could be one letter apart are brought together: with one letter
inserted, deleted or replaced, either their first or their last halves stay
equal.  Each such block has an index with one set of bits for every position and
letter, telling which words have that letter there.  Reading a word letter by
letter, a few operations on these sets keep track of all words that agree with
it so far, and of all that do so but for one replaced or one additional letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.text import quoted
from pricewise.sources.workspace import fresh_dir, write_table

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
COUNTER_WORDS = 300_000
#: Letters of words in one block, beyond which its words are compared in several tasks.
BLOCK_LETTERS = 200_000
#: Words indexed together, and bytes of one set for all words looked up at once.
INDEXED, SET_BYTES = 2000, 4_000_000


def count_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` of all runs of Latin letters, A-Z lower-cased; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(RUN.findall(text.as_py() or ""))
                if len(counts) > COUNTER_WORDS:
                    yield packed(counts)
                    counts.clear()
        yield packed(counts)

    def packed(counts: Counter[str]) -> pa.RecordBatch:
        words = [word.translate(LOWER) for word in counts]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.select(quoted(text_col).cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _blocks(words: DataFrame) -> DataFrame:
    """``size, tail, words``: words of ``size`` letters or one more that are equal in their first or last letters.

    Every two words one letter apart meet in some row where one is marked to be
    looked up (``asks``) and the other to be found (``listed``).  A block with too
    many words is dealt over rows so that each pair of its parts meets in one.
    """
    length = F.char_length("word")
    sized = words.select("word", "n", F.explode(F.array(length - 1, length)).alias("size"))
    half = F.floor(F.col("size") / 2).cast("int")
    ends = F.array(
        F.struct(F.lit(False).alias("tail"), F.left("word", half).alias("same")),
        F.struct(F.lit(True).alias("tail"), F.right("word", F.col("size") - half).alias("same")),
    )
    key = ["size", "tail", "same"]
    keyed = sized.withColumn("end", F.explode(ends)).select("word", "n", "size", "end.*")
    parts = F.ceil(F.count(F.lit(1)) * F.col("size") / BLOCK_LETTERS).cast("int")
    large = keyed.groupBy(*key).agg(parts.alias("parts")).where("parts > 1")
    own = F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    dealt = keyed.join(large, key, "left").withColumn("own", own).withColumn("other", other)
    # Cell (a, b) looks words of part a up among those of part b.
    cells = F.when(F.col("own") == F.col("other"), F.array(F.struct(F.col("own").alias("a"), F.col("own").alias("b")))).otherwise(
        F.array(F.struct(F.col("own").alias("a"), F.col("other").alias("b")), F.struct(F.col("other").alias("a"), F.col("own").alias("b")))
    )
    placed = dealt.withColumn("cell", F.explode(cells))
    entry = F.struct("word", "n", (F.col("cell.a") == F.col("own")).alias("asks"), (F.col("cell.b") == F.col("own")).alias("listed"))
    return placed.groupBy(*key, "cell").agg(F.collect_list(entry).alias("words")).where(F.size("words") > 1).select("size", "tail", "words")


def _codes(words: list[str], size: int) -> np.ndarray:
    """The letters of words of at most ``size`` letters as numbers, a row for each word, 0 after its end."""
    return np.array(words, f"<U{size}").view("<u4").reshape(-1, size)


def near_words(words: list[str], size: int, asks: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of pairs one letter apart: a word of ``size`` letters that asks, and a listed one as long or one longer."""
    letters = _codes(words, size + 1)
    longer = letters[:, size] > 0
    queries = np.flatnonzero(asks & ~longer)
    alphabet, at = np.unique(letters[queries, :size], return_inverse=True)
    at = at.reshape(-1, size)
    index = np.packbits(letters.T[:, None, :] == alphabet[None, :, None], axis=2)  # by position, letter and word
    as_long, one_longer = np.packbits(listed & ~longer), np.packbits(listed & longer)
    first, second = [], []
    step = max(1, SET_BYTES // max(1, index.shape[2]))
    for start in range(0, len(queries), step):
        letter = at[start : start + step]
        same = np.full((len(letter), index.shape[2]), 255, "u1")
        replaced, added = np.zeros_like(same), np.zeros_like(same)
        for i in range(size):
            here, behind = index[i][letter[:, i]], index[i + 1][letter[:, i]]
            added = (added | same) & behind
            replaced = replaced & here | same & ~here
            same &= here
        found = replaced & as_long | (added | same) & one_longer
        query, byte = np.nonzero(found)
        row, bit = np.nonzero(np.unpackbits(found[query, byte][:, None], axis=1))
        first.append(queries[start + query[row]])
        second.append(byte[row] * 8 + bit)
    none = [np.zeros(0, "i8")]
    return np.concatenate(first or none), np.concatenate(second or none)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, near, near_n`` of all pairs in the rows of ``_blocks``, both ways round."""
    for batch in batches:
        waiting: dict[tuple[int, bool], list] = {}
        for row in zip(*batch.columns):
            size, tail, words = [value.as_py() for value in row]
            blocks = waiting.setdefault((size, tail), [])
            blocks.append(words)
            if sum(map(len, blocks)) > INDEXED:
                yield _pairs_of(size, tail, waiting.pop((size, tail)))
        for (size, tail), blocks in waiting.items():
            yield _pairs_of(size, tail, blocks)


def _pairs_of(size: int, tail: bool, blocks: list[list[dict]]) -> pa.RecordBatch:
    """Pairs within some blocks that share one index."""
    entries = [entry for words in blocks for entry in words]
    block = np.repeat(np.arange(len(blocks)), [len(words) for words in blocks])
    words, counts = [e["word"] for e in entries], [e["n"] for e in entries]
    a, b = near_words(words, size, np.array([e["asks"] for e in entries]), np.array([e["listed"] for e in entries]))
    half = size // 2
    rows = []
    for i, k in zip(a[block[a] == block[b]].tolist(), b[block[a] == block[b]].tolist()):
        # A pair with equal first halves is found by these.
        if not tail or words[i][:half] != words[k][:half]:
            rows.append((words[i], words[k], counts[k]))
            if len(words[k]) > size:
                rows.append((words[k], words[i], counts[i]))
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.string(), pa.int64()])], ["word", "near", "near_n"])


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` ends, for words that have one.  Each turn doubles the steps taken."""
    spark = forms.sparkSession
    links = write_table(forms.select("word", F.col("form").alias("root")), fresh_dir(spark, "forms"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = write_table(moved, fresh_dir(spark, "forms"))
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def group_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` of all words with enough letters and occurrences.

    ``n_near`` counts the words one inserted, deleted or replaced letter away.
    ``form`` is the most frequent of them, the first in code-point order of
    equally frequent ones, if it occurs at least ``ratio`` times as often as the
    word.  ``root`` is the last of the forms that follow from a word, or the word.
    """
    spark = docs.sparkSession
    common = count_runs(docs, text_col).where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count))
    words = write_table(common, fresh_dir(spark, "words"))
    pairs = _blocks(words).mapInArrow(_pairs, "word string, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n"))
    near = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    follows = F.col("best.near_n") >= F.col("n") * ratio
    formed = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(follows, F.col("best.near")).alias("form"),
        F.when(follows, F.col("best.near_n")).alias("form_n"),
    )
    formed = write_table(formed, fresh_dir(spark, "word-forms"))
    roots = _last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
