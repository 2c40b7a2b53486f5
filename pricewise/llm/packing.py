"""Packing of tokenised documents into training sequences of a fixed size.

Best-fit packing is planned over the histogram of piece lengths instead of over
the pieces.  The plan has one row for each run of equal sequences, and stays
small however many documents there are.  Pieces find their places by joining
the plan on their rank among the pieces of their length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.llm.text import quoted
from pricewise.llm.tokens import word_ids
from pricewise.sources.workspace import fresh_dir, write_table

#: Ranks are counted in groups of about so many pieces, each a part of one task.
RANK_GROUP = 100_000

PLAN_SCHEMA = "length int, first_rank long, last_rank long, per_sequence int, first_sequence long, first_offset long"


def token_pieces(
    docs: DataFrame, tokenizer: str, max_tokens: int, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False
) -> DataFrame:
    """One row per piece: ``<id>, piece, start, length, ids_crc32`` and, if asked for, ``ids``.

    A document is its token ids and a closing 0.  Only documents longer than
    ``max_tokens`` are cut.  A null text counts as empty.
    """
    fields = [docs.select(quoted(id_col)).schema[0]]
    fields += [T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType())]
    fields += [T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())]
    fields += [T.StructField("ids", T.ArrayType(T.IntegerType()))] if keep_ids else []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        for batch in batches:
            rows, pieces, starts, lengths, checks, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = encoder.encode(text.as_py() or "") + bytes(4)
                for piece, at in enumerate(range(0, len(tokens), 4 * max_tokens)):
                    part = tokens[at : at + 4 * max_tokens]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    checks.append(zlib.crc32(part))
                    if keep_ids:
                        ids.append(np.frombuffer(part, "<i4"))
            columns = [batch.column(0).take(pa.array(rows, pa.int32())), pa.array(pieces, pa.int32())]
            columns += [pa.array(x, pa.int64()) for x in (starts, lengths, checks)]
            columns += [pa.array(ids, pa.list_(pa.int32()))] if keep_ids else []
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return docs.select(quoted(id_col), quoted(text_col)).mapInArrow(encode, T.StructType(fields))


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``{length: count}``; rows as in ``PLAN_SCHEMA``.

    Each row fills a run of sequences that have equal room left: every sequence
    takes ``per_sequence`` pieces of the length, one after another.  Ranks count
    from 0 and ``last_rank`` is not included.
    """
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by free tokens: first sequence, how many
    plan, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, last = 0, counts[length]
        free = length
        while rank < last:
            while free < capacity and not room[free]:
                free += 1
            if free == capacity and not room[free]:
                needed = -(-(last - rank) // (capacity // length))
                room[free].append((sequences, needed))
                sequences += needed
            first, available = room[free].pop()
            each = min(free // length, last - rank)
            used = min(available, (last - rank) // each)
            if used < available:
                room[free].append((first + used, available - used))
            plan.append((length, rank, rank + used * each, each, first, capacity - free))
            room[free - each * length].append((first, used))
            rank += used * each
    return plan


def pack(pieces: DataFrame, max_tokens: int, order_by: list[str]) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``, in as few sequences as best-fit decreasing finds.

    ``pieces`` has a column ``length`` between 1 and ``max_tokens`` and should be
    a stored table, since it is read twice.  ``order_by`` names the columns that
    tell its rows apart; equal rows are interchangeable.
    """
    spark = pieces.sparkSession
    groups = pieces.count() // RANK_GROUP + 1
    grouped = pieces.withColumn("rank_group", F.pmod(F.xxhash64(*[quoted(c) for c in order_by]), F.lit(groups)))
    counts = write_table(grouped.groupBy("length", "rank_group").count(), fresh_dir(spark, "piece-counts"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(plan_best_fit(histogram, max_tokens), PLAN_SCHEMA)

    before = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "rank_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    in_group = Window.partitionBy("length", "rank_group").orderBy(*[quoted(c) for c in order_by])
    ranked = (
        grouped.withColumn("row", F.row_number().over(in_group) - 1)
        .join(starts, ["length", "rank_group"])
        .withColumn("rank", F.col("earlier") + F.col("row"))
    )
    # The plan's size is bound by max_tokens, not by the corpus.
    fits = (ranked["length"] == plan["length"]) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("last_rank"))
    nth = F.col("rank") - F.col("first_rank")
    return ranked.join(F.broadcast(plan), fits).select(
        *[ranked[c] for c in pieces.columns],
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("per_sequence") * ranked["length"]).alias("offset"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    max_tokens: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenise ``docs`` and place every piece in a sequence of at most ``max_tokens`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every worker can read; by
    default the lower-case word tokenizer in the folder ``TOKENIZER_DIR``.
    Every row is packed, repeated and null ones too.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, tokenizer, max_tokens, id_col, text_col, keep_ids)
    stored = write_table(pieces, fresh_dir(docs.sparkSession, "token-pieces"))
    return pack(stored, max_tokens, [id_col, "piece", "ids_crc32"])
