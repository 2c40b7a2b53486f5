"""Text quality by compression.

Two zstandard dictionaries are built from labelled text, one from good and one
from bad documents.  A text is compressed piece by piece with either, and how
much better one fits than the other is calibrated to a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes compressed at a time, few enough for the dictionary to matter more than the text's own repeats.
PIECE = 512
DICTIONARY_BYTES, LEVEL = 64 * 1024, 3


class QualityModel:
    """Dictionaries of bad and good text, and the weights of the calibration."""

    def __init__(self, bad: bytes, good: bytes):
        self.dictionaries = bad, good
        self.weights = np.zeros(6)
        self._compressors: list[zstandard.ZstdCompressor] = []

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": []}

    def measures(self, text: str) -> np.ndarray:
        """Compressed-size difference and compressed size, each for a byte of text, with their squares and product."""
        if not self._compressors:
            kinds = [zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for d in self.dictionaries]
            for kind in kinds:
                kind.precompute_compress(level=LEVEL)
            frame = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
            self._compressors = [zstandard.ZstdCompressor(level=LEVEL, dict_data=kind, **frame) for kind in kinds]
        data = text.encode()
        if not data:
            return np.array([1.0, 0, 0, 0, 0, 0])
        pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)]
        bad, good = (sum(len(c.compress(p)) for p in pieces) / len(data) for c in self._compressors)
        x, size = 10 * (bad - good), min(good, 2.0)
        return np.array([1.0, x, size, x * x, size * size, x * size])

    def calibrate(self, texts: list[str], labels: list[int], steps: int = 60) -> None:
        """Logistic regression on the measures, by Newton's method; both labels weigh the same."""
        x, y = np.array([self.measures(t) for t in texts]), np.array(labels)
        weight = (len(y) / (2 * np.maximum(1, np.bincount(y, minlength=2))))[y]
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(x.shape[1])
            self.weights -= np.linalg.solve(curve, x.T @ (weight * (p - y)) + 0.01 * self.weights)

    def score(self, text: str) -> float:
        """0 to 1; higher is better text."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, float(self.measures(text) @ self.weights)))))


def _dictionary(texts: list[str]) -> bytes:
    """A stretch from the middle of each of many texts, up to the size of a dictionary."""
    share = max(64, DICTIONARY_BYTES // max(1, len(texts)))
    parts = [data[max(0, (len(data) - share) // 2) :][:share] for data in (t.encode() for t in texts)]
    return b"\n".join(parts)[:DICTIONARY_BYTES] or b"no text given"


def train(sample: list[tuple[str, int]]) -> QualityModel:
    """Build the dictionaries from half of a labelled sample and calibrate on the other half."""
    build, rest = sample[::2], sample[1::2]
    model = QualityModel(*[_dictionary([t for t, y in build if y == label]) for label in (0, 1)])
    if len({y for _, y in rest}) == 2:
        model.calibrate([t for t, _ in rest], [y for _, y in rest])
    return model


def quality(text: Column, model: QualityModel) -> Column:
    """Score of a text column; a null text counts as empty."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t or "") for t in texts], dtype="float64")

    return scores(text)
