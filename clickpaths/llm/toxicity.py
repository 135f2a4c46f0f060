"""Toxicity severity by cumulative-link ordinal regression.

A text is described by the rates of its words and word stems, hashed into a fixed
number of features. One weight per feature serves every grade; ordered thresholds
turn the weighted sum into the chance of exceeding each grade. The expected
severity is the sum of those chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from clickpaths.llm.frames import arrow_schema
from clickpaths.llm.words import ALPHANUMERIC, U64, Words, slices, split_words, string_bytes

FEATURE_BITS = 20
STEM_BYTES = (4, 5, 6, 8)
RATE = 500
# A feature is used when it tells the labels apart by this many standard errors.
LEAST_ERRORS = 4


@dataclass
class SeverityModel:
    """Shared feature weights and one rising threshold per grade above 0."""
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """The chance of each grade above 0, or a higher one, for each score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -30, 30)))


def features(words: Words) -> list[np.ndarray]:
    """For each word, the feature of the word itself and of its stems."""
    return [(codes >> U64(64 - FEATURE_BITS)).astype(np.int32)
            for codes in (words.codes, *(words.stems(size) for size in STEM_BYTES))]


def telling_features(text: np.ndarray, feature: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Which features occur in a share of the marked texts that differs from their
    share of the others by more than chance allows."""
    sizes = np.bincount(marked, minlength=2)
    shares = [np.bincount(feature[marked[text] == label], minlength=2 ** FEATURE_BITS) / max(1, sizes[label]) for label in (0, 1)]
    overall = (shares[0] * sizes[0] + shares[1] * sizes[1]) / len(marked)
    error = np.sqrt(overall * (1 - overall) * (1 / np.maximum(sizes, 1)).sum())
    return np.abs(shares[1] - shares[0]) > LEAST_ERRORS * error + 1e-9


def fit(texts: list[np.ndarray], grades: np.ndarray, steps: int = 120, penalty: float = 1e-3) -> SeverityModel:
    """Fits weights and thresholds to texts given as their words' features. Each
    grade counts alike, however many texts have it."""
    size = 2 ** FEATURE_BITS
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    feature = np.concatenate(texts)
    pairs, counts = np.unique(text.astype(np.int64) << FEATURE_BITS | feature, return_counts=True)
    text, feature = pairs >> FEATURE_BITS, pairs & (size - 1)
    telling = telling_features(text, feature, grades > 0)[feature]
    value = np.sqrt(counts * RATE / np.maximum([len(t) for t in texts], 1)[text])
    text, feature, value = text[telling], feature[telling], value[telling]

    levels = np.arange(1, grades.max() + 1)
    exceeds = grades[:, None] >= levels
    weight = 1 / np.bincount(grades > 0)[(grades > 0).astype(int)] / 2
    model = SeverityModel(np.zeros(size), np.linspace(0, 1, len(levels)))
    moment, spread = np.zeros(size + len(levels)), np.zeros(size + len(levels))
    for step in range(1, steps + 1):
        scores = np.bincount(text, model.weights[feature] * value, len(texts))
        error = (model.chances(scores) - exceeds) * weight[:, None]
        slope = np.concatenate([np.bincount(feature, error.sum(1)[text] * value, size) + penalty * model.weights, -error.sum(0)])
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        move = 0.03 * (moment / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
        model.weights -= move[:size]
        model.thresholds = np.maximum.accumulate(model.thresholds - move[size:])
    return model


def severity_grades(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Ordered grades from labels that only say toxic or not: 0 for clean texts, 1
    for toxic ones, and 2 for the half of the toxic ones in which the features
    typical of toxic texts are densest."""
    found = [np.zeros(2 ** FEATURE_BITS, np.int32) for _ in range(2)]
    for text, label in zip(texts, toxic, strict=True):
        found[label][np.unique(text)] += 1
    clean, marked = (n / max(1, (toxic == label).sum()) for label, n in enumerate(found))
    typical = (found[1] >= 3) & (marked > 10 * clean)
    density = np.array([typical[text].mean() if len(text) else 0.0 for text in texts])
    middle = np.median(density[toxic == 1]) if toxic.any() else 0.0
    return np.where(toxic == 1, 1 + (density > middle), 0)


def featured(docs: DataFrame) -> DataFrame:
    """`doc_id`, `toxic` and all features of each text, as packed 32-bit numbers."""
    schema = "toxic int, features binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                words = split_words(*string_bytes(part.column(1)), ALPHANUMERIC)
                table = np.stack(features(words), 1)
                packed = [table[a:b].tobytes() for a, b in zip(words.starts, words.starts[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())], ["toxic", "features"])

    return docs.select("toxic", "text").mapInArrow(run, schema)


def fit_severity(docs: DataFrame, labels: DataFrame, examples_per_label: int = 1500) -> SeverityModel | None:
    """A model of the labelled documents (`labels`: `doc_id`, `toxic` 0 or 1), or
    None unless both labels occur. At most `examples_per_label` documents of each
    label are used, the same ones on every run: those with the lowest hashed ids."""
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = [labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples_per_label)
              for label in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))  # bounded by examples_per_label
    rows = featured(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(sample, "doc_id")).collect()
    toxic = np.array([row.toxic for row in rows], int)
    if len(set(toxic.tolist())) < 2:
        return None
    texts = [np.frombuffer(row.features, np.int32) for row in rows]
    return fit(texts, severity_grades(texts, toxic))


def score_severity(docs: DataFrame, model: SeverityModel | None, severity: str = "severity",
                   toxic_chance: str = "toxic_chance") -> DataFrame:
    """All columns of `docs`, and `severity` (the expected grade) and `toxic_chance`
    (the chance of any grade above 0), which replace columns of those names.

    A null text or one without words, and every text when there is no model, scores 0."""
    kept = [c for c in docs.columns if c not in (severity, toxic_chance)]
    docs = docs.select(*kept)
    if model is None:
        return docs.withColumns({severity: F.lit(0.0), toxic_chance: F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*docs.schema, StructField(severity, DoubleType()), StructField(toxic_chance, DoubleType())])
    at, out = kept.index("text"), arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch, at):
                words = split_words(*string_bytes(part.column(at)), ALPHANUMERIC)
                chances = model.chances(text_scores(model, words))
                chances[np.diff(words.starts) == 0] = 0
                added = [pa.array(chances.sum(1)), pa.array(chances[:, 0])]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], schema=out)

    return docs.mapInArrow(run, schema)


def text_scores(model: SeverityModel, words: Words) -> np.ndarray:
    """The weighted sum of each text's features."""
    is_used = model.weights != 0
    pairs = [words.text[keep] << FEATURE_BITS | feature[keep] for feature in features(words) for keep in [is_used[feature]]]
    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    text, feature = pairs >> FEATURE_BITS, pairs & (2 ** FEATURE_BITS - 1)
    length = np.diff(words.starts) * (1 + len(STEM_BYTES))
    value = np.sqrt(counts * RATE / np.maximum(length, 1)[text])
    return np.bincount(text, model.weights[feature] * value, len(length))
