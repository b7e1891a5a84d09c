"""A small convolutional text classifier for toxicity, trained with numpy.

Words are known by their hashes. Each has an embedding; filters of several widths
slide over whole texts, the largest response of each filter enters a logistic
output. Training uses a bounded sample of labelled texts. Every language gets its
own threshold, set on labelled texts that the fit did not see; language is never
an input of the score itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedreel.llm.columns import add_columns
from feedreel.llm.words import LOWER, span_hashes, text_slices, word_spans

SAMPLE = 6_000
"""Labelled texts used for training and calibration, the whole texts of the lowest id hashes."""
WIDTHS = (1, 2, 3)
FILTERS = 6
SIZE = 8
LEAST_TEXTS = 5
"""Words held by fewer training texts have one neutral embedding in common. It is a number and
not a share: the toxic words of a language with few texts are rare among all texts."""
STEPS = 12_000
"""Texts shown in training, in at least four passes."""

LETTERS = np.zeros(256, dtype=bool)
LETTERS[48:58] = LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True


def word_ids(column: pa.Array, known: np.ndarray):
    """For each slice of a text column: its first row, places of its words among `known` from 1 (else 0), and first words of rows."""
    for first, _, data, offsets in text_slices(column):
        data = LOWER[data]
        starts, ends, rows = word_spans(data, offsets, LETTERS)
        hashes = span_hashes(data, starts, ends)
        at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
        yield first, (np.where(known[at] == hashes, at + 1, 0) if len(known) else np.zeros(len(hashes), np.int64)), rows


@dataclass
class Classifier:
    """Embeddings (row 0 is neutral), filters by width, and the output layer."""

    known: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    offset: float
    thresholds: dict[str, float]

    def responses(self, ids: np.ndarray, width: int) -> np.ndarray:
        """Responses of the filters of one width, at every word."""
        k = WIDTHS.index(width)
        padded = np.concatenate([ids, np.zeros(width - 1, ids.dtype)])
        out = np.tile(self.biases[k], (len(ids), 1))
        for j in range(width):
            out += (self.embeddings @ self.filters[k][j])[padded[j : j + len(ids)]]
        return out

    def scores(self, column: pa.Array) -> np.ndarray:
        """Score of each whole text, from 0 to 1; NULL and empty texts have the score of no response."""
        out = np.full(len(column), self.offset)
        for first, ids, rows in word_ids(column, self.known):
            full = np.flatnonzero(np.diff(rows))
            if not full.size:
                continue
            for k, width in enumerate(WIDTHS):
                # Windows that reach into the next text are cut: neutral words follow each text.
                spread = np.zeros(len(ids) + (width - 1) * len(full), ids.dtype)
                shift = np.repeat(np.arange(len(full)) * (width - 1), np.diff(rows)[full])
                spread[np.arange(len(ids)) + shift] = ids
                best = np.maximum.reduceat(self.responses(spread, width), rows[full] + np.arange(len(full)) * (width - 1), axis=0)
                out[first + full] += best @ self.output[k * FILTERS : (k + 1) * FILTERS]
        return 1 / (1 + np.exp(-np.clip(out, -40, 40)))


def fit(texts: list[str] | pa.Array, labels: np.ndarray, languages: list[str], seed: int = 7) -> Classifier:
    """A classifier of the texts: four fifths train it, the rest calibrate the thresholds."""
    if not len(texts):
        return Classifier(np.zeros(0, np.uint64), np.zeros((1, SIZE)), [np.zeros((w, SIZE, FILTERS)) for w in WIDTHS], [np.zeros(FILTERS)] * len(WIDTHS), np.zeros(len(WIDTHS) * FILTERS), -40.0, {})
    rng = np.random.default_rng(seed)
    column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
    hashes = []
    for _, _, data, offsets in text_slices(column):
        data = LOWER[data]
        starts, ends, rows = word_spans(data, offsets, LETTERS)
        hashes += np.split(span_hashes(data, starts, ends), rows[1:-1])
    known, held = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, hashes)]), return_counts=True)
    often = held >= LEAST_TEXTS
    known, held = known[often], held[often]
    model = Classifier(
        known,
        rng.normal(0, 0.1, (len(known) + 1, SIZE)),
        [rng.normal(0, 0.3, (w, SIZE, FILTERS)) for w in WIDTHS],
        [np.zeros(FILTERS) for _ in WIDTHS],
        np.full(len(WIDTHS) * FILTERS, 0.1),
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        {},
    )
    model.embeddings[0] = 0
    train = np.arange(len(texts)) % 5 != 4
    ids = [x for _, flat, rows in word_ids(column, known) for x in np.split(flat, rows[1:-1])]
    # The first number of an embedding starts as how much oftener than expected toxic texts hold the
    # word; else a word that always stands beside a stronger one is never the largest response.
    mine = [np.zeros(0, np.int64), *(np.unique(x) for x, y, t in zip(ids, labels, train, strict=True) if y and t)]
    toxic = np.bincount(np.concatenate(mine), minlength=len(known) + 1)[1:]
    model.embeddings[1:, 0] = np.log((toxic + 2) / (held * labels.mean() * train.mean() + 2))
    for f in model.filters:
        f[:, 0] = 1 / len(f)
    order = np.flatnonzero(train)
    epochs = max(4, -(-STEPS // max(1, len(order))))
    for epoch in range(epochs):
        rate = 0.05 / (1 + 6 * epoch / epochs)
        for i in rng.permutation(order):
            if len(ids[i]):
                _step(model, ids[i], labels[i], rate)
    model.thresholds = calibrate(model.scores(column)[~train], labels[~train], [x for x, t in zip(languages, train, strict=True) if not t])
    return model


def _step(model: Classifier, ids: np.ndarray, label: int, rate: float) -> None:
    """One step of gradient descent on one text; only the words of the largest responses learn."""
    padded = np.concatenate([ids, np.zeros(max(WIDTHS) - 1, ids.dtype)])
    vectors = model.embeddings[padded]
    tops, values = [], []
    for k, width in enumerate(WIDTHS):
        out = model.biases[k] + sum(vectors[j : j + len(ids)] @ model.filters[k][j] for j in range(width))
        top = out.argmax(axis=0)
        tops.append(top)
        values.append(out[top, np.arange(FILTERS)])
    pooled = np.concatenate(values)
    error = 1 / (1 + np.exp(-np.clip(pooled @ model.output + model.offset, -40, 40))) - label
    gradient = np.clip(error * model.output, -1, 1)
    model.output -= rate * error * pooled
    model.offset -= rate * error
    for k, width in enumerate(WIDTHS):
        part = gradient[k * FILTERS : (k + 1) * FILTERS]
        model.biases[k] -= rate * part
        for j in range(width):
            words = padded[tops[k] + j]
            old = model.embeddings[words]
            change = rate * part[:, None] * model.filters[k][j].T
            model.filters[k][j] -= rate * (part[:, None] * old).T
            np.subtract.at(model.embeddings, words, change)
    model.embeddings[0] = 0


def calibrate(scores: np.ndarray, labels: np.ndarray, languages: list[str]) -> dict[str, float]:
    """For each language the threshold from 0.5 up with the best F1, the lowest of equal ones."""
    out = {}
    for language in sorted({x for x in languages if x is not None}):
        mine = np.array([x == language for x in languages])
        own, truth = scores[mine], labels[mine] == 1
        steps = np.arange(50, 100, 5) / 100
        f1 = [2 * (truth & (own >= t)).sum() / max(1, truth.sum() + (own >= t).sum()) for t in steps]
        out[language] = float(steps[int(np.argmax(f1))])
    return out


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier:
    """A classifier fitted on at most `sample` rows of `labels` (doc_id, toxic) with their whole texts from `docs`.

    Rows without an id or label are passed over; without any labelled text, every score is 0.
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    found = docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").where("text is not null")
    # The texts stay in Arrow's memory, which is given back after the fit; as Python strings they would fill the driver's for good.
    rows = found.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    texts = pa.concat_arrays(rows["text"].chunks) if len(rows) else pa.array([], pa.string())
    model = fit(texts, rows["toxic"].to_numpy().astype(np.int64), rows["lang"].to_pylist())
    del rows, texts
    pa.default_memory_pool().release_unused()
    return model


def score(docs: DataFrame, model: Classifier, text: str = "text", name: str = "toxicity") -> DataFrame:
    """`docs` with the score of each whole text; a column of that name is replaced, repeated rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task():
        return lambda batch: [pa.array(shared.value.scores(batch.column(batch.schema.get_field_index(text))))]

    return add_columns(docs, f"`{name}` double", task)


def drop_toxic(docs: DataFrame, model: Classifier, text: str = "text", language: str = "lang") -> DataFrame:
    """`docs` without the documents whose score reaches the threshold of their language (0.5 for an unknown one)."""
    limit = F.lit(0.5)
    for name, value in model.thresholds.items():
        limit = F.when(F.col(language) == name, F.lit(value)).otherwise(limit)
    return score(docs, model, text, "__toxicity").where(F.col("__toxicity") < limit).select(docs.columns)


def fold(key: str = "doc_id"):
    """One of five folds of documents, from the checksum of the id's text."""
    return F.crc32(F.col(key).cast("string")) % 5


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: a toxicity score learnt from four of five folds of labels, and the prediction at 0.5."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    model = train(docs, spark.read.parquet(f"{tables}/labels.parquet").where(fold() != 0))
    return score(docs.select("doc_id", "text"), model, name="score").select(
        "doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
