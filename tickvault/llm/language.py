"""Language identification by a convolutional network over bytes, trained here with numpy.

A text is cut into windows of fixed length. Filters of several widths slide over the
bytes' learned vectors, each filter's largest response goes to a softmax over the
languages, and a document takes the mean over all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.llm.tables import map_texts
from tickvault.session import read_table

UNDETERMINED = "und"
#: Bounds of the training sample: documents of a language, and windows of a document.
DOCUMENTS_PER_LANGUAGE = 512
WINDOWS_PER_DOCUMENT = 4
#: Parts in which a language's documents are drawn, so that a frequent one isn't gathered in one task.
SAMPLE_PARTS = 64

WINDOW_BYTES = 256
BYTE_VECTOR = 8
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
#: Windows whose filter responses are held at once.
WINDOWS_PER_STEP = 128

LETTER = regex.compile(r"\p{L}")


def windows_of(text: str) -> np.ndarray:
    """All bytes of a text in lower case as rows of ``WINDOW_BYTES``, the last padded with zeros."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    return np.pad(data, (0, -len(data) % WINDOW_BYTES)).reshape(-1, WINDOW_BYTES)


@dataclass
class ByteNetwork:
    """Weights of the network; ``languages`` names the outputs."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def start(cls, languages: list[str], seed: int = 7) -> ByteNetwork:
        """Random weights before training."""
        draw = np.random.default_rng(seed).normal
        count = FILTERS_PER_WIDTH * len(FILTER_WIDTHS)
        shapes = (256, BYTE_VECTOR), (max(FILTER_WIDTHS) * BYTE_VECTOR, count), (count,), (count, len(languages)), (len(languages),)
        weights = [draw(0, 0.3 if len(shape) > 1 else 0, shape).astype(np.float32) for shape in shapes]
        return cls(languages, *weights)

    def weights(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.bias, self.output, self.output_bias]

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """For each byte, the vectors of as many bytes as the widest filter covers."""
        reach = max(FILTER_WIDTHS)
        vectors = self.vectors[np.pad(windows, ((0, 0), (0, reach - 1)))].reshape(len(windows), -1)
        shape = len(windows), windows.shape[1], reach * BYTE_VECTOR
        row, item = vectors.strides
        return np.lib.stride_tricks.as_strided(vectors, shape, (row, item * BYTE_VECTOR, item))

    def softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.output + self.output_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language, per window."""
        parts = []
        for start in range(0, len(windows), WINDOWS_PER_STEP):
            patches = self.patches(windows[start : start + WINDOWS_PER_STEP])
            parts.append((patches.reshape(-1, patches.shape[2]) @ self.filters).reshape(*patches.shape[:2], -1).max(axis=1))
        return self.softmax(np.concatenate(parts) + self.bias)

    def gradients(self, windows: np.ndarray, answers: np.ndarray) -> list[np.ndarray]:
        """Of the cross-entropy; only the place of a filter's largest response has a share."""
        patches = self.patches(windows)
        responses = patches @ self.filters
        best = responses.argmax(axis=1)
        rows = np.arange(len(windows))[:, None]
        pooled = np.take_along_axis(responses, best[:, None], axis=1)[:, 0] + self.bias
        error = self.softmax(pooled)
        error[np.arange(len(windows)), answers] -= 1
        error /= len(windows)
        back = (error @ self.output.T) * (pooled > 0)
        filters = np.einsum("nf,nfd->df", back, patches[rows, best])
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH) * BYTE_VECTOR
        inside = np.arange(len(filters))[:, None] < widths
        vectors = np.zeros_like(self.vectors)
        padded = np.pad(windows, ((0, 0), (0, max(FILTER_WIDTHS) - 1)))
        share = (back[:, :, None] * (self.filters * inside).T).reshape(*back.shape, -1, BYTE_VECTOR)
        for step in range(max(FILTER_WIDTHS)):
            np.add.at(vectors, padded[rows, best + step], share[:, :, step])
        return [vectors, filters * inside, back.sum(axis=0), np.maximum(pooled, 0).T @ error, error.sum(axis=0)]


def train(windows: np.ndarray, names: list[str], epochs: int = 6, rate: float = 0.01) -> ByteNetwork:
    """Fit a network to windows and their languages with Adam."""
    languages = sorted(set(names))
    answers = np.searchsorted(languages, names)
    network = ByteNetwork.start(languages)
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH) * BYTE_VECTOR
    network.filters *= np.arange(len(network.filters))[:, None] < widths
    mean, square = ([np.zeros_like(w) for w in network.weights()] for _ in range(2))
    draw, step = np.random.default_rng(7), 0
    for _ in range(epochs):
        order = draw.permutation(len(windows))
        for start in range(0, len(order), 64):
            taken, step = order[start : start + 64], step + 1
            for w, g, m, s in zip(network.weights(), network.gradients(windows[taken], answers[taken]), mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return network


def fit(labelled: DataFrame) -> ByteNetwork | None:
    """Train on a bounded sample of documents with ``doc_id``, ``text`` and ``lang``.

    At most ``DOCUMENTS_PER_LANGUAGE`` documents of each language take part, equally many from each
    ``SAMPLE_PARTS`` part by a hash of their id, each with ``WINDOWS_PER_DOCUMENT`` windows spread over its text. Without any
    labelled text there is nothing to learn, and the result is None.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_PARTS))
    drawn = Window.partitionBy("lang", part).orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    sample = (
        labelled.select("doc_id", "text", "lang")
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("place", F.row_number().over(drawn))
        .where(F.col("place") <= DOCUMENTS_PER_LANGUAGE // SAMPLE_PARTS)
    )

    def spread(rows: pa.RecordBatch) -> list[pa.Array]:
        taken = []
        for text in rows["text"].to_pylist():
            windows = windows_of(text)
            places = np.linspace(0, len(windows) - 1, min(len(windows), WINDOWS_PER_DOCUMENT))
            taken.append(windows[places.astype(int)].tobytes())
        return [pa.array(taken, pa.binary())]

    rows = map_texts(sample, spread, "windows binary", ["doc_id", "lang"]).orderBy("lang", "doc_id").collect()
    if not rows:
        return None
    windows = np.frombuffer(b"".join(bytes(r["windows"]) for r in rows), np.uint8)
    names = [r["lang"] for r in rows for _ in range(len(r["windows"]) // WINDOW_BYTES)]
    return train(windows.reshape(-1, WINDOW_BYTES), names)


def identify_language(
    docs: DataFrame, network: ByteNetwork | None, carry: Iterable[str] = ("doc_id",)
) -> DataFrame:
    """Predict the language of each row's whole ``text``.

    Returns the columns ``carry``, ``lang_pred`` and ``score``, the mean probability of that
    language over the text's windows. A text that is null or has no letter is ``und`` with score
    0, as is every text without a network. Repeated rows stay.
    """

    def predict(rows: pa.RecordBatch) -> list[pa.Array]:
        texts = [t if t and network and LETTER.search(t) else None for t in rows["text"].to_pylist()]
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        windows = {i: windows_of(text) for i, text in enumerate(texts) if text}
        if windows:
            sizes = np.array([len(w) for w in windows.values()])
            found = network.predict(np.concatenate([*windows.values()]))
            means = np.add.reduceat(found, np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]
            for i, mean in zip(windows, means):
                names[i], scores[i] = network.languages[mean.argmax()], min(1.0, float(mean.max()))
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return map_texts(docs, predict, "lang_pred string, score double", carry)


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the third that is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents not held out."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_language(docs, fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
