"""Language identification by a byte convolutional network, trained in numpy.

The network reads fixed-length windows of UTF-8 bytes. Filters of several widths slide over a window, each
keeps its strongest response, and a softmax layer turns these into language probabilities. A text's
prediction is the mean over all its windows, weighted by their length.

A filter's response to bytes is a sum of one table entry per byte, so a convolution is a few table look-ups,
and no step needs more than the window itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeforge.llm.common import in_sample, text_slices
from lakeforge.sources.tables import read_table

WINDOW = 256
WIDTHS, FILTERS = (2, 3, 4), 12
UNKNOWN = "und"
#: Labelled texts to learn from, and windows taken from each.
SAMPLE_TEXTS, SAMPLE_WINDOWS = 3000, 4
SLICE_BYTES = 1_000_000


@dataclass
class ByteNetwork:
    languages: list[str]
    tables: dict[int, np.ndarray]  # width: (position in filter, byte, filter)
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Responses (window, position, filter) of the filters of all widths, narrow ones first."""
        windows = windows.astype(np.intp)
        places = windows.shape[1] - max(WIDTHS) + 1
        return np.concatenate([
            sum(table[j][windows[:, j:j + places]] for j in range(width)) for width, table in self.tables.items()], axis=2)

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        return softmax(np.maximum(pooled + self.bias, 0) @ self.weights + self.offset)

    def classifier(self) -> Callable[[np.ndarray], np.ndarray]:
        """The network as a function from windows to language probabilities. It looks bytes up in pairs, in
        tables made once, which gives the same responses in two look-ups instead of one per byte."""
        blank = np.zeros((1, 256, FILTERS), np.float32)
        pair = lambda a, b: (a[:, None] + b[None, :]).reshape(65536, FILTERS)
        padded = [np.concatenate([t, *[blank] * (4 - w)]) for w, t in self.tables.items()]
        first = np.concatenate([pair(t[0], t[1]) for t in padded], axis=1)
        second = np.concatenate([pair(t[2], t[3]) for t in padded[1:]], axis=1)

        def run(windows: np.ndarray) -> np.ndarray:
            pairs = windows[:, :-1].astype(np.intp) * 256 + windows[:, 1:]
            out = first.take(pairs[:, :-2], axis=0, mode="clip")
            out[:, :, FILTERS:] += second.take(pairs[:, 2:], axis=0, mode="clip")
            return self.classify(out.max(axis=1))
        return run


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def windows_of(data: bytes, size: int = WINDOW) -> np.ndarray:
    """All of ``data`` in rows of ``size`` bytes, the last filled up with spaces."""
    raw = np.full(-(-max(1, len(data)) // size) * size, 32, np.uint8)
    raw[:len(data)] = np.frombuffer(data, np.uint8)
    return raw.reshape(-1, size)


def train_network(texts: list[str], labels: list[str], epochs: int = 6, batch: int = 64, rate: float = 0.01,
                  seed: int = 0) -> ByteNetwork:
    """Fit a network by Adam on up to ``SAMPLE_WINDOWS`` random windows of each text. Languages weigh alike,
    however many texts they have."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    x, y = [], []
    for text, label in zip(texts, labels):
        rows = windows_of(text.encode("utf-8", "replace"))
        rows = rows[rng.permutation(len(rows))[:SAMPLE_WINDOWS]]
        x.append(rows)
        y += [languages.index(label)] * len(rows)
    x, y = np.concatenate(x), np.array(y)
    share = (len(y) / len(languages) / np.bincount(y, minlength=len(languages))).astype(np.float32)
    n = FILTERS * len(WIDTHS)
    draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    net = ByteNetwork(languages, {w: draw(w, 256, FILTERS, scale=0.2) for w in WIDTHS}, np.zeros(n, np.float32),
                      draw(n, len(languages), scale=n**-0.5), np.zeros(len(languages), np.float32))
    state: dict = {}

    def adjust(name, value, gradient, step):
        m, v = state.setdefault(name, (np.zeros_like(value), np.zeros_like(value)))
        m += 0.1 * (gradient - m)
        v += 0.01 * (gradient**2 - v)
        value -= rate * (1 - step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)

    step, steps = 0, epochs * max(1, len(y) // batch) + 1
    for _ in range(epochs):
        for at in np.array_split(rng.permutation(len(y)), max(1, len(y) // batch)):
            step += 1
            seen = x[at]
            responses = net.responses(seen)
            best = responses.argmax(axis=1)
            hidden = responses.max(axis=1) + net.bias
            active = np.maximum(hidden, 0)
            slope = softmax(active @ net.weights + net.offset)
            slope[np.arange(len(at)), y[at]] -= 1
            slope *= share[y[at]][:, None] / len(at)
            back = (slope @ net.weights.T) * (hidden > 0)
            adjust("weights", net.weights, active.T @ slope, step)
            adjust("offset", net.offset, slope.sum(axis=0), step)
            adjust("bias", net.bias, back.sum(axis=0), step)
            for k, width in enumerate(WIDTHS):
                own, gradient = slice(k * FILTERS, (k + 1) * FILTERS), np.zeros_like(net.tables[width])
                for j in range(width):
                    byte = np.take_along_axis(seen, best[:, own] + j, axis=1)
                    np.add.at(gradient[j], (byte, np.arange(FILTERS)[None, :]), back[:, own])
                adjust(width, net.tables[width], gradient, step)
    return net


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    sample: int = SAMPLE_TEXTS, seed: int = 0) -> ByteNetwork | None:
    """A network fitted on at most ``sample`` texts with a language, drawn by hash of the text. None if
    no text has one."""
    known = docs.where(F.col(lang_col).isNotNull())
    width = SAMPLE_WINDOWS * WINDOW
    first = F.pmod(F.xxhash64(text_col), F.greatest(F.length(text_col) - width, F.lit(1))).cast("int") + 1
    rows = (known.withColumn("_place", F.xxhash64(F.lit(seed), text_col))
            .where(in_sample(F.col("_place"), known.count(), sample) & F.col(text_col).rlike(r"\p{L}"))
            .groupBy(F.col("_place").alias("place"))  # copies of a text count once
            .agg(F.min(F.struct(F.col(lang_col).alias("lang"), F.substring(F.col(text_col), first, F.lit(width)).alias("text"))).alias("row"))
            .orderBy("place").limit(sample).select("row.*").collect())
    return train_network([r["text"] for r in rows], [r["lang"] for r in rows], seed=seed) if rows else None


def predict_languages(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, the probability of that language, for each whole text.

    A text that is null or has no letter gets ``und`` and score 0, as does every text if there is no network.
    Ties go to the first language by name. All rows and columns are kept; columns of these two names are
    replaced.
    """
    columns = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    schema = docs.select(*columns, F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema
    at = columns.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = network.classifier() if network else None
        for batch in batches:
            texts = pc.fill_null(batch.column(at), "")
            has_letter = np.asarray(pc.match_substring_regex(texts, r"\p{L}"))
            sizes = np.asarray(pc.binary_length(texts))
            names, scores = [UNKNOWN] * len(sizes), np.zeros(len(sizes))
            for start, end in text_slices(sizes, SLICE_BYTES):
                rows = [i for i in range(start, end) if has_letter[i]] if network else []
                if not rows:
                    continue
                parts = [windows_of(texts[i].as_py().encode()) for i in rows]
                windows = np.concatenate(parts)
                found = np.concatenate([classify(windows[k:k + 16]) for k in range(0, len(windows), 16)])
                firsts = np.cumsum([0, *map(len, parts)])
                found *= np.minimum(WINDOW, np.concatenate([sizes[i] - np.arange(len(p)) * WINDOW for i, p in zip(rows, parts)]))[:, None]
                total = np.add.reduceat(found, firsts[:-1], axis=0) / sizes[rows][:, None]
                for i, p in zip(rows, total):
                    names[i], scores[i] = network.languages[int(p.argmax())], min(1.0, float(p.max()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                                             names=[*columns, "lang_pred", "lang_score"])

    return docs.select(*columns).mapInArrow(predict, schema)


def held_out(id_col: str, parts: int, part: int):
    """Whether the id's checksum leaves it out of training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them."""
    docs = read_table(spark, root, "documents")
    network = learn_languages(docs.where(~held_out("doc_id", 5, 0)))
    return predict_languages(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def drop_unidentified(docs: DataFrame, network: ByteNetwork | None, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without texts whose language can't be told: no letters, or no language with a mean
    probability of ``least``. Without a network, only texts without letters are dropped."""
    if network is None:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    return predict_languages(docs, network, text_col).where(F.col("lang_score") >= least).select(*docs.columns)
