"""Language identification with a small convolutional network over bytes.

The text's UTF-8 bytes are cut into windows of fixed length.  Each byte has an
embedding; filters of several widths slide over the window, the strongest
response of each filter is kept (max pooling), and a softmax layer turns the
responses into one probability per language.  A text's probabilities are the
mean over all of its windows, weighted by their bytes.

The network is trained with numpy on a bounded, hash-chosen sample of labelled
texts; Spark applies it to every row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.text_tasks import add_from_text
from cellpulse.plans.tables import read_table

TOGETHER = 1_000_000  # bytes of text scored at a time
UNDETERMINED = "und"
WINDOW = 240  # bytes; a multiple of every filter width
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
EMBEDDING = 8
BATCH_WINDOWS = 64


def _windows(text: bytes) -> np.ndarray:
    """The text's bytes as rows of ``WINDOW``, the last one padded with zeros."""
    rows = -(-len(text) // WINDOW)
    padded = np.zeros(rows * WINDOW, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return padded.reshape(rows, WINDOW)


class ByteConvNet:
    """Embedding, multi-width convolution, max pooling and softmax, all in numpy."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {"embedding": rng.normal(0, 0.5, (256, EMBEDDING))}
        for k in WIDTHS:
            self.weights[f"filter{k}"] = rng.normal(
                0, (k * EMBEDDING) ** -0.5, (k * EMBEDDING, FILTERS)
            )
        pooled = FILTERS * len(WIDTHS)
        self.weights["bias"] = np.zeros(pooled)
        self.weights["out"] = rng.normal(0, pooled**-0.5, (pooled, len(languages)))
        self.weights["out_bias"] = np.zeros(len(languages))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        hidden = np.maximum(pooled + self.weights["bias"], 0)
        logits = hidden @ self.weights["out"] + self.weights["out_bias"]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """One row of language probabilities per window.

        All windows lie end to end in one array.  Read from offset r in steps of
        k bytes, its rows are the filter inputs that start at r, r + k, ..., so
        each offset is one matrix product without copying the inputs.
        """
        out = []
        for i in range(0, len(windows), BATCH_WINDOWS):
            part = windows[i : i + BATCH_WINDOWS]
            stream = np.zeros((part.size + max(WIDTHS), EMBEDDING), np.float32)
            embedded = stream[: part.size]
            np.take(self.weights["embedding"], part.ravel(), axis=0, out=embedded, mode="clip")
            pooled = []
            for k in WIDTHS:
                best = None
                for r in range(k):
                    inputs = stream[r : r + part.size].reshape(-1, k * EMBEDDING)
                    response = (inputs @ self.weights[f"filter{k}"]).reshape(
                        len(part), WINDOW // k, FILTERS
                    )
                    if best is None:
                        best = response
                    else:  # the last input of a later offset reaches into the next window
                        np.maximum(best[:, :-1], response[:, :-1], out=best[:, :-1])
                while best.shape[1] > 1:  # halving is faster than a maximum over this axis
                    half = (best.shape[1] + 1) // 2
                    best = np.maximum(best[:, :half], best[:, -half:])
                pooled.append(best[:, 0])
            out.append(self._softmax(np.concatenate(pooled, axis=1)))
        return np.concatenate(out)

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 5, rate: float = 0.01):
        """Train with Adam on labelled windows; the same input gives the same network."""
        rng = np.random.default_rng(11)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for i in range(0, len(order), 64):
                chosen = order[i : i + 64]
                step += 1
                for k, g in self._gradients(windows[chosen], labels[chosen]).items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.weights[k] -= (
                        rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                    ).astype(np.float32)
        return self

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.weights, len(windows)
        pooled, places = [], []
        for k in WIDTHS:
            taps = np.lib.stride_tricks.sliding_window_view(windows, k, axis=1)
            inputs = np.take(w["embedding"], taps, axis=0, mode="clip").reshape(n, -1, k * EMBEDDING)
            response = inputs @ w[f"filter{k}"]
            at = response.argmax(axis=1)
            pooled.append(np.take_along_axis(response, at[:, None], axis=1)[:, 0])
            places.append((taps, at))
        pooled = np.concatenate(pooled, axis=1)
        error = self._softmax(pooled)
        error[np.arange(n), labels] -= 1
        error /= n
        hidden = np.maximum(pooled + w["bias"], 0)
        back = (error @ w["out"].T) * (hidden > 0)
        grads = {
            "out": hidden.T @ error,
            "out_bias": error.sum(axis=0),
            "bias": back.sum(axis=0),
            "embedding": np.zeros_like(w["embedding"]),
        }
        for j, (k, (taps, at)) in enumerate(zip(WIDTHS, places)):
            flow = back[:, j * FILTERS : (j + 1) * FILTERS]
            winners = taps[np.arange(n)[:, None], at]  # window, filter, tap
            inputs = w["embedding"][winners].reshape(n, FILTERS, k * EMBEDDING)
            grads[f"filter{k}"] = np.einsum("nf,nfi->if", flow, inputs)
            to_inputs = flow[:, :, None] * w[f"filter{k}"].T[None]
            np.add.at(grads["embedding"], winners, to_inputs.reshape(*winners.shape, EMBEDDING))
        return grads

    def predict(self, text: bytes) -> tuple[str, float]:
        return self.predict_all([text])[0]

    def predict_all(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """The likeliest language of each non-empty text and its mean probability."""
        cut = [_windows(t) for t in texts]
        odds = self.probabilities(np.concatenate(cut))
        found, at = [], 0
        for text, rows in zip(texts, cut):
            weight = np.full(len(rows), WINDOW, np.float64)
            weight[-1] = len(text) - WINDOW * (len(rows) - 1)
            mean = weight @ odds[at : at + len(rows)] / len(text)
            at += len(rows)
            best = int(mean.argmax())
            found.append((self.languages[best], min(1.0, float(mean[best]))))
        return found


def train_language_model(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    texts_per_language: int = 1000,
    windows_per_text: int = 4,
) -> ByteConvNet | None:
    """Fit the network on about ``texts_per_language`` labelled texts of each language.

    Texts are chosen by a hash of their id; from each, windows at
    ``windows_per_text`` evenly spread places are used.  Both bounds keep what
    reaches the driver small whatever the table's size.  Rows without a label
    or text don't count; None if no row is left.
    """
    labelled = documents.select(
        F.col(id_column).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")
    ).where("text != '' and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(
        *[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts_per_language / n))]
    )
    place = F.floor(F.length("text") * F.col("part") / windows_per_text).cast("int")
    sample = (
        labelled.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20) < share[F.col("lang")])
        .select("id", "text", "lang", F.explode(F.sequence(F.lit(0), F.lit(windows_per_text - 1))).alias("part"))
        .select("id", "part", "lang", F.substring("text", place + 1, F.lit(WINDOW)).alias("text"))
        .distinct()
        .orderBy("id", "part", "lang", "text")
        .collect()
    )
    languages = sorted(counts)
    index = {name: i for i, name in enumerate(languages)}
    windows = np.concatenate([_windows(r["text"].encode())[:1] for r in sample])
    labels = np.array([index[r["lang"]] for r in sample])
    return ByteConvNet(languages).fit(windows, labels)


def has_letter(text: str | Column) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def identify_language(
    documents: DataFrame,
    model: ByteConvNet | None,
    id_column: str = "doc_id",
    text: str = "text",
    keep_text: bool = False,
) -> DataFrame:
    """``id_column``, ``lang_pred`` and ``score`` (0 to 1) of every row.

    ``und`` with score 0 stands for a null text, a text without any letter, and
    every text when there is no model.  Repeated rows are scored one by one.  With
    ``keep_text``, ``_text`` has each text that holds a letter, else null.
    """
    rows = documents.select(
        id_column, F.when(has_letter(text), F.col(text)).alias("_text")
    )

    def start():
        def predicted(texts):
            group, held = [], 0
            for text in texts:
                group.append(text)
                held += len(text)
                if held > TOGETHER:
                    yield from model.predict_all(group)
                    group, held = [], 0
            if group:
                yield from model.predict_all(group)

        def derive(texts):
            found = predicted(t for t in texts if t)
            both = [next(found) if t and model else (UNDETERMINED, 0.0) for t in texts]
            return [x[0] for x in both], [x[1] for x in both]

        return derive

    return add_from_text(rows, "_text", "lang_pred string, score double", start, keep_text=keep_text)


def is_held_out() -> Column:
    """A third of the documents, by the checksum of their id, never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the two thirds that aren't held out."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.where(~is_held_out()))
    return identify_language(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
