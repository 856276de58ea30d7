"""Language of texts, told by a small convolutional network over their bytes."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.staging import corpus_table
from kiln.llm.words import slices

#: Result for texts without any letter.
UNDETERMINED = "und"

#: ASCII capitals read as small letters; all other bytes as they are.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def held_out(key: Column) -> Column:
    """Rows kept out of training: a quarter, by the CRC-32 of the key as text."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


@dataclass
class LanguageModel:
    """Byte embeddings, filters over 2, 3 and 4 bytes with max pooling, and a softmax over languages.

    It reads windows of ``length`` bytes. A response is a sum of one term per byte, so scoring
    looks up the terms of byte pairs in two tables instead of multiplying matrices.
    """

    languages: list[str]
    length: int = 256
    width: int = 8
    filters: int = 8
    widths: tuple[int, ...] = (2, 3, 4)
    seed: int = 0
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.weights:
            rng = np.random.default_rng(self.seed)
            n = self.filters * len(self.widths)
            kernel = rng.normal(0, 0.4, (max(self.widths), self.width, n))
            self.weights = {
                "embed": rng.normal(0, 0.5, (256, self.width)),
                "kernel": kernel * self._reach()[:, None, :],
                "bias": np.zeros(n),
                "out": rng.normal(0, 0.1, (n, len(self.languages))),
                "base": np.zeros(len(self.languages)),
            }

    def _reach(self) -> np.ndarray:
        """Which filters cover the byte at each offset."""
        return np.arange(max(self.widths))[:, None] < np.repeat(self.widths, self.filters)

    def pair_tables(self) -> list[np.ndarray]:
        """Responses of all filters to every pair of bytes at offsets 0-1 and 2-3."""
        terms = np.einsum("bd,kdf->kbf", self.weights["embed"], self.weights["kernel"]).astype(np.float32)
        return [(terms[k][:, None] + terms[k + 1][None]).reshape(65536, -1) for k in (0, 2)]

    def responses(self, windows: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        """Every filter at every place of every window."""
        folded = FOLDED[windows].astype(np.int32)
        pairs = (folded[:, :-1] << 8) | folded[:, 1:]
        found = tables[0].take(pairs[:, :-2], axis=0)
        found += tables[1].take(pairs[:, 2:], axis=0)
        return found

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.weights["bias"], 0) @ self.weights["out"] + self.weights["base"]

    def fit(self, windows: np.ndarray, classes: np.ndarray, steps: int = 1200, batch: int = 64, rate: float = 0.01) -> None:
        """Adam with a falling rate; only the place where a filter responds most receives its gradient."""
        rng = np.random.default_rng(self.seed)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            drawn = rng.integers(0, len(windows), min(batch, len(windows)))
            for name, gradient in self._gradients(windows[drawn], classes[drawn]).items():
                first, second = moments[name]
                first += 0.1 * (gradient - first)
                second += 0.01 * (gradient**2 - second)
                scale = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                self.weights[name] -= scale * first / (np.sqrt(second) + 1e-6)

    def _gradients(self, windows: np.ndarray, classes: np.ndarray) -> dict[str, np.ndarray]:
        w, rows = self.weights, np.arange(len(windows))
        terms = np.einsum("bd,kdf->kbf", w["embed"], w["kernel"]).astype(np.float32)
        folded = FOLDED[windows]
        places = windows.shape[1] - len(terms) + 1
        found = sum(terms[k].take(folded[:, k : k + places], axis=0) for k in range(len(terms)))
        at = found.argmax(axis=1)
        hidden = np.take_along_axis(found, at[:, None], axis=1)[:, 0] + w["bias"]
        active = np.maximum(hidden, 0)
        error = softmax(active @ w["out"] + w["base"])
        error[rows, classes] -= 1
        error /= len(rows)
        back = (error @ w["out"].T) * (hidden > 0)
        kernel, embed = np.zeros_like(w["kernel"]), np.zeros_like(w["embed"])
        for k, reach in enumerate(self._reach()):
            seen = folded[rows[:, None], at + k]
            part = back * reach
            kernel[k] = np.einsum("nf,nfd->df", part, w["embed"][seen])
            np.add.at(embed, seen, part[:, :, None] * w["kernel"][k].T)
        return {"out": active.T @ error, "base": error.sum(axis=0), "bias": back.sum(axis=0), "kernel": kernel, "embed": embed}


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def cut_windows(texts: pa.Array, length: int, overlap: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``length`` bytes that cover every text whole, and the number of windows of each text.

    Neighbours share ``overlap`` bytes, so no filter misses bytes at a border. The last window of a
    text ends with it; texts shorter than a window are filled up with zero bytes.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    sizes, step = np.diff(offsets), length - overlap
    counts = np.maximum(1, -(-(sizes - overlap) // step))
    owner = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = offsets[owner] + np.minimum(nth * step, np.maximum(sizes[owner] - length, 0))
    padded = np.concatenate([body, np.zeros(length, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, length)[begin]
    short = np.nonzero(sizes[owner] < length)[0]
    windows[short] *= np.arange(length) < sizes[owner[short], None]
    return windows, counts


def train_language_id(
    docs: DataFrame, max_documents: int = 8000, windows_per_document: int = 2, length: int = 256, seed: int = 0
) -> LanguageModel:
    """Train on documents with a non-null ``lang`` that are not :func:`held_out`.

    At most ``max_documents`` are drawn by a hash of ``doc_id``, evenly from all languages, and from
    anywhere in each text ``windows_per_document`` windows of ``length`` bytes. The draw reads ids and
    languages only; texts are looked up for the drawn ids alone. Languages without a letter in
    the drawn windows can't be learned. Without usable documents the model knows no language.
    """
    known = docs.select("doc_id", "lang").filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    # Uniform in [0, 1), so times the size of a language it is about the row's place in a random order of it.
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(2.0**53)
    drawn = (
        known.join(known.groupBy("lang").agg(F.count(F.lit(1)).alias("size")), "lang")
        .select(F.col("doc_id").alias("drawn"), "lang", (chance * F.col("size")).alias("place"))
        .filter(F.col("place") < max_documents).orderBy("place", "drawn").limit(max_documents).select("drawn").distinct()
    )
    body = F.encode("text", "UTF-8")
    room = F.greatest(F.octet_length("text") - length + 1, F.lit(1))
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "nth"), room).cast("int") + 1
    rows = (
        docs.select("doc_id", "lang", "text")
        .join(F.broadcast(drawn), F.col("doc_id") == F.col("drawn"))
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("nth", F.explode(F.sequence(F.lit(1), F.lit(windows_per_document))))
        .select("doc_id", "nth", "lang", F.substring(body, place, F.lit(length)).alias("window"))
        .toArrow().combine_chunks().sort_by([("doc_id", "ascending"), ("nth", "ascending")])
    )
    languages = sorted(set(rows.column("lang").to_pylist()))
    model = LanguageModel(languages, length, seed=seed)
    if len(languages) > 1:
        windows, _ = cut_windows(rows.column("window").combine_chunks(), length, max(model.widths) - 1)
        model.fit(windows, np.searchsorted(languages, rows.column("lang").to_pylist()))
    return model


def language_of(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` in [0, 1] for a whole text; every window of it has the same say."""
    sent = SparkSession.active().sparkContext.broadcast(vars(model))

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def told(texts: pa.Array) -> pa.Array:
        fitted = LanguageModel(**sent.value)
        tables, names, scores = fitted.pair_tables(), [np.empty(0, int)], [np.empty(0)]
        for part in slices(pa.record_batch([texts], ["text"]), "text", 4 << 20):
            windows, counts = cut_windows(part.column("text"), fitted.length, max(fitted.widths) - 1)
            pooled = [fitted.responses(windows[i : i + 128], tables).max(axis=1) for i in range(0, len(windows), 128)]
            chances = np.log(softmax(fitted.logits(np.concatenate(pooled))) + 1e-9)
            whole = softmax(np.add.reduceat(chances, np.cumsum(counts) - counts) / counts[:, None])
            names.append(whole.argmax(axis=1))
            scores.append(whole.max(axis=1))
        found = pa.array(fitted.languages, pa.string()).take(pa.array(np.concatenate(names)))
        return pa.StructArray.from_arrays([found, pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    return told(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document, from its text alone.

    Null texts and texts without a letter are :data:`UNDETERMINED` with score 0, as is every text
    if the model knows no language. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    told = F.when(has_letter, language_of(model, F.col("text"))).otherwise(nothing) if model.languages else nothing
    return docs.select("doc_id", told.alias("told")).select("doc_id", "told.lang_pred", "told.score")


def languages_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Language of every stored document, and whether it was kept out of training."""
    docs = corpus_table(spark, base, "documents")
    found = identify_languages(docs, train_language_id(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
