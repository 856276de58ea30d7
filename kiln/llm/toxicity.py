"""Toxicity of texts, scored by a small convolutional network trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.staging import corpus_table, staged
from kiln.llm.words import Words, hash_words, slices, split_words

#: Frequent short words by which the language of a text is told apart.
COMMON_WORDS = {
    "en": ["the", "and", "of", "to", "is", "that", "in", "it"],
    "de": ["der", "die", "und", "das", "den", "von", "mit", "ist"],
    "fr": ["le", "la", "les", "des", "et", "que", "une", "du"],
    "es": ["el", "los", "las", "que", "y", "de", "en", "por"],
}

#: Labels that are sent to every task, a few bytes each, to look up texts where they are stored; more are joined by a shuffle.
MOST_SENT = 20_000_000


def held_out(key: Column) -> Column:
    """Rows kept out of training: a fifth, by the CRC-32 of the key as text."""
    return F.crc32(key.cast("string")) % 5 == 0


@dataclass
class Tokens:
    """Hashed features of several texts: a bucket for each word and one for its first letters."""

    words: np.ndarray
    stems: np.ndarray
    starts: np.ndarray
    language: np.ndarray


def tokenize(texts: pa.Array, buckets: int, stem: int = 5) -> Tokens:
    """Features of texts. Every text gets one blank word before and two after, so the widest filter fits any."""
    found: Words = split_words(texts)
    n = len(found.starts) - 1
    word = (hash_words(found.distinct) % np.uint64(buckets - 1)).astype(np.int32) + 1
    first = pc.utf8_slice_codeunits(found.distinct, 0, stem)
    start = (hash_words(pc.binary_join_element_wise("^", first, "")) % np.uint64(buckets - 1)).astype(np.int32) + 1
    counts = np.zeros((len(COMMON_WORDS), n))
    owner = np.repeat(np.arange(n), np.diff(found.starts))
    for i, common in enumerate(COMMON_WORDS.values()):
        is_common = pc.is_in(found.distinct, pa.array(common)).to_numpy(zero_copy_only=False)
        counts[i] = np.bincount(owner[is_common[found.codes]], minlength=n)
    place = np.arange(len(found.codes)) + 3 * owner + 1
    padded = np.zeros((2, len(found.codes) + 3 * n), np.int32)
    padded[0, place], padded[1, place] = word[found.codes], start[found.codes]
    language = np.where(counts.max(axis=0) > 0, counts.argmax(axis=0), -1) if n else np.empty(0, int)
    return Tokens(padded[0], padded[1], found.starts + 3 * np.arange(n + 1), language)


@dataclass
class ToxicityModel:
    """Word embeddings, filters of widths 1, 2 and 3 with max pooling, and a logistic output.

    ``cuts`` holds the decision threshold of each language of :data:`COMMON_WORDS`, then that of
    other texts, on the network's own scale; scores are shifted so that each becomes 0.5.
    """

    buckets: int = 1 << 15
    width: int = 12
    filters: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    seed: int = 0
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    cuts: np.ndarray = field(default_factory=lambda: np.zeros(len(COMMON_WORDS) + 1))

    def __post_init__(self) -> None:
        if not self.weights:
            rng = np.random.default_rng(self.seed)
            small = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
            self.weights = {"embed": small(self.buckets, self.width), "out": small(len(self.widths) * self.filters)}
            self.weights |= {f"filter{w}": small(w, self.width, self.filters) for w in self.widths}
            self.weights |= {"bias": np.zeros(len(self.widths) * self.filters, np.float32), "base": np.full(1, -1, np.float32)}

    def _pooled(self, vectors: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Largest response of each filter in each text, before its bias."""
        pooled = []
        for w in self.widths:
            response = vectors @ self.weights[f"filter{w}"][0]
            for k in range(1, w):
                response[:-k] += vectors[k:] @ self.weights[f"filter{w}"][k]
                response[starts[1:] - k] = -np.inf
            pooled.append(np.maximum.reduceat(response, starts[:-1], axis=0))
        return np.concatenate(pooled, axis=1)

    def logits(self, tokens: Tokens) -> np.ndarray:
        if len(tokens.starts) < 2:
            return np.empty(0)
        vectors = self.weights["embed"].take(tokens.words, axis=0)
        vectors += self.weights["embed"].take(tokens.stems, axis=0)
        active = np.maximum(self._pooled(vectors, tokens.starts) + self.weights["bias"], 0)
        return active @ self.weights["out"] + self.weights["base"][0]

    def scores(self, tokens: Tokens) -> np.ndarray:
        """Probability-like scores in [0, 1]; 0.5 is the calibrated threshold of the text's language."""
        return 1 / (1 + np.exp(-np.clip(self.logits(tokens) - self.cuts[tokens.language], -30, 30)))

    def fit(self, batches: list[tuple[Tokens, np.ndarray]], epochs: int = 12, rate: float = 0.01) -> dict[str, np.ndarray]:
        """Adam over the batches; only the words where a filter responds most receive gradients.

        Returns the sum of each weight's squared gradients.
        """
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        slopes = {k: np.zeros_like(v) for k, v in self.weights.items()}
        order, step = np.random.default_rng(self.seed), 0
        for _ in range(epochs):
            for b in order.permutation(len(batches)):
                step += 1
                for name, gradient in self._gradients(*batches[b]).items():
                    first, second = moments[name]
                    # Too little to change a weight, but it keeps fading moments out of the slow range below 1e-38.
                    gradient += 1e-15
                    squared = gradient * gradient
                    slopes[name] += squared
                    gradient -= first
                    gradient *= 0.1
                    first += gradient
                    squared -= second
                    squared *= 0.01
                    second += squared
                    scale = rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    np.sqrt(second, out=squared)
                    squared += 1e-6
                    np.divide(first, squared, out=squared)
                    squared *= scale
                    self.weights[name] -= squared
        return slopes

    def _gradients(self, tokens: Tokens, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, tokens.starts
        vectors = w["embed"].take(tokens.words, axis=0)
        vectors += w["embed"].take(tokens.stems, axis=0)
        places, tops = [], []
        owner = np.repeat(np.arange(len(labels)), np.diff(starts))
        for width in self.widths:
            response = vectors @ w[f"filter{width}"][0]
            for k in range(1, width):
                response[:-k] += vectors[k:] @ w[f"filter{width}"][k]
                response[starts[1:] - k] = -np.inf
            top = np.maximum.reduceat(response, starts[:-1], axis=0)
            at = np.empty_like(top, dtype=np.int64)
            hits, which = np.divmod(np.flatnonzero(response == top.take(owner, axis=0)), self.filters)
            at[owner[hits], which] = hits
            places.append(at)
            tops.append(top)
        hidden = np.concatenate(tops, axis=1) + w["bias"]
        active = np.maximum(hidden, 0)
        error = (1 / (1 + np.exp(-(active @ w["out"] + w["base"][0]))) - labels) / len(labels)
        back = np.outer(error, w["out"]) * (hidden > 0)
        found = {"out": active.T @ error, "base": np.array([error.sum()]), "bias": back.sum(axis=0)}
        embed = np.zeros_like(w["embed"])
        for i, width in enumerate(self.widths):
            part = back[:, i * self.filters : (i + 1) * self.filters]
            kernel = np.zeros_like(w[f"filter{width}"])
            for f in range(self.filters):
                for k in range(width):
                    at = places[i][:, f] + k
                    kernel[k, :, f] = part[:, f] @ vectors[at]
                    step = part[:, f, None] * w[f"filter{width}"][k, :, f]
                    np.add.at(embed, tokens.words[at], step)
                    np.add.at(embed, tokens.stems[at], step)
            found[f"filter{width}"] = kernel
        return found | {"embed": embed}


def best_cut(logits: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the best F1 score, in the middle of its gap. Of each distinct logit, ``rows`` are given and how many are toxic."""
    order = np.argsort(-logits)
    values, hits = logits[order], np.cumsum(toxic[order])
    f1 = 2 * hits / (np.cumsum(rows[order]) + toxic.sum())
    last = int(np.argmax(f1))
    below = values[last + 1] if last + 1 < len(values) else values[last] - 1
    return float((values[last] + below) / 2)


def _fit_texts(model: ToxicityModel, rows: pa.Table, refine: bool) -> dict[str, np.ndarray]:
    """Train on rows with ``text`` and ``toxic``, fully or by one more epoch of smaller steps; returns what ``fit`` does."""
    texts, toxic = rows.column("text").combine_chunks(), rows.column("toxic").to_numpy().astype(np.float32)
    order = np.random.default_rng(model.seed).permutation(len(toxic))
    step = max(16, min(64, len(order) // 40))
    batches = [order[i : i + step] for i in range(0, len(order), step)]
    tokens = [(tokenize(texts.take(pa.array(b)), model.buckets), toxic[b]) for b in batches]
    return model.fit(tokens, epochs=1, rate=0.002) if refine else model.fit(tokens, epochs=max(8, min(40, 1600 // len(batches))))


def train_shards(rows: DataFrame, shards: int, model: ToxicityModel, refine: bool) -> None:
    """Train ``model`` on each shard of ``rows`` in a task of its own and take the mean of the weights.

    A weight counts in the mean by the squares of its gradients in a shard, so that a word is learned
    from the shards where it matters, however many others lack it.
    """
    sent = rows.sparkSession.sparkContext.broadcast(vars(model))
    size = 4096

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            fitted = ToxicityModel(**sent.value | {"weights": {k: v.copy() for k, v in sent.value["weights"].items()}})
            table = pa.Table.from_batches(held).combine_chunks().sort_by([("doc_id", "ascending"), ("text", "ascending")])
            slopes = _fit_texts(fitted, table, refine)
            flat = [np.concatenate([found[k].ravel() for k in fitted.weights]) for found in (fitted.weights, slopes)]
            starts = range(0, len(flat[0]), size)
            columns = [[values[i : i + size].tobytes() for i in starts] for values in flat]
            shard = [table.column("shard")[0].as_py()] * len(starts)
            yield pa.record_batch([pa.array(list(starts), pa.int32()), pa.array(shard, pa.int32()), *map(pa.array, columns)], ["start", "shard", "weights", "slopes"])

    def mean(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("shard")
        weights, slopes = (np.stack([np.frombuffer(b, np.float32) for b in part[c]]).astype(np.float64) for c in ("weights", "slopes"))
        averaged = (weights * slopes).sum(axis=0) / slopes.sum(axis=0)
        return pd.DataFrame({"start": part["start"].iloc[:1], "weights": [averaged.astype(np.float32).tobytes()]})

    trained = rows.repartitionById(shards, F.col("shard")).mapInArrow(train, "start int, shard int, weights binary, slopes binary")
    parts = sorted(trained.groupBy("start").applyInPandas(mean, "start int, weights binary").collect())
    flat, at = np.frombuffer(b"".join(p.weights for p in parts), np.float32), 0
    for name, old in model.weights.items():
        model.weights[name] = flat[at : at + old.size].reshape(old.shape).copy()
        at += old.size


def set_cuts(rows: DataFrame, model: ToxicityModel) -> None:
    """Set the thresholds by labelled rows: one for each language with at least 20 toxic rows, and one from all rows for the others."""
    sent = rows.sparkSession.sparkContext.broadcast(vars(model))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text", 2 << 20)):
            fitted = ToxicityModel(**sent.value)
            tokens = tokenize(part.column("text"), fitted.buckets)
            columns = [pa.array(tokens.language, pa.int32()), pa.array(fitted.logits(tokens), pa.float64()), part.column("toxic")]
            yield pa.record_batch(columns, ["language", "logit", "toxic"])

    # Rounding bounds the number of distinct logits for any number of rows.
    logits = rows.select("text", "toxic").mapInArrow(judged, "language int, logit double, toxic int").withColumn("logit", F.round("logit", 4))
    found = logits.groupBy("language", "logit").agg(F.count(F.lit(1)).alias("rows"), F.sum("toxic").alias("toxic")).toPandas()
    everything = found.groupby("logit", as_index=False)[["rows", "toxic"]].sum()
    model.cuts[:] = best_cut(*(everything[c].to_numpy() for c in ("logit", "rows", "toxic")))
    for language, own in found[found["language"] >= 0].groupby("language"):
        if 20 <= own["toxic"].sum() < own["rows"].sum():
            model.cuts[language] = best_cut(*(own[c].to_numpy() for c in ("logit", "rows", "toxic")))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, max_chars: int = 60_000_000, passes: int = 2, seed: int = 0
) -> ToxicityModel:
    """Train on all documents that ``labels`` marks as toxic (1) or not (0), except held-out rows.

    Tasks hold about ``max_rows`` documents or ``max_chars`` characters each. If one task can't hold all,
    its network is where the others start: then all tasks train it further on their own documents and
    their weights are averaged, ``passes`` times.
    Only texts and labels reach the network. A fifth of the rows sets the thresholds and trains nothing.
    Without toxic or without clean rows every text scores below 0.5.
    """
    known = labels.select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic")).dropna()
    if known.count() <= MOST_SENT:
        known = F.broadcast(known)
    usable = docs.select("doc_id", "text").filter(~held_out(F.col("doc_id"))).join(known, F.col("doc_id") == F.col("labelled"))
    checked = F.crc32(F.concat(F.lit("fold "), F.col("doc_id").cast("string"))) % 5 == 0
    rows = staged(usable.select("doc_id", "text", "toxic", checked.alias("checked")), "labelled-documents")
    n, chars, toxic = rows.agg(F.count(F.lit(1)), F.sum(F.length("text")), F.sum("toxic")).first()
    model = ToxicityModel(seed=seed)
    if not 0 < (toxic or 0) < n:
        model.weights["out"][:] = 0
        return model
    shards = max(-(-n // max_rows), -(-(chars or 0) // max_chars), 1)
    fits = rows.filter("NOT checked").withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(shards)).cast("int"))
    train_shards(fits.filter("shard = 0"), 1, model, refine=False)
    for _ in range(passes if shards > 1 else 0):
        train_shards(fits, shards, model, refine=True)
    checks = rows.filter("checked")
    marked, total = checks.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    set_cuts(checks if 0 < (marked or 0) < total else rows, model)
    return model


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score in [0, 1] of a whole text, from the text alone; null counts as empty. 0.5 and more is toxic."""
    sent = SparkSession.active().sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        fitted = ToxicityModel(**sent.value)
        parts = slices(pa.record_batch([texts], ["text"]), "text", 2 << 20)
        scores = [fitted.scores(tokenize(part.column("text"), fitted.buckets)) for part in parts]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return scored(text)


def toxicity_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every stored document, and whether it was kept out of training."""
    docs = corpus_table(spark, base, "documents")
    model = train_toxicity(docs, corpus_table(spark, base, "labels"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
