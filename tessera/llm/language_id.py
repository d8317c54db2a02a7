"""Language identification with error-correcting output codes.

Each language gets a codeword of bits.  One binary classifier per bit reads
hashed character n-grams, and a text gets the language whose codeword is
nearest to the predicted bits.  Bits that were predicted badly in training
weigh less, and a wrong bit or two does not change the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.wordhash import text_slices

# Hashed n-gram counts per text.
BUCKETS = 4096
# The classifiers are fitted on at most about this many texts of each language.
TEXTS_PER_LANGUAGE = 400
# ... and of all languages together.
TEXTS_IN_ALL = 8000
UNDETERMINED = "und"

_FOLD = np.full(256, 0x20, np.uint8)  # everything but letters reads as a space
_FOLD[0x61:0x7B] = np.arange(0x61, 0x7B)
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLD[0x80:] = np.arange(0x80, 0x100)


@dataclass(frozen=True)
class LanguageModel:
    """``codes`` is languages x bits in -1/1; ``weights`` is buckets x bits."""

    languages: list[str]
    codes: np.ndarray
    bit_weights: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    mean: np.ndarray


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """``n`` codewords of -1/1.  Up to five languages get every way to split
    them in two; more get the best spread of several random codes."""
    if n <= 5:
        splits = np.arange(1, max(2, 1 << (n - 1)))
        bits = (splits[None, :] >> np.arange(n)[:, None]) & 1
        return np.where(bits == 1, 1, -1)
    rng = np.random.default_rng(seed)
    length = int(np.ceil(10 * np.log2(n)))
    best, spread = None, -1
    for _ in range(50):
        code = rng.choice([-1, 1], size=(n, length))
        agree = code @ code.T - 2 * length * np.eye(n, dtype=int)
        apart = (length - agree.max()) // 2
        if apart > spread and (np.abs(code.sum(axis=0)) < n).all():
            best, spread = code, apart
    return best


def ngram_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, rows x buckets) of square-rooted frequencies of letter
    pairs and triples, over the whole of each text."""
    for first, data, offsets in text_slices(column):
        folded = _FOLD[data].astype(np.uint32)
        pairs = folded[:-1] * np.uint32(257) + folded[1:]
        mixed = (pairs * np.uint32(0x9E3779B1)) >> np.uint32(20)
        triples = ((pairs[:-1] * np.uint32(263) + folded[2:]) * np.uint32(0x85EBCA6B)) >> np.uint32(20)
        out = np.zeros((len(offsets) - 1, BUCKETS), np.float32)
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            counts = np.bincount(mixed[a:max(a, b - 1)], minlength=BUCKETS) \
                + np.bincount(triples[a:max(a, b - 2)], minlength=BUCKETS)
            out[i] = np.sqrt(counts / max(1, counts.sum()))
        yield first, out


def _sampled_features(labelled: DataFrame, per_language: int) -> tuple[list[str], np.ndarray]:
    """Features of at most about ``per_language`` different texts of each
    language, drawn by a hash of the text so that reruns draw the same ones."""
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    per_language = min(per_language, TEXTS_IN_ALL // max(1, sizes.count()) + 1)
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    # One small row per language, fewer than there are languages.
    drawn = labelled.join(F.broadcast(sizes), "lang").where(draw * F.col("n") < per_language)
    drawn = drawn.select("lang", "text").distinct()  # a common text is drawn with all its copies

    def features(batches):
        for batch in batches:
            for first, rows in ngram_features(batch.column("text")):
                packed = [r.astype(np.float16).tobytes() for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(first, len(rows)), pa.array(packed, pa.binary())],
                    names=["lang", "features"])

    rows = drawn.mapInArrow(features, "lang string, features binary").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["features"])))
    x = np.frombuffer(b"".join(bytes(r["features"]) for r in rows), np.float16)
    return [r["lang"] for r in rows], x.reshape(len(rows), BUCKETS).astype(np.float64)


def _ridge(likeness: np.ndarray, y: np.ndarray, penalty: float = 0.01, steps: int = 300) -> np.ndarray:
    """The weight of each text in each bit's classifier, by conjugate gradients."""
    out, rest = np.zeros_like(y), y.copy()
    way, size = rest.copy(), (rest * rest).sum(axis=0)
    for _ in range(steps):
        if (size < 1e-12).all():
            break
        ahead = likeness @ way + penalty * way
        step = size / np.maximum((way * ahead).sum(axis=0), 1e-300)
        out += step * way
        rest -= step * ahead
        size, before = (rest * rest).sum(axis=0), size
        way = rest + size / np.maximum(before, 1e-300) * way
    return out


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on the rows of ``labelled`` that have a text and a language.

    Every bit is a ridge classifier.  Its weight in decoding comes from its
    errors on each half of the texts when fitted on the other.  Without labelled rows the model knows no language
    and every text is undetermined.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & has_letter(F.col("text")))
    langs, x = _sampled_features(known, per_language)
    names = sorted(set(langs))
    if not names:
        none = np.zeros((0, 0))
        return LanguageModel([], none, np.zeros(0), none, np.zeros(0), np.zeros(BUCKETS))
    codes = codewords(len(names))
    y = codes[[names.index(lang) for lang in langs]].astype(float)
    mean, bias = x.mean(axis=0), y.mean(axis=0)
    x = x - mean
    likeness = x @ x.T
    halves = np.arange(len(x)) % 2 == 0
    error = np.zeros(y.shape[1])
    for half in (halves, ~halves):
        other = likeness[np.ix_(~half, half)] @ _ridge(likeness[np.ix_(half, half)], (y - bias)[half]) + bias
        error += (other * y[~half] <= 0).sum(axis=0) / len(x)
    dual = _ridge(likeness, y - bias)
    return LanguageModel(names, codes, np.maximum(1 - 2 * error, 0.01),
                         (x.T @ dual).astype(np.float32), bias, mean.astype(np.float32))


def decode(model: LanguageModel, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best language index, its share of the belief (0 to 1), and whether the
    runner-up is so near that the answer is ambiguous."""
    bits = (features - model.mean) @ model.weights + model.bias
    loss = np.logaddexp(0, -4 * bits[:, None, :] * model.codes[None]) @ model.bit_weights
    belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
    belief /= belief.sum(axis=1, keepdims=True)
    top = belief.max(axis=1)
    second = np.sort(belief, axis=1)[:, -2] if belief.shape[1] > 1 else np.zeros(len(belief))
    return belief.argmax(axis=1), top, top - second < 0.2


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``lang_pred``, ``score`` and
    ``ambiguous``.

    A NULL text, or one without a letter, is ``und`` with score 0.
    """
    schema = "doc_id bigint, lang_pred string, score double, ambiguous boolean"

    def predict(batches):
        for batch in batches:
            for first, rows in ngram_features(batch.column("text")):
                part = batch.slice(first, len(rows))
                names = np.full(len(rows), UNDETERMINED, dtype=object)
                score, unclear = np.zeros(len(rows)), np.ones(len(rows), bool)
                lettered = part.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
                if model.languages and lettered.any():
                    best, score[lettered], unclear[lettered] = decode(model, rows[lettered])
                    names[lettered] = np.array(model.languages, dtype=object)[best]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(score),
                     pa.array(unclear)], names=["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"),
                       has_letter(F.col(text_col)).alias("lettered")).mapInArrow(predict, schema)
