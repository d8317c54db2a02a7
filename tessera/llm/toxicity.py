"""Toxicity scores from boosted trees over a few dense text features.

The features are rates that mean the same in a short and a long text: how
many words belong to a lexicon of insults, how near they stand to a word for
"you", and how much of the text is shouted, punctuated or disguised.  Part of
the lexicon is learned from labelled texts, so it covers languages and
communities that the built-in list does not.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Models are fitted on at most about this many labelled texts.
TRAINING_TEXTS = 20_000
FOLDS = 8
LEARNED_WORDS = 200

# Common insults and slurs on a person's worth, in English, German, French and Spanish.
INSULTS = frozenset("""
    asshole bastard bitch clown coward creep cretin crap damn disgusting dumb dumbass failure fool
    freak fuck fucking garbage hate idiot idiotic imbecile jerk liar loser moron nasty pathetic pig
    psycho rat scum shit shut sick slut stupid sucker trash ugly useless vermin vile whore worthless
    abschaum arschloch depp dumm dummkopf idioten schlampe schwein trottel versager
    abruti batard con connard connasse cretin debile idiote imbecile minable ordure salaud salope
    basura cabron cerdo estupido estupida gilipollas idiota imbecil inutil mierda patetico payaso puta
""".split())
YOU = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre "
                "usted ustedes tú ti vosotros".split())

# Signs that stand for letters in disguised words.
DISGUISE = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
                          "!": "i", "*": None, ".": None, "-": None, "_": None})
NEAR_WORDS = 4

STEM_LETTERS = 5

FEATURES = ["length", "insults", "learned", "strongest", "distinct", "near_you", "you", "capitals",
            "shouted", "exclaimed", "punctuation", "disguised", "disguised_insults"]
_WORDS = re.compile(r"[^\W\d_]+")
_SHOUTED = re.compile(r"\b[A-Z]{3,}\b")
_DISGUISED = re.compile(r"[^\W\d_][0-9@$!*._-]+[^\W\d_]")
_CAPITALS, _MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!?"
_PUNCTUATION, _SIGNS = b".,;:-'\"", b"0123456789@$!*_-"


@dataclass(frozen=True)
class Lexicon:
    """Words, and the first letters of words, with their strength."""

    words: dict[str, float]
    stems: dict[str, float]

    def strength(self, word: str) -> float:
        return max(self.words.get(word, 0.0), self.stems.get(word[:STEM_LETTERS], 0.0))

    def find(self, words: list[str]) -> dict[str, float]:
        """The strength of those ``words`` that are listed."""
        stems, listed = self.stems, self.words
        return {w: self.strength(w) for w in set(words) if w in listed or w[:STEM_LETTERS] in stems}


def text_features(text: str, lexicon: Lexicon) -> list[float]:
    """The values of ``FEATURES`` for one text, over all of it."""
    plain, raw = text.lower(), text.encode()
    words = _WORDS.findall(plain)
    n, size = max(1, len(words)), max(1, len(raw))
    found = lexicon.find(words)
    hits = [i for i, w in enumerate(words) if w in found] if found else []
    you = sum(1 for w in words if w in YOU)
    near = sum(1 for i in hits if not YOU.isdisjoint(words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]))

    def count(signs: bytes) -> int:
        return len(raw) - len(raw.translate(None, signs))

    disguised = [w for w in plain.split() if _DISGUISED.search(w)] if count(_SIGNS) else []
    revealed = sum(1 for w in disguised if lexicon.strength(w.strip(".,;:!?").translate(DISGUISE)))
    return [math.log1p(len(words)), sum(1 for i in hits if words[i] in INSULTS) / n,
            sum(found[words[i]] for i in hits) / n, max(found.values(), default=0.0), float(len(found)),
            near / n, you / n, count(_CAPITALS) / size, len(_SHOUTED.findall(text)) / n, count(_MARKS) / size,
            count(_PUNCTUATION) / size, len(disguised) / n, float(revealed)]


def learn_lexicon(labelled: DataFrame, words: int = LEARNED_WORDS) -> Lexicon:
    """The built-in insults, each of strength 1 at least, and the words and stems
    that toxic texts hold far more often than others, with the log of how much
    more often.  Each text counts once."""
    built_in = dict.fromkeys(INSULTS, 1.0)
    totals = labelled.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).first()
    toxic, clean = totals["toxic"] or 0, totals["n"] - (totals["toxic"] or 0)
    if not toxic or not clean:
        return Lexicon(built_in, {})
    found = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = F.transform(F.filter(found, lambda w: F.length(w) >= STEM_LETTERS),
                        lambda w: F.concat(F.substring(w, 1, STEM_LETTERS), F.lit("*")))
    found = F.array_distinct(F.concat(found, stems))
    counts = (labelled.select("toxic", F.explode(found).alias("word")).where(F.length("word") > 1)
                      .groupBy("word").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all")))
    odds = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("all") - F.col("bad") + 0.5) / (clean + 1))
    telling = (F.col("bad") >= max(3, toxic // 500)) & (odds > 1.5)
    top = counts.where(telling).select("word", odds.alias("odds")).orderBy(F.desc("odds"), "word").limit(words)
    telling = {r["word"]: r["odds"] for r in top.collect()}
    return Lexicon(built_in | {w: s for w, s in telling.items() if w[-1] != "*"},
                   {w[:-1]: s for w, s in telling.items() if w[-1] == "*"})


def _with_features(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``texts`` with its ``text`` column replaced by the features."""
    others = [f for f in texts.schema if f.name != "text"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others]
                       + [f"{name} double" for name in FEATURES])

    def extract(batches):
        for batch in batches:
            rows = np.array([text_features(t.as_py() or "", lexicon) for t in batch.column("text")])
            rows = rows.reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in others]
                                             + [pa.array(rows[:, k]) for k in range(len(FEATURES))],
                                             names=[f.name for f in others] + FEATURES)

    return texts.mapInArrow(extract, schema)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``score``, the calibrated
    chance (0 to 1) that a labeller calls the text toxic.

    ``labels`` gives the documents to learn from.  Of those, up to about
    ``training_texts`` are drawn by a hash of their id; a document labelled
    twice counts as toxic if one label says so.  Seven eighths train the
    trees and the rest calibrate them.  Without both kinds of label every
    score is the share of toxic ones, or 0.  A NULL text counts as empty.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
                   .groupBy(F.col(id_col).cast("bigint").alias("doc_id"))
                   .agg(F.max(F.col(label_col).cast("int")).alias("toxic")))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000)) / 1_000_000
    # The draw bounds the broadcast: about ``training_texts`` pairs of numbers.
    drawn = known.where(draw < training_texts / max(1, known.count()))
    # Dealt to ``FOLDS`` folds, toxic texts and others evenly.  The last one only calibrates.
    dealt = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")) % FOLDS
    sample = texts.join(F.broadcast(drawn.withColumn("fold", dealt)), "doc_id")

    lexicon = learn_lexicon(sample.where(F.col("fold") < FOLDS - 1))
    rows = _with_features(sample, lexicon).toArrow().to_pandas().sort_values(["doc_id", *FEATURES])
    if rows["toxic"].nunique() < 2:
        share = float(rows["toxic"].mean()) if len(rows) else 0.0
        return texts.select("doc_id", F.lit(share).alias("score"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    fitted = vectors.transform(docs.sparkSession.createDataFrame(
        pa.Table.from_pandas(rows, preserve_index=False)).coalesce(4))
    trees = GBTClassifier(labelCol="toxic", maxDepth=3, maxIter=12, stepSize=0.3, subsamplingRate=0.8,
                          seed=1).fit(fitted.where(F.col("fold") < FOLDS - 1))
    chance = vector_to_array("probability")[1].alias("chance")
    kept_back = f"fold = {FOLDS - 1}" if (rows["fold"] == FOLDS - 1).any() else "true"  # a handful of labels serves twice
    held = trees.transform(fitted.where(kept_back)).select("toxic", chance)
    calibrate = IsotonicRegression(featuresCol="chance", labelCol="toxic", predictionCol="calibrated").fit(held)
    scored = calibrate.transform(
        trees.transform(vectors.transform(_with_features(texts, lexicon))).select("doc_id", chance))
    # Calibration is a step function; a trace of the trees' own chance keeps
    # their order within a step.
    return scored.select("doc_id", (0.99 * F.col("calibrated") + 0.01 * F.col("chance")).alias("score"))
