"""Toxicity scores: gradient-boosted trees over dense text features, calibrated by isotonic regression.

The features are rates over the whole text: words of two lexicons, insults close to a second-person word,
capitals, punctuation and obfuscated words. One lexicon lists common insults; the other is learned from the
labels and holds the words and word beginnings that toxic documents use and others do not, so that it follows
the corpus and its languages. Lexicon, trees and calibration learn from a bounded sample of labelled
documents; scoring covers every document where it lies, unshuffled.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.session import fresh_folder
from demandcast.sources.tables import materialise

# Common insults in English, German, French and Spanish.
INSULTS = frozenset("""
    idiot idiots moron morons loser losers stupid dumb scum trash garbage clown clowns pathetic worthless
    disgusting imbecile jerk freak creep coward liar fool fools filthy vermin disgrace ugly retard bastard
    asshole bitch shit fuck fucking crap whore slut
    idiotisch dumm dummkopf trottel versager abschaum arschloch widerlich erbaermlich wertlos schwein
    idiote imbécile crétin débile connard salope ordure minable merde nul
    idiota imbécil estúpido estúpida basura asqueroso patético inútil mierda cabrón escoria payaso
""".split())
SECOND_PERSON = frozenset("you your yours yourself youre ur du dein deine dich dir ihr euch tu toi te ton ta vous votre tú ti tus usted vosotros".split())

FEATURES = ("learned_words", "learned_rate", "learned_distinct", "insults", "insult_rate", "insults_near_you", "second_person_rate", "capitals", "shouted_words",
            "punctuation", "exclamations", "obfuscated_rate", "obfuscated_insults", "log_words")
_WORDS = re.compile(r"[^\W\d_]+").findall
# Letters with digits or symbols between them, as in "id1ot" or "m*ron".
_DISGUISED = re.compile(r"\b[^\W\d_]+[0-9@$!*|]+[^\W\d_]+\b").findall
_UNDISGUISE = str.maketrans("013457@$!|", "oieastasii")
_STARRED = {re.sub("[aeiou]", "*", w) for w in INSULTS}
_NEAR = 5
_PIECE = 1_000_000
_SPACE = re.compile(r"\s")
_STEM_LENGTHS = (4, 5, 6)
_FOLDS = 4
_LETTERS = np.array([chr(i).isupper() for i in range(256)])
_MARKS = np.array([i < 128 and chr(i).isprintable() and not chr(i).isalnum() and chr(i) != " " for i in range(256)])


def stems(words) -> set[str]:
    """What the learned lexicon may hold of lower-case words: their beginnings, and whole words with a final space."""
    return {w[:n] for w in words for n in _STEM_LENGTHS if len(w) > n} | {w + " " for w in words}


def _listed(word: str, lexicon: frozenset[str]) -> bool:
    return word + " " in lexicon or any(word[:n] in lexicon for n in _STEM_LENGTHS)


def _pieces(text: str) -> Iterator[str]:
    """A text in pieces of about a million characters that end at white space."""
    start = 0
    while len(text) - start > _PIECE and (space := _SPACE.search(text, start + _PIECE)):
        yield text[start : space.start()]
        start = space.start()
    yield text[start:]


def _count_near(insults: np.ndarray, people: np.ndarray) -> int:
    """How many insults stand at most ``_NEAR`` words from a second-person word; both are sorted positions."""
    if not len(insults) or not len(people):
        return 0
    after = np.searchsorted(people, insults)
    nearest = np.minimum(np.abs(insults - people[np.maximum(after - 1, 0)]), np.abs(insults - people[np.minimum(after, len(people) - 1)]))
    return int((nearest <= _NEAR).sum())


def text_features(text: str, lexicon: frozenset[str]) -> list[float]:
    """The values of ``FEATURES`` for one whole text; all 0 for an empty one."""
    chars, counted, words, shouted, masked, spelled = np.zeros(256, np.int64), Counter(), 0, 0, 0, 0
    insults, people = [], []
    for piece in _pieces(text):
        chars += np.bincount(np.frombuffer(piece.encode("latin-1", "replace"), np.uint8), minlength=256)
        own = _WORDS(piece)
        low = [w.lower() for w in own]
        disguised = _DISGUISED(piece.lower())
        spelled += sum(w.translate(_UNDISGUISE) in INSULTS or re.sub("[aeiou]", "*", w) in _STARRED for w in disguised)
        insults.append(np.array([i for i, w in enumerate(low, words) if w in INSULTS], np.int64))
        people.append(np.array([i for i, w in enumerate(low, words) if w in SECOND_PERSON], np.int64))
        shouted += sum(len(w) > 2 and w.isupper() for w in own)
        masked += len(disguised)
        words += len(own)
        counted.update(low)
    insults, people = np.concatenate(insults), np.concatenate(people)
    n, length = max(1, words), max(1, len(text))
    hits = len(insults) + spelled
    learned = [k for w, k in counted.items() if _listed(w, lexicon)] if lexicon else []
    return [
        float(sum(learned)), sum(learned) / n, float(len(learned)),
        float(hits), hits / n, float(_count_near(insults, people)), len(people) / n, chars[_LETTERS].sum() / length,
        shouted / n, chars[_MARKS].sum() / length,
        chars[33] / length, masked / n, float(spelled), math.log1p(words),
    ]


def features(lexicons: list[frozenset[str]]):
    """A column function from text and the number of the lexicon to use to the values of ``FEATURES``."""

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def of(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py() or "", lexicons[n.as_py()]) for t, n in zip(texts, numbers)], pa.list_(pa.float64()))

    return of


@F.arrow_udf(T.ArrayType(T.StringType()))
def _stems(texts: pa.Array) -> pa.Array:
    return pa.array([list(stems({w.lower() for w in _WORDS(t.as_py() or "")})) for t in texts], pa.list_(pa.string()))


def learned_lexicons(known: DataFrame, min_docs: int = 3, min_odds: float = 20.0, max_stems: int = 20_000) -> list[frozenset[str]]:
    """For every fold the lexicon that the other folds give, and last the one of all.

    ``known`` has ``text``, ``label`` and ``fold``. An entry is in at least ``min_docs`` toxic documents and at
    least ``min_odds`` times as frequent in them as in others; the ``max_stems`` in most toxic documents count. A
    document's own label thus never reaches the features that the trees learn from.
    """
    sizes = {(r["fold"], r["label"]): r["count"] for r in known.groupBy("fold", "label").count().collect()}
    split = [F.count_if((F.col("fold") == fold) & (F.col("label") == label)).alias(f"n{fold}_{int(label)}") for fold in range(_FOLDS) for label in (0.0, 1.0)]

    def chosen(left_out: int) -> Column:
        folds = [fold for fold in range(_FOLDS) if fold != left_out]
        all_toxic, all_clean = (sum(sizes.get((fold, label), 0) for fold in folds) + 1 for label in (1.0, 0.0))
        toxic, clean = (sum(F.col(f"n{fold}_{label}") for fold in folds) for label in (1, 0))
        return (toxic >= min_docs) & (toxic / all_toxic >= min_odds * (clean + 0.2) / all_clean)

    counted = (
        known.select("fold", "label", F.explode(_stems("text")).alias("stem")).groupBy("stem").agg(*split)
        .select("stem", sum(F.col(f"n{fold}_1") for fold in range(_FOLDS)).alias("toxic"), F.array(*[chosen(i) for i in range(_FOLDS + 1)]).alias("chosen"))
        .where(F.array_contains("chosen", True)).orderBy(F.desc("toxic"), "stem").limit(max_stems).collect()
    )
    return [frozenset(row["stem"] for row in counted if row["chosen"][i]) for i in range(_FOLDS + 1)]


class ToxicityModel:
    """Fitted trees with their calibration; ``share`` is the score when the labels held one class only."""

    def __init__(self, trees, calibration, lexicon: frozenset[str], share: float):
        self._trees, self._calibration, self._lexicon, self._share = trees, calibration, lexicon, share

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """``docs`` with a score from 0 to 1 of its ``text``; null texts count as empty."""
        if self._trees is None:
            return docs.withColumn(column, F.lit(self._share))
        raw = "_toxicity_"
        marked = docs.withColumn(raw + "vector", array_to_vector(features([self._lexicon])("text", F.lit(0))))
        scored = self._calibration.transform(self._trees.transform(marked).withColumn(raw + "margin", margin(raw + "raw")))
        return scored.select(*[F.col(f"`{c}`") for c in docs.columns], F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col(raw + "score"))).alias(column))


def margin(raw: str) -> Column:
    return vector_to_array(F.col(raw))[1]


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, trees: int = 20, depth: int = 4) -> ToxicityModel:
    """Learn from documents with a label (``doc_id``, ``toxic`` 0 or 1), at most ``max_rows`` of them.

    The sample is the labels with the smallest hash of their document id, so it is the same on every run.
    One in four of them calibrates the score and never reaches the trees. Labels without an id or a value,
    or for documents that are not there, are passed over; a document labelled twice counts as toxic if
    either label says so.
    """
    sample = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id").agg(F.max(F.col("toxic").cast("double")).alias("label"))
        .withColumn("h", F.xxhash64("doc_id"))
        .orderBy("h", "doc_id").limit(max_rows)
    )
    known = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # bounded by max_rows
        .select("label", "text", F.pmod(F.xxhash64("text"), F.lit(_FOLDS)).cast("int").alias("fold"))  # copies stay in one fold
    )
    known = materialise(known, fresh_folder(docs.sparkSession, "toxicity-sample"))
    lexicons = learned_lexicons(known)
    known = known.select("label", (F.col("fold") == 0).alias("calibrates"), array_to_vector(features(lexicons)("text", "fold")).alias("_toxicity_vector"))
    known = known.coalesce(4).persist()
    parts = {(r["calibrates"], r["label"]): r["count"] for r in known.groupBy("calibrates", "label").count().collect()}
    total = sum(parts.values())
    if not all(parts.get((part, label)) for part in (False, True) for label in (0.0, 1.0)):
        known.unpersist()
        return ToxicityModel(None, None, frozenset(), sum(n for (_, label), n in parts.items() if label == 1.0) / max(1, total))
    learner = GBTClassifier(featuresCol="_toxicity_vector", labelCol="label", predictionCol="_toxicity_class", maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=5, seed=1)
    learner = learner.setRawPredictionCol("_toxicity_raw").setProbabilityCol("_toxicity_probability")
    model = learner.fit(known.where("not calibrates"))
    held = model.transform(known.where("calibrates")).withColumn("_toxicity_margin", margin("_toxicity_raw"))
    calibration = IsotonicRegression(featuresCol="_toxicity_margin", labelCol="label", predictionCol="_toxicity_score").fit(held.select("_toxicity_margin", "label"))
    known.unpersist()
    return ToxicityModel(model, calibration, lexicons[-1], 0.0)
