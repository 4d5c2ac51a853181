"""Language identification with a string kernel.

Two texts are as similar as the character n-grams they both contain: the
blended-spectrum presence kernel counts the n-grams of one to three characters
present in both, divided by the geometric mean of their own counts.  A few
landmark texts stand in for the training set (Nyström), and one ridge regression
for each language is fitted in the space they span.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netmeter.llm.common import kept

UNDETERMINED = "und"
#: A code point fits in so many bits, and three of them in a number.
CHARACTER_BITS = 21
LETTER = re.compile(r"[^\W\d_]")


def ngrams(text: str) -> np.ndarray:
    """The distinct n-grams of one to three characters in a lower-cased text, as sorted numbers.

    Digits and punctuation say little about a language and count as spaces; runs of spaces count once.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate(([32], _CLASSES[codes], [32]))
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
    two = codes[:-1] << CHARACTER_BITS | codes[1:]
    three = two[:-1] << CHARACTER_BITS | codes[2:]
    return np.unique(np.concatenate((codes, two, three)))


#: Letters stand for themselves, everything else for a space.
_CLASSES = np.array([code if chr(code).isalpha() else 32 for code in range(sys.maxunicode + 1)], np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Landmark texts as a presence matrix, and the weights that turn kernel values into a score for each language."""

    languages: list[str]
    vocabulary: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """A row of scores for each text, given as its n-grams."""
        return kernel(self.vocabulary, texts, self.landmarks) @ self.weights


def presence(vocabulary: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """A row for each text with 1 where it contains the n-gram of the vocabulary."""
    out = np.zeros((len(texts), len(vocabulary)), np.float32)
    row = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    grams = np.concatenate(texts) if texts else np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(vocabulary, grams), len(vocabulary) - 1)
    known = vocabulary[at] == grams
    out[row[known], at[known]] = 1
    return out


def kernel(vocabulary: np.ndarray, texts: list[np.ndarray], landmarks: np.ndarray) -> np.ndarray:
    """Normalised kernel values between texts and landmarks."""
    own = np.sqrt([max(1, len(text)) for text in texts])
    return presence(vocabulary, texts) @ landmarks.T / own[:, None] / np.sqrt(np.maximum(1, landmarks.sum(1)))


def fit(texts: list[np.ndarray], languages: list[str], landmarks: int = 96, ridge: float = 1e-4, seed: int = 3) -> LanguageModel:
    """Fit the regressions on n-grams of texts with known languages.

    Landmarks are drawn in turn from each language, so that rare ones have as many as frequent ones.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros(1, np.int64), np.zeros((1, 1), np.float32), np.zeros((1, 0)))
    known = np.array([names.index(name) for name in languages])
    order = np.random.default_rng(seed).permutation(len(texts))
    turn = pd.Series(known[order]).groupby(known[order]).cumcount().to_numpy()
    chosen = order[np.argsort(turn, kind="stable")][: max(landmarks, len(names))]
    vocabulary = np.unique(np.concatenate([texts[at] for at in chosen]))
    marks = presence(vocabulary, [texts[at] for at in chosen])
    between = kernel(vocabulary, [texts[at] for at in chosen], marks).astype(np.float64)
    values = np.concatenate([kernel(vocabulary, texts[at : at + 256], marks) for at in range(0, len(texts), 256)])
    size, turn_to = np.linalg.eigh((between + between.T) / 2)
    sound = size > 1e-6 * size.max()
    whiten = turn_to[:, sound] / np.sqrt(size[sound])
    space = values @ whiten
    weight = (1 / np.bincount(known))[known] * len(known) / len(names)
    target = np.eye(len(names))[known]
    solved = np.linalg.solve(space.T * weight @ space + ridge * len(texts) * np.eye(space.shape[1]), space.T * weight @ target)
    return LanguageModel(names, vocabulary, marks, (whiten @ solved).astype(np.float32))


def train(labelled: DataFrame, text_col: str, language_col: str, per_language: int = 400) -> LanguageModel:
    """Fit a model on at most ``per_language`` texts of each language.

    The sample is the texts with the smallest hashes, so it is the same on every run and does
    not depend on the table's order.  Only their n-grams reach the driver.  Rows
    without a language or without letters teach nothing.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(language_col).cast("string").alias("language")).where("language is not null and text is not null")
    by_hash = Window.partitionBy("language").orderBy("hash")
    hashed = kept(rows.select("language", F.xxhash64("text").alias("hash")).distinct())
    texts = F.broadcast(hashed.groupBy("language").agg(F.count("*").alias("texts")))
    # Hashes are spread evenly, so this share of them holds well over the number needed, and no window grows with the table.
    share = (F.col("hash") / 2.0**64 + 0.5) * F.col("texts") < 2 * per_language + 20
    chosen = hashed.join(texts, "language").where(share).withColumn("place", F.row_number().over(by_hash))
    chosen = chosen.where(F.col("place") <= per_language)
    last = {row["language"]: row["hash"] for row in chosen.groupBy("language").agg(F.max("hash").alias("hash")).collect()}

    def grams(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["text"].map(lambda text: bool(LETTER.search(text)))]
            yield pd.DataFrame({"language": batch["language"], "grams": pd.Series(map(ngrams, batch["text"]), batch.index, object), "hash": batch["hash"]})

    small = rows.withColumn("hash", F.xxhash64("text")).where(_below(last)).dropDuplicates(["language", "hash"])
    sample = small.mapInPandas(grams, "language string, grams array<long>, hash long").toPandas().sort_values(["language", "hash"])
    return fit(list(sample["grams"]), list(sample["language"]))


def _below(last: dict[str, int]) -> Column:
    """True for the rows whose hash is not above that of their language's last chosen text."""
    chosen = F.lit(False)
    for language, most in last.items():
        chosen = chosen | ((F.col("language") == language) & (F.col("hash") <= most))
    return chosen


def identify(docs: DataFrame, id_col: str, text_col: str, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text: ``id``, ``language`` and ``score`` from 0 to 1.

    Texts that are null or hold no letter are ``und`` with score 0, as is every
    text if the model has learned no language.  Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for whole in batches:
            for start in range(0, len(whole), 256):
                batch = whole.iloc[start : start + 256]
                language, score = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch))
                at = [k for k, text in enumerate(batch["text"]) if text and model.languages and LETTER.search(text)]
                if at:
                    values = model.scores([ngrams(batch["text"].iloc[k]) for k in at])
                    chance = np.exp(8 * (values - values.max(1, keepdims=True)))
                    score[at] = (1 / chance.sum(1)).clip(0, 1)
                    language[at] = np.array(model.languages, object)[values.argmax(1)]
                yield pd.DataFrame({"id": batch["id"], "language": language, "score": score})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(each, "id long, language string, score double")
