"""Identify the language of a text by comparing n-gram ranks with learned profiles.

A profile lists the most frequent runs of one to three letters of a language, most
frequent first. A text gets the language whose profile ranks the text's own most
frequent n-grams most alike: the distance adds up how far each one is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a profile, and of a text that are compared with it.
PROFILE_SIZE = 300
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None, is_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of 1 to 3 characters and their counts.

    Characters are lower-cased; all that are no letters count as one gap. An n-gram
    is a number that holds 21 bits for each character.
    """
    x = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = is_letter[x]
    if not letters.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    keep = letters.copy()
    keep[1:] |= letters[:-1]
    x = np.concatenate([[0], np.where(letters, x, 0)[keep], [0]]).astype(np.int64)
    pairs = x[:-1] << 21 | x[1:]
    grams = np.concatenate([x[x > 0], pairs[pairs > 0], pairs[:-1] << 21 | x[2:]])
    grams.sort()
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first], np.diff(np.append(first, len(grams)))


class Profiles(NamedTuple):
    """For every n-gram that a profile holds, its rank in each language."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def identify(self, text: str | None, is_letter: np.ndarray) -> tuple[str, float]:
        grams, counts = ngram_counts(text, is_letter)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        own = grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], PROFILE_SIZE)
        apart = np.abs(ranks - np.arange(len(own))[:, None])
        apart[ranks == PROFILE_SIZE] = PROFILE_SIZE
        distance = apart.sum(0)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / (PROFILE_SIZE * len(own)))


def fit(labelled: DataFrame) -> Profiles:
    """Learn a profile for every non-null lang of `labelled` (text, lang), from all its rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_letter = letter_table()
        waiting: dict[str, list] = {}
        size: dict[str, int] = {}

        def merged(lang: str) -> tuple[np.ndarray, np.ndarray]:
            grams = np.concatenate([g for g, _ in waiting[lang]])
            counts = np.concatenate([c for _, c in waiting[lang]])
            found, at = np.unique(grams, return_inverse=True)
            return found, np.bincount(at, counts, len(found)).astype(np.int64)

        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                grams, counts = ngram_counts(text, is_letter)
                waiting.setdefault(lang, []).append((grams, counts))
                size[lang] = size.get(lang, 0) + len(grams)
                if size[lang] > 2_000_000:
                    waiting[lang], size[lang] = [merged(lang)], 0
        for lang in waiting:
            grams, counts = merged(lang)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                ["lang", "gram", "n"],
            )

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = (
        labelled.where("lang is not null").select("text", "lang")
        .mapInArrow(count, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("place", place).where(F.col("place") <= PROFILE_SIZE)
        .toArrow().to_pandas()
    )
    languages = sorted(top["lang"].unique())
    grams = np.unique(top["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams), len(languages)), PROFILE_SIZE, np.int64)
    ranks[np.searchsorted(grams, top["gram"]), np.searchsorted(languages, top["lang"])] = top["place"] - 1
    return Profiles(languages, grams, ranks)


def with_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add `language`, a struct of lang and score (0 to 1, 1 for ranks equal to the profile's).

    Keeps all rows and columns; an existing column of that name is replaced. Only the
    text is looked at, all of it. Texts that are NULL or have no letter, and all texts
    if nothing was learned, get the language `und` and score 0.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        is_letter = letter_table()
        for texts in batches:
            found = [profiles.identify(t, is_letter) for t in texts.to_pylist()]
            yield pa.array([{"lang": lang, "score": score} for lang, score in found], kind)

    return docs.withColumn("language", F.arrow_udf(identify, "struct<lang:string,score:double>")("text"))
