"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a text or language. Each text is assigned
the language whose profile has the smallest out-of-place distance to its own.
"""

import sys
import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.tables import with_struct_fields
from orderloom.llm.tasks import Batches, map_blocks, apply_text_udf, to_struct_array

UNDETERMINED = "und"

# N-grams of up to three code points are packed into a single integer, so they never collide.
_CODE_POINT_BITS = 21
_BOUNDARY = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram frequency ranks for each language.

    ``ranks[g, l]`` is the rank of ``grams[g]`` in ``languages[l]``, or ``size`` if absent.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: str | None, text_profile_size: int) -> tuple[str, float]:
        """Return the nearest language and its score, ``1 - distance / max_possible_distance``."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        ngrams, counts = np.unique(character_ngrams(text), return_counts=True)
        profile = ngrams[
            np.argsort(-counts, kind="stable")[: min(text_profile_size, self.size)]
        ]
        rows = np.searchsorted(self.grams, profile).clip(max=len(self.grams) - 1)
        ranks = self.ranks[rows]
        in_profile = (self.grams[rows] == profile)[:, None] & (ranks < self.size)
        rank_diffs = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.where(in_profile, rank_diffs, self.size).sum(axis=0)
        best = distances.argmin()
        return self.languages[best], 1 - distances[best] / (len(profile) * self.size)


def fit_language_profiles(
    labelled_docs: DataFrame, profile_size: int = 1000, max_languages: int = 500
) -> LanguageProfiles:
    """Build a profile of the most frequent ``text`` n-grams for each non-null ``lang``.

    Frequency ties are broken by length, then by code points. Only the profiles are collected to
    the driver. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    examples = labelled_docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    entries = (
        map_blocks(examples, _count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select("lang", "gram", F.row_number().over(frequency_window).alias("place"))
        .filter(F.col("place") <= profile_size)
        .limit(max_languages * profile_size + 1)
        .toArrow()
    )
    languages, columns = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    ngrams, rows = np.unique(entries["gram"].to_numpy(), return_inverse=True)
    ranks = np.full(
        (len(ngrams), len(languages)), profile_size, np.min_scalar_type(profile_size)
    )
    ranks[rows, columns] = entries["place"].to_numpy() - 1
    return LanguageProfiles(list(languages), ngrams, ranks, profile_size)


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, text_profile_size: int = 300
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), using only the text and without a shuffle.

    Null texts and texts with no letters get ``und`` and a score of 0, as do all texts if
    ``profiles`` has no languages. Ties between languages are broken alphabetically.
    """
    model = documents.sparkSession.sparkContext.broadcast(profiles)

    def identify_batch(texts: pa.Array) -> pa.StructArray:
        predictions = [
            model.value.identify(text, text_profile_size) for text in texts.to_pylist()
        ]
        languages, scores = zip(*predictions)
        return to_struct_array(lang_pred=list(languages), score=list(scores))

    return with_struct_fields(
        documents, apply_text_udf(identify_batch, "lang_pred string, score double")
    )


def character_ngrams(text: str) -> np.ndarray:
    """Return the 1-, 2- and 3-grams of each lowercased, space-padded run of letters."""
    folded = _build_case_fold_table()[
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    ].astype(np.int64)
    is_letter = folded != _BOUNDARY
    bigrams = folded[:-1] << _CODE_POINT_BITS | folded[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | folded[2:]
    return np.concatenate(
        (
            folded[is_letter],
            bigrams[is_letter[:-1] | is_letter[1:]],
            trigrams[is_letter[1:-1]],
        )
    )


@cache
def _build_case_fold_table() -> np.ndarray:
    """Map letters and combining marks to lowercase, and all other code points to a space."""
    folded = (
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LM"
            else _BOUNDARY
        )
        for character in map(chr, range(sys.maxunicode + 1))
    )
    return np.fromiter(folded, np.int32)


def _count_ngrams(blocks: Batches) -> Batches:
    for block in blocks:
        texts_by_language = defaultdict(list)
        for language, text in zip(block["lang"].to_pylist(), block["text"].to_pylist()):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            ngrams, counts = np.unique(
                character_ngrams(" ".join(texts)), return_counts=True
            )
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(ngrams)), "gram": ngrams, "n": counts}
            )
