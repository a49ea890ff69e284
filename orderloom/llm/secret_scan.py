"""Credential redaction: broad regexes find candidates, and a random forest classifies them."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.llm.forest import RandomForest, fit_random_forest
from orderloom.llm.secret_examples import FINDINGS_SCHEMA, generate_synthetic_findings
from orderloom.llm.secret_features import (
    CANDIDATE_REGEX,
    Candidate,
    FeatureExtractor,
    find_candidates,
)
from orderloom.llm.tables import with_struct_fields
from orderloom.llm.tasks import Batches, map_blocks, apply_text_udf, to_struct_array

_COUNTING_BLOCK_BYTES = 2 << 20
_SECRET_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "probability": pa.float64(),
    }
)
_RESULT_SCHEMA = """
    text string, n_candidates long, n_secrets long,
    secrets array<struct<start: long, end: long, kind: string, probability: double>>
"""


@dataclass(frozen=True)
class SecretClassifier:
    """A random forest and the feature extractor it was trained with."""

    describer: FeatureExtractor
    forest: RandomForest

    def probabilities(
        self, findings: Sequence[tuple[str, str, str, str]]
    ) -> np.ndarray:
        """Return the probability that each ``(value, before, after, path)`` is a real secret."""
        if not findings:
            return np.zeros(0)
        return self.forest.probabilities(
            np.array([self.describer.features(*f) for f in findings])
        )


def build_corpus_dictionary(documents: DataFrame, size: int = 20_000) -> list[str]:
    """Return the most frequent lowercased words of 3 to 12 letters, breaking ties alphabetically."""
    texts = documents.select(F.col("text").cast("string"))
    counts = map_blocks(
        texts, _count_words, "word string, n long", _COUNTING_BLOCK_BYTES
    )
    ranked_words = (
        counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word")
    )
    return ranked_words.limit(size).toArrow()["word"].to_pylist()


def fit_secret_classifier(
    findings: DataFrame, dictionary: Sequence[str], max_examples: int = 50_000
) -> SecretClassifier:
    """Train on labelled findings, which have the columns of ``list_candidates`` plus ``is_secret``.

    At most ``max_examples`` distinct findings are sampled by hash. Rows without a value or label
    are ignored, and a null context or path is treated as empty. Raises ``ValueError`` if no
    findings remain.
    """
    text_columns = ["value", "before", "after", "path"]
    examples = (
        findings.select(*text_columns, F.col("is_secret").cast("boolean"))
        .filter("value <> '' AND is_secret IS NOT NULL")
        .fillna("")
        .distinct()
        .orderBy(F.xxhash64(*text_columns, "is_secret"))
        .take(max_examples)
    )
    if not examples:
        raise ValueError("there are no labelled findings to learn from")
    extractor = FeatureExtractor(dictionary)
    features = np.array([extractor.features(*example[:-1]) for example in examples])
    return SecretClassifier(
        extractor,
        fit_random_forest(features, np.array([e.is_secret for e in examples])),
    )


def fit_baseline_classifier(documents: DataFrame) -> SecretClassifier:
    """Train a classifier on synthetic findings, using a dictionary built from the corpus."""
    dictionary = build_corpus_dictionary(documents)
    # Unlike a list, an Arrow table loads into Spark without starting extra Python workers.
    columns = [list(column) for column in zip(*generate_synthetic_findings(dictionary))]
    findings = pa.table(columns, StructType.fromDDL(FINDINGS_SCHEMA).names)
    return fit_secret_classifier(
        documents.sparkSession.createDataFrame(findings), dictionary
    )


def list_candidates(documents: DataFrame, path: str | None = "source") -> DataFrame:
    """Return one row per candidate for labelling. The output contains secrets in plaintext."""

    def extract_candidates(blocks: Batches) -> Batches:
        for block in blocks:
            if matches := list(_iter_candidates(block["text"])):
                row_indices, candidates = zip(*matches)
                metadata = block.drop_columns("text").take(list(row_indices))
                candidate_columns = map(pa.array, zip(*candidates))
                column_names = [*metadata.column_names, *Candidate._fields]
                yield pa.record_batch(
                    [*metadata.columns, *candidate_columns], column_names
                )

    texts = documents.select(
        F.col("doc_id").cast("long"),
        _path_or_empty(path).alias("path"),
        F.col("text").cast("string"),
    )
    candidate_ddl = "kind string, start long, value string, before string, after string"
    return map_blocks(
        texts, extract_candidates, f"doc_id long, path string, {candidate_ddl}"
    )


def redact_secrets(
    documents: DataFrame,
    classifier: SecretClassifier,
    path: str | None = "source",
    min_probability: float = 0.5,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Redact the candidates in ``text`` that are classified as secrets, without a shuffle.

    ``path`` optionally names the column with each text's source path; nulls are treated as empty.
    Adds ``n_candidates``, ``n_secrets`` and ``secrets``. Each secret has a ``start`` and exclusive
    ``end`` in code points of the original text, a ``kind`` and a ``probability``. A null text stays
    null and has no candidates. The ``min_probability`` threshold is inclusive.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(classifier)

    def redact_batch(texts: pa.Array, paths: pa.Array) -> pa.StructArray:
        matches = list(_iter_candidates(texts))
        findings = [
            (c.value, c.before, c.after, paths[row].as_py()) for row, c in matches
        ]
        secrets = [[] for _ in range(len(texts))]
        for (row, candidate), probability in zip(
            matches, broadcast_model.value.probabilities(findings)
        ):
            if probability >= min_probability:
                end = candidate.start + len(candidate.value)
                secrets[row].append((candidate.start, end, candidate.kind, probability))
        counts = np.array([len(row_secrets) for row_secrets in secrets])
        redacted = [
            _redact(texts[r].as_py(), secrets[r], replacement)
            for r in counts.nonzero()[0]
        ]
        return to_struct_array(
            text=pc.replace_with_mask(
                texts, pa.array(counts > 0), pa.array(redacted, texts.type)
            ),
            n_candidates=np.bincount([row for row, _ in matches], minlength=len(texts)),
            n_secrets=counts,
            secrets=pa.array(secrets, pa.list_(_SECRET_TYPE)),
        )

    return with_struct_fields(
        documents,
        apply_text_udf(redact_batch, _RESULT_SCHEMA, paths=_path_or_empty(path)),
    )


def _path_or_empty(column: str | None) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")) if column else F.lit("")


def _iter_candidates(texts: pa.Array) -> Iterator[tuple[int, Candidate]]:
    """Yield ``(row index, candidate)`` pairs. An Arrow regex prefilter skips texts with no match."""
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, CANDIDATE_REGEX)
    ).to_pylist():
        for candidate in find_candidates(texts[row].as_py()):
            yield row, candidate


def _redact(text: str, secrets: list[tuple], replacement: str) -> str:
    starts, ends, *_ = zip(*secrets)
    return replacement.join(
        text[start:end] for start, end in zip((0, *ends), (*starts, None))
    )


def _count_words(blocks: Batches) -> Batches:
    for block in blocks:
        words, counts = (
            pc.ascii_split_whitespace(block["text"]).flatten().value_counts().flatten()
        )
        word_counts = pa.record_batch({"word": pc.ascii_lower(words), "n": counts})
        yield word_counts.filter(pc.match_substring_regex(words, "^[A-Za-z]{3,12}$"))
