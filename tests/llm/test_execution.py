"""Tests for operator execution: query plans, scratch space cleanup, hot keys and task retries."""

import re
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from orderloom import session
from orderloom.llm.repeats import (
    find_duplicate_entries,
    find_duplicate_entries_with_counts,
)
from orderloom.llm.tables import store
from orderloom.llm.words import WordSpans
from tests.llm.support import make_corpus, generate_prose
from tests.llm.test_conventions import OPERATORS
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def documents(spark):
    texts = [generate_prose(Random(i % 20), 60 + 10 * (i // 30)) for i in range(40)]
    return store(make_corpus(spark, texts))


def test_line_dedup_avoids_python_udfs_and_cleans_up_temp_tables(
    spark, documents, monkeypatch, capsys
):
    original_write = session.write_parquet
    scratch_dir = Path(spark.conf.get(session.CHECKPOINT_SETTING))
    monkeypatch.setattr(
        session,
        "write_parquet",
        lambda df, folder: df.explain() or original_write(df, folder),
    )
    paths_before = set(scratch_dir.iterdir())
    OPERATORS["lines"](documents).explain()
    plans = capsys.readouterr().out
    assert "levenshtein" in plans
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)
    assert len(set(scratch_dir.iterdir()) - paths_before) == 1


@pytest.mark.parametrize("name", ["bpe", "rules", "secrets", "languages", "classifier"])
def test_inference_avoids_shuffle_and_prunes_columns(documents, capsys, name):
    OPERATORS[name](documents).drop("lang", "n_chars").explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and not re.search("Exchange|n_chars", plan)


@pytest.mark.parametrize("name", ["substrings", "jaccard", "packing"])
def test_task_retries_do_not_change_results(documents, name):
    @F.udf("boolean")
    def fail_first_attempt(_):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a made-up loss of the executor")
        return True

    retried_df = OPERATORS[name](documents.where(fail_first_attempt("doc_id")))
    assert collect_tuples(retried_df) == collect_tuples(OPERATORS[name](documents))


def test_hot_key_does_not_skew_buckets(spark, monkeypatch):
    entry_type = np.dtype([("key", "i8")])
    original_apply = GroupedData.applyInArrow
    bucket_sizes = []

    def record_bucket_sizes(buckets, func, schema):
        bucket_sizes.extend(
            row[-1] for row in buckets.agg(F.sum(F.length("entries"))).collect()
        )
        return original_apply(buckets, func, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", record_bucket_sizes)
    corpus_df = make_corpus(spark, [f"hot own{i} pair{i // 2}" for i in range(6000)])
    duplicates_df = find_duplicate_entries(
        corpus_df,
        lambda batch: WordSpans(batch["text"]).hashes.view(entry_type),
        entry_type,
        1,
    )
    assert Counter(Counter(collect_tuples(duplicates_df)).values()) == {
        6000: 1,
        2: 3000,
    }
    assert max(bucket_sizes) < 1.5 * np.mean(bucket_sizes)


def test_counts_keys_within_buckets_except_hot_keys(spark):
    entry_type = np.dtype([("key", "i8"), ("doc", "i8"), ("version", "i8")])

    def parse_entries(batch):
        fields = [tuple(map(int, text.split())) for text in batch["text"].to_pylist()]
        return np.array(fields, entry_type)

    rng = Random(2)
    keys = [0] * 3000 + rng.choices(range(1, 200), k=500)
    entries = [(key, rng.randint(-2, 2), rng.randint(-9, 9)) for key in keys]
    corpus_df = make_corpus(spark, [" ".join(map(str, entry)) for entry in entries])
    duplicates_df = find_duplicate_entries_with_counts(
        corpus_df, parse_entries, entry_type, 1, ["doc", "version"]
    )
    key_counts = Counter(keys)
    key_stats = {
        key: (key_counts[key], tuple(owner))
        for key, *owner in sorted(entries, reverse=True)
    }
    key_stats[0] = (None, None)
    expected = [
        (*entry, *key_stats[entry[0]]) for entry in entries if key_counts[entry[0]] > 1
    ]
    assert Counter(map(tuple, duplicates_df.collect())) == Counter(expected)
