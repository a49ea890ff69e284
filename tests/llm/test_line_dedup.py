"""Tests that line deduplication matches a brute-force reference implementation."""

from random import Random

import pytest

from orderloom.llm import tables
from orderloom.llm.line_dedup import dedup_lines
from tests.llm.support import collect_by_id, make_corpus, generate_prose
from tests.support import LARGE_DATA_CONF, settings, collect_tuples


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def brute_force_dedup(texts, max_edits, min_chars):
    def is_duplicate(line, other):
        comparable = min(len(line), len(other)) >= min_chars
        comparable &= abs(len(line) - len(other)) <= max_edits
        return line == other or comparable and edit_distance(line, other) <= max_edits

    seen = []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or not any(is_duplicate(line, other) for other in seen):
                retained_lines.append(line)
            seen.append(line)
        yield "\n".join(retained_lines)


def mutate_line(rng, line):
    for _ in range(rng.randint(0, 3)):
        pos = rng.choice([0, len(line), rng.randint(0, len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize(
    ("max_edits", "large"), [(0, False), (1, False), (1, True), (2, False)]
)
def test_line_dedup_matches_brute_force(spark, monkeypatch, max_edits, large):
    rng = Random(max_edits)
    base_lines = [
        "".join(rng.choices("aabé😀", k=size)) for size in (3, 5, 8, 15, 16, 17, 32, 33)
    ]
    lines = [*base_lines, *base_lines, ""]
    texts = [
        "\n".join(mutate_line(rng, rng.choice(lines)) for _ in range(6))
        for _ in range(50)
    ]
    if large:
        monkeypatch.setattr(tables, "BROADCAST_KEYS", 0)
    with settings(spark, LARGE_DATA_CONF if large else {}):
        rows_by_id = collect_by_id(
            dedup_lines(make_corpus(spark, texts), max_edits, min_chars=4)
        )
    assert [rows_by_id[n].text for n in range(len(texts))] == list(
        brute_force_dedup(texts, max_edits, 4)
    )


def test_handles_edge_case_rows(spark):
    line = "a line that comes again"
    long_line = generate_prose(Random(1), 30_000).replace("\n", " ")
    rows = [
        (None, f"{line}\nonly here"),
        (5, f"{line}\n\n \r\n{line}!"),
        (5, f"{line}\n\n \r\n{line}!"),
        (6, None),
        (7, ""),
        (8, long_line),
        (9, long_line[:70_000] + long_line[70_001:]),
        (10, "Yes.\nYet.\nYes."),
    ]
    ids, texts = zip(*rows)
    result_df = dedup_lines(make_corpus(spark, texts, ids))
    assert collect_tuples(
        result_df, "doc_id", "text", "n_lines", "n_removed_lines"
    ) == [
        (5, f"{line}\n\n \r", 2, 1),
        (5, f"{line}\n\n \r", 2, 1),
        (6, None, 0, 0),
        (7, "", 0, 0),
        (8, long_line, 1, 0),
        (9, "", 1, 1),
        (10, "Yes.\nYet.", 3, 1),
        (None, "only here", 2, 1),
    ]


def test_long_single_character_runs_avoid_pair_explosion(spark):
    separator = "=" * 50_000
    texts = [
        separator * 2,
        separator * 2 + "=",
        f"{separator}-{separator}",
        f"{separator}+-+{separator}",
    ]
    rows_by_id = collect_by_id(dedup_lines(make_corpus(spark, texts)))
    assert [rows_by_id[doc_id].n_removed_lines for doc_id in range(4)] == [0, 1, 1, 0]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_line_dedup_matches_brute_force_on_repeated_characters(spark, max_edits):
    rng = Random(7)
    texts = [
        "".join(letter * rng.randint(0, 5) for letter in "abacab") for _ in range(250)
    ]
    rows_by_id = collect_by_id(
        dedup_lines(make_corpus(spark, texts), max_edits, min_chars=4)
    )
    assert [rows_by_id[n].text for n in range(len(texts))] == list(
        brute_force_dedup(texts, max_edits, 4)
    )


def test_max_edits_must_be_less_than_min_chars(spark):
    with pytest.raises(ValueError, match="max_edits"):
        dedup_lines(make_corpus(spark, []), max_edits=3, min_chars=3)
