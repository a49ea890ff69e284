"""Builders for small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "vas", "pe", "dor", "ni", "sha", "é", "ü"]
COMMON_WORDS = ["the", "of", "and", "to", "in", "is", "that", "for"]


def generate_words(rng: Random, count: int, syllables=SYLLABLES) -> list[str]:
    """Generate synthetic words. With the default syllables, about a third are stop words."""
    return [
        (
            rng.choice(COMMON_WORDS)
            if syllables is SYLLABLES and rng.random() < 1 / 3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_prose(rng: Random, count: int, syllables=SYLLABLES) -> str:
    """Generate about ``count`` words of text, split into sentences and lines."""
    sentences = (
        " ".join(generate_words(rng, 10, syllables)).capitalize()
        for _ in range(count // 10)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def make_corpus(spark, texts, ids=None, **columns):
    """Build a three-partition DataFrame of documents, numbered from 0 unless ``ids`` are given."""
    texts = list(texts)
    table = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(["en"] * len(texts), pa.string()),
        "source": pa.array(["web"] * len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(table | columns)).repartition(3)


def collect_by_id(df, key="doc_id") -> dict:
    """Collect rows into a dictionary indexed by ``key``, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def brute_force_components(num_nodes: int, has_edge) -> list[tuple[int, int]]:
    """Compute each node's degree and the minimum ID in its connected component by brute force."""
    neighbours = [
        [b for b in range(num_nodes) if a != b and has_edge(a, b)]
        for a in range(num_nodes)
    ]
    component_ids = {}
    for start in range(num_nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack.extend(neighbours[node])
    return [(len(neighbours[node]), component_ids[node]) for node in range(num_nodes)]
