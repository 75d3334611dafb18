"""Helpers for testing with small synthetic corpora."""

import random

from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = [
    *"size group shard slot rank count node bucket hint start end length kind kinds spans".split(),
    *"kept keep row lines words hash n_removed offset label _range _word _bits _salt".split(),
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdfglmnprstaeioué", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "changed") -> str:
    """Replace the words at the given positions with `mark`."""
    words = text.split(" ")
    for position in positions:
        words[position] = mark
    return " ".join(words)


def make_documents(spark, texts, num_partitions: int = 3):
    """Build a randomly ordered DataFrame from a dict of texts by ID, or a list numbered from 0."""
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(num_partitions)


def add_dirty_data(docs):
    """Add duplicate rows, a null-text row for each ID, rows with null IDs, and
    extra columns whose names collide with internal ones."""
    null_text_df = docs.withColumn("text", lit(None).cast("string"))
    null_id_df = docs.withColumn("doc_id", lit(None).cast("long"))
    dirty_df = docs.union(docs).union(null_text_df).union(null_id_df).coalesce(3)
    return dirty_df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def collect_by_id(df) -> dict:
    """Collect rows into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def brute_force_components(nodes, is_linked) -> dict:
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    nodes = sorted(nodes)
    labels = {node: node for node in nodes}
    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if labels[a] != labels[b] and is_linked(a, b):
                low, high = sorted((labels[a], labels[b]))
                labels = {
                    node: low if label == high else label
                    for node, label in labels.items()
                }
    return labels
