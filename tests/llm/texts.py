"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

import re
from collections import defaultdict
from itertools import combinations
from random import Random

import pyarrow as pa

SYLLABLES = ("ka", "lo", "mi", "Ter", "an", "sé", "vu", "ÿo", "dra", "pen", "語", "qui")

# Null, empty and blank texts, multibyte characters, a long text, a duplicate row and null IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "One"),
    (9005, "one"),
    (9006, "😀 É é\u00a0x\x00y"),
    (9007, "tick tock " * 3000),
    (
        9008,
        "a row that comes twice, and is long enough to hold a string of fifty bytes",
    ),
    (
        9008,
        "a row that comes twice, and is long enough to hold a string of fifty bytes",
    ),
    (
        None,
        "a row that comes twice, and is long enough to hold a string of fifty bytes",
    ),
    (None, None),
]


def create_documents_df(spark, rows, **extra_columns):
    """Create a three-partition DataFrame of ``(doc_id, text)`` rows plus any extra columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def with_conflicting_columns(df, *names):
    return df.selectExpr("*", *[f"'clash' AS `{name}`" for name in names])


def words(rng, count):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng, count):
    return " ".join(words(rng, count))


def mutate_text(rng, text, n_changes):
    parts = text.split(" ")
    for i in rng.sample(range(len(parts)), min(n_changes, len(parts))):
        parts[i] = generate_text(rng, 1)
    return " ".join(parts)


def generate_near_duplicates(seed, n_families=12, max_words=120):
    """Generate shuffled ``(doc_id, text)`` rows in families of exact, near and transitive duplicates."""
    rng, texts = Random(seed), []
    for _ in range(n_families):
        family = [generate_text(rng, rng.randint(1, max_words))]
        for _ in range(rng.choice((0, 1, 3, 25))):
            family.append(mutate_text(rng, rng.choice(family), rng.randint(0, 3)))
        texts += family
    rng.shuffle(texts)
    return list(enumerate(texts))


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def shingle_set(text, width=5):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return {tuple(tokens[start : start + width]) for start in starts}


def build_similarity_graph(sets, percent=75):
    """Build an adjacency map by testing every pair of sets against the Jaccard threshold."""
    adjacency = defaultdict(set)
    for (left_id, left), (right_id, right) in combinations(sets.items(), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            adjacency[left_id].add(right_id)
            adjacency[right_id].add(left_id)
    return adjacency


def find_reachable_nodes(start, adjacency):
    visited, frontier = {start}, {start}
    while (
        frontier := {neighbor for node in frontier for neighbor in adjacency[node]}
        - visited
    ):
        visited |= frontier
    return visited
