"""Small synthetic corpora and pure-Python helpers for the reference implementations."""

import random
import re

from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, lang string, source string"

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "id_key text_key row nth kept copies size root data line salt digest found verdict weight"
    " fingerprint quality n_tokens shard slot _salt _key_hash"
).split()


def generate_text(
    seed,
    num_words=60,
    syllables=("ta", "ren", "ou", "is", "ma", "lé", "ko", "dur", "an"),
):
    """Generate words of one to four syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows():
    """Return rows with nulls in each column, empty/blank/long text, ties and duplicate rows/IDs."""
    return [
        (9001, None, "aa", "web"),
        (9002, "", None, None),
        (9003, " \t\n\r\x0b\x0c", "aa", ""),
        (9004, "  🚆 É\0", "aa", None),
        (None, generate_text("no id"), "aa", "web"),
        (None, None, None, None),
        (9005, generate_text("no id"), None, "web"),
        (9006, generate_text("long", 40_000), "aa", "books"),
        *[(9007, generate_text("repeated", 90), "aa", "web")] * 3,
        (9007, generate_text("same id"), "aa", "web"),
        (-4, generate_text("tie"), "aa", "books"),
        (-3, generate_text("tie"), "aa", None),
    ]


def create_documents_df(spark, rows):
    """Create a documents DataFrame, null-padding short tuples and adding conflicting columns."""
    rows = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def id_sort_key(doc_id):
    """Return a sort key that orders IDs ascending, nulls last."""
    return doc_id is None, doc_id or 0


def find_connected_components(nodes, has_edge):
    """Map each node to its connected component, using pairwise ``has_edge`` checks."""
    groups = []
    for node in set(nodes):
        adjacent = [
            group for group in groups if any(has_edge(node, other) for other in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {node}.union(*adjacent)
        ]
    return {node: frozenset(group) for group in groups for node in group}
