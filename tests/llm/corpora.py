"""Small synthetic corpora and shared test helpers."""

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.rows import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

LONG_TEXT = " ".join(f"w{i * 7919 % 30011}" for i in range(70_000))

# Covers nulls in every column, blank and very long texts, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\r\n\x0b\x0c", "en", ""),
    (4, "One Ünï\u00a0cödé 😀 text", "fr", "a"),
    (4, "One Ünï\u00a0cödé 😀 text", "fr", "a"),
    (4, "another text under the same id", "en", "b"),
    (None, "a text without any id", None, "b"),
    (None, None, None, None),
    (-(2**63), LONG_TEXT, "en", "a"),
]

# Names of the operators' internal and output columns.
_CONFLICTING_NAMES = """key row copies size content length prefix word bit bits digest merit given node label
score terms found toxic shard slot place turn piece start offset ids owner words runs removed kept
cell block weight target host path rule verdict tokens hub code count""".split()


def make_documents(rows: Iterable[tuple]) -> DataFrame:
    return create_df(DOCUMENT_SCHEMA, list(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add map columns, which cannot be hashed or sorted, with conflicting or dotted names."""
    map_col = F.create_map(F.lit("extra"), F.lit(1))
    return df.select(
        "*", *[map_col.alias(name) for name in [*_CONFLICTING_NAMES, "a.b"]]
    )


def make_edge_case_documents() -> DataFrame:
    return with_conflicting_columns(make_documents(EDGE_CASE_ROWS))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def naive_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the minimum id in its component using simple label propagation."""
    labels, edges = {node: node for node in node_ids}, list(edges)
    while mismatched_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def sort_rows(rows: Iterable[tuple[Hashable, ...]]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``tests.rows.values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
