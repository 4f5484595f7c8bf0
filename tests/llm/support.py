"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "  leading and\ttrailing \n",
    "no\xa0break\x1cinside\x85these",
    "ÉCOLE Straße İ 語 😀 nul\x00byte",
    "x" * 5_000,
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id row key hash place n node root rank shard part size copy content payload vector digest "
    "fingerprint component_id kept score n_words n_tokens block slot licence token_ids"
).split()


def split_into_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def generate_prose(
    n_words: int, seed: int, syllables: str = "ba de fi go lu ma ne pi ro su"
) -> str:
    """Generate synthetic text with frequent short words and no accidental long repeats."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents with sequential ids starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS`` with the literal value ``extra``."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list:
    """Collect the rows sorted by id, with nulls last."""
    return sorted(
        df.collect(), key=lambda row: (row[id_column] is None, row[id_column])
    )


def find_component_ids(ids: list[int], edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest id in each node's connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return [min(components[node]) for node in ids]
