"""Brute-force reference implementations used to verify the distributed algorithms."""

from collections import defaultdict
from itertools import combinations
from os.path import commonprefix


def edit_distance(a: str, b: str) -> int:
    """Compute the Levenshtein distance by evaluating the full dynamic programming table."""
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def find_one_edit_pairs(texts) -> list[tuple[str, str]]:
    """Return all pairs of distinct texts that differ by a single edit at their first mismatch."""
    pairs = []
    for shorter, longer in combinations(sorted(texts, key=len), 2):
        prefix_len = len(commonprefix([shorter, longer]))
        if longer[prefix_len + 1 :] in (
            shorter[prefix_len:],
            shorter[prefix_len + 1 :],
        ):
            pairs.append((shorter, longer))
    return pairs


def find_component_roots(edges) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def sum_by_area_and_day(rows: list[dict], value_column: str) -> dict:
    """Return ``{area: {day: sum}}`` sorted by day, skipping rows with a null area, day or value."""
    sums = defaultdict(lambda: defaultdict(int))
    for row in rows:
        if None not in (row["area_id"], row["dose_date"], row[value_column]):
            sums[row["area_id"]][row["dose_date"]] += row[value_column]
    return {area: dict(sorted(daily_sums.items())) for area, daily_sums in sums.items()}
