"""Brute-force reference implementations of the corpus operators."""

import re
import string
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def id_order(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def components(n_nodes: int, edges: list[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node."""
    component_by_node = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            for node in merged:
                component_by_node[node] = merged
    return component_by_node


def near_duplicates(
    rows: list[tuple], threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    """Compare all pairs and return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``."""
    shingles = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        shingles.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    edges = [
        (left, right)
        for left, right in combinations(range(len(rows)), 2)
        if (n_shared := len(shingles[left] & shingles[right]))
        and n_shared
        >= threshold * (len(shingles[left]) + len(shingles[right]) - n_shared)
    ]
    return [
        (
            rows[index][0],
            len(shingles[index]),
            min((rows[member][0] for member in component), key=id_order),
            sum(index in edge for edge in edges),
        )
        for index, component in enumerate(components(len(rows), edges))
    ]


def repeated_passages(rows: list[tuple], length: int = 50) -> list[tuple]:
    """Scan all windows and return ``doc_id``, ``n_bytes``, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    min_id_by_window = {}
    for (doc_id, _), text in sorted(
        zip(rows, texts), key=lambda pair: id_order(pair[0][0])
    ):
        for offset in range(len(text) - length + 1):
            min_id_by_window.setdefault(
                text[offset : offset + length], id_order(doc_id)
            )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - length + 1):
            if min_id_by_window[text[offset : offset + length]] < id_order(doc_id):
                removal_mask[offset : offset + length] = b"x" * length
        spans = [
            (match.start(), len(match[0])) for match in re.finditer(b"x+", removal_mask)
        ]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(b for b, is_removed in zip(text, removal_mask) if not is_removed),
            )
        )
    return results
