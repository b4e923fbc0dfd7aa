"""Brute-force reference implementations of the operators, written for clarity over speed."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

_ASCII_LOWERCASE_MAP = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def levenshtein(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        curr_row = [i]
        for j, right_char in enumerate(right):
            curr_row.append(
                min(
                    curr_row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def roots(edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words((text or "").translate(_ASCII_LOWERCASE_MAP))
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(tuple(tokens[i : i + width]) for i in starts)


def near_duplicates(
    docs: dict[int, str], width: int, threshold: str
) -> dict[int, tuple]:
    """Map each id to its shingle count and component, using exact pairwise Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingle_set in shingle_sets.items():
        for shingle in shingle_set:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    components = roots(
        (left, right)
        for (left, right), overlap in overlaps.items()
        if overlap * denominator
        >= numerator * (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
    )
    return {
        doc_id: (len(shingle_set), components.get(doc_id, doc_id))
        for doc_id, shingle_set in shingle_sets.items()
    }


def find_duplicate_passages(docs: dict[int, str], window: int) -> dict[int, set[int]]:
    """Map each id to the word positions covered by n-grams that also occur under a smaller id."""
    first_doc_ids, removed = {}, {}
    for doc_id in sorted(docs):
        tokens, removed[doc_id] = words(docs[doc_id]), set()
        for i in range(len(tokens) - window + 1):
            if first_doc_ids.setdefault(tuple(tokens[i : i + window]), doc_id) < doc_id:
                removed[doc_id].update(range(i, i + window))
    return removed


def find_duplicate_lines(
    docs: dict[int, str], max_edits: int, min_length: int
) -> dict[int, list[int]]:
    """Map each id to the indices of its exact or near duplicates of any earlier line."""
    seen, removed = set(), {}

    def is_near_duplicate(line, other):
        shorter_len, longer_len = sorted((len(line), len(other)))
        step = Fraction(min_length, max_edits + 1)
        limit = sum(
            shorter_len >= step * (edits + 1) for edits in range(1, max_edits + 1)
        )
        return longer_len - shorter_len <= limit and levenshtein(line, other) <= limit

    for doc_id in sorted(docs):
        removed[doc_id] = []
        for line_index, line in enumerate(
            map(str.strip, (docs[doc_id] or "").split("\n"))
        ):
            if line and (
                line in seen or any(is_near_duplicate(line, other) for other in seen)
            ):
                removed[doc_id].append(line_index)
            seen.add(line)
    return removed
