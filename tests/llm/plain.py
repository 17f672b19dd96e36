"""Brute-force reference implementations of the corpus operators, and synthetic text generators."""

import hashlib
import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np

DOCUMENTS_SCHEMA = "doc_id long, text string"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ENTITY_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def random_words(count: int, seed: int, vocabulary: int = 100_000) -> list[str]:
    """Generate synthetic words that contain only letters."""
    rng = random.Random(seed)
    return [
        "w" + "".join(chr(97 + int(digit)) for digit in str(rng.randrange(vocabulary)))
        for _ in range(count)
    ]


def random_prose(count: int, seed: int) -> str:
    """Generate synthetic sentences with a realistic proportion of stop words."""
    rng = random.Random(seed)
    stop_words = "the of and to in a is that for it".split()
    words = [
        rng.choice(stop_words) if rng.random() < 0.35 else word
        for word in random_words(count, seed + 1)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node_id: node_id for node_id in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node_id: find_root(node_id) for node_id in parent}


def jaccard_clusters(
    rows: list[tuple], size: int = 5, percent: int = 80
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = split_words((text or "").translate(ASCII_LOWER))
        shingles[doc_id] = (
            {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
            if words
            else set()
        )
    edges = []
    for left, right in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[left]), len(shingles[right])))
        if min_size and 100 * min_size >= percent * max_size:
            overlap = len(shingles[left] & shingles[right])
            if 100 * overlap >= percent * (min_size + max_size - overlap):
                edges.append((left, right))
    component_ids = connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id, _ in rows
    ]


def remove_repeated_substrings(rows: list[tuple], window: int = 20) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results[doc_id] = (
            len(words),
            len(removed),
            " ".join(w for i, w in enumerate(words) if i not in removed),
        )
    return [(doc_id, *results[doc_id]) for doc_id, _ in rows]


def entity_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(entity_type: str, value: str) -> bool:
        digits = [int(digit) for digit in reversed(re.sub("[^0-9]", "", value))]
        if entity_type == "ip":
            return all(
                len(octet.lstrip("0")) < 4 and int(octet[-3:]) <= 255
                for octet in value.split(".")
            )
        if entity_type == "card":
            return (
                12 <= len(digits) <= 19
                and sum(sum(divmod(d << (i % 2), 10)) for i, d in enumerate(digits))
                % 10
                == 0
            )
        return entity_type == "email" or 9 <= len(digits) <= 15

    spans = [
        (entity_type, *match.span())
        for entity_type, pattern in ENTITY_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(entity_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def mix_targets(sizes: dict, weights: dict, budget: float, max_repeats: int) -> dict:
    targets = dict.fromkeys(sizes, 0.0)
    remaining, uncapped = budget * sum(sizes.values()), {
        source for source in sizes if weights.get(source, 0) > 0
    }
    while uncapped:
        scale = remaining / sum(weights[source] for source in uncapped)
        capped = {
            source
            for source in uncapped
            if scale * weights[source] > max_repeats * sizes[source]
        }
        targets.update(
            {
                source: float(min(scale * weights[source], max_repeats * sizes[source]))
                for source in uncapped
            }
        )
        remaining, uncapped = remaining - sum(targets[source] for source in capped), (
            uncapped - capped if capped else set()
        )
    return targets


def cosine_clusters(
    ids: list[int], vectors: np.ndarray, min_cosine: float = 0.9
) -> list[tuple]:
    normalized = vectors.astype(np.float64) / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    is_similar = np.triu(normalized @ normalized.T >= min_cosine, 1)
    edges = [(ids[i], ids[j]) for i, j in zip(*np.nonzero(is_similar), strict=True)]
    degrees = defaultdict(int)
    for edge in edges:
        for vec_id in edge:
            degrees[vec_id] += 1
    component_ids = connected_components(ids, edges)
    return [
        (
            vec_id,
            degrees[vec_id],
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in ids
    ]


def trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Build a prefix trie of the conversations and return one row per node.

    Each row holds the minimum conversation ID, the depth, the parent's minimum conversation ID, the conversation, child
    and leaf counts, the characters saved by prefix sharing in the subtree, and a digest of the IDs that end at the node.
    """
    node_ids, nodes = {}, []
    for conv_id, turns in sorted(conversations.items()):
        parent = None
        for depth, turn in enumerate([("", ""), *turns]):
            if (parent, turn) not in node_ids:
                node_ids[parent, turn] = len(nodes)
                nodes.append(
                    {
                        "parent": parent,
                        "depth": depth,
                        "size": len(turn[1]),
                        "members": [],
                        "ends": [],
                    }
                )
            parent = node_ids[parent, turn]
            nodes[parent]["members"].append(conv_id)
        nodes[parent]["ends"].append(conv_id)
    child_counts = Counter(node["parent"] for node in nodes)
    leaf_counts = Counter()
    saved_chars = Counter()
    rows = []
    for node_id, node in reversed(list(enumerate(nodes))):
        parent, members = node["parent"], node["members"]
        leaf_counts[node_id] += not child_counts[node_id]
        saved_chars[node_id] += (len(members) - 1) * node["size"]
        leaf_counts[parent] += leaf_counts[node_id]
        saved_chars[parent] += saved_chars[node_id]
        digest = hashlib.sha256(",".join(map(str, node["ends"])).encode()).hexdigest()
        parent_min_conv_id = None if parent is None else nodes[parent]["members"][0]
        metrics = (
            len(members),
            child_counts[node_id],
            leaf_counts[node_id],
            saved_chars[node_id],
        )
        rows.append((members[0], node["depth"], parent_min_conv_id, *metrics, digest))
    return rows
