"""Slow and obvious versions of the exact operators, to compare the real ones with."""

import re
from collections import Counter

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def remove_repeated_passages(
    texts: dict[int, str | None], size: int
) -> dict[int, list[str]]:
    seen, kept = set(), {}
    for doc_id in sorted(texts):
        own, removed = words(texts[doc_id]), set()
        for start in range(len(own) - size + 1):
            window = tuple(own[start : start + size])
            if window in seen:
                removed.update(range(start, start + size))
            seen.add(window)
        kept[doc_id] = [word for place, word in enumerate(own) if place not in removed]
    return kept


def simhash(text: str | None, size: int = 3) -> int:
    own = words(ascii_lower(text))
    starts = range(max(len(own) - size + 1, 1) if own else 0)
    hashes = [
        xxhash.xxh64(" ".join(own[at : at + size]).encode(), 42).intdigest()
        for at in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, links) -> dict[int, int]:
    least = {node: node for node in nodes}

    def find(node):
        while least[node] != node:
            node = least[node]
        return node

    for link in links:
        low, high = sorted(map(find, link))
        least[high] = low
    return {node: find(node) for node in nodes}


def hamming_components(prints: dict[int, int], radius: int) -> dict[int, int]:
    pairs = ((a, b) for a in prints for b in prints if a < b)
    return components(
        prints,
        (p for p in pairs if (prints[p[0]] ^ prints[p[1]]).bit_count() <= radius),
    )


def compute_rule_statistics(text: str | None) -> tuple:
    own = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(own[at : at + 3]) for at in range(len(own) - 2)]
    counts = Counter(windows)
    repeats = {
        at + n
        for at, window in enumerate(windows)
        if counts[window] > 1
        for n in range(3)
    }
    return (
        len(own),
        sum(map(len, own)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeats),
        len(own) < 50 or 100 * len(repeats) > 50 * len(own),
    )


def find_validated_spans(text: str | None) -> list[tuple[str, int, int]]:
    def digits(value):
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(value):
        backwards = digits(value)[::-1]
        doubled = sum(sum(divmod(2 * n, 10)) for n in backwards[1::2])
        return (sum(backwards[::2]) + doubled) % 10 == 0

    kinds = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in kinds.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
