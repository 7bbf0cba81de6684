"""Naive Python reference implementations of the operators, written for clarity, not scale."""

import re
import zlib
from collections import Counter, defaultdict
from math import lgamma, log, log10, pi

import numpy as np
from xxhash import xxh64_intdigest


def held_out(doc_id: int | None, num_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == 1


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def fingerprint(text: str | None) -> int:
    words = split_on_whitespace(text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, components = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return components


def find_near_duplicate_pairs(fingerprints: dict, max_distance: int = 3) -> list[tuple]:
    return [
        (left_id, right_id)
        for left_id, a in fingerprints.items()
        for right_id, b in fingerprints.items()
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def unigram_scores(training_texts: list, texts: list) -> list[tuple[int, int, float]]:
    """Return the token count, in-vocabulary token count and log10 probability of each text."""
    counts = Counter(
        token for text in training_texts for token in [*split_on_whitespace(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(log10((count + 0.5) / total) for count in freqs),
        )
        for freqs in (
            [counts[token] for token in [*split_on_whitespace(text), None]]
            for text in texts
        )
    ]


def context_tree_score(training_texts: list, text: str | None, depth: int) -> float:
    """Return the log10 probability of a text under context tree weighting.

    Each bit's probability is the ratio of the root's weighted probability with and without it.
    """

    def iter_bit_events(text):
        data = b"\xff" * depth + (text or "").encode() + b"\xff"
        for i in range(depth, len(data)):
            bits = f"{data[i]:08b}"
            for bit_index in range(8):
                yield bits[:bit_index], (
                    data[i - depth : i][::-1],
                    int(bits[bit_index]),
                )

    def weighted_log_prob(events, level=0):
        ones = sum(bit for _, bit in events)
        log_beta = (
            lgamma(ones + 0.5)
            + lgamma(len(events) - ones + 0.5)
            - lgamma(len(events) + 1)
        )
        if level == depth:
            return log_beta - log(pi)
        children = defaultdict(list)
        for event in events:
            children[event[0][level]].append(event)
        children_log_prob = sum(
            weighted_log_prob(child, level + 1) for child in children.values()
        )
        return np.logaddexp(log_beta - log(pi), children_log_prob) - log(2)

    train_events = defaultdict(list)
    for training_text in training_texts:
        for prefix, event in iter_bit_events(training_text):
            train_events[prefix].append(event)
    bit_log_probs = (
        weighted_log_prob([*train_events[prefix], event])
        - weighted_log_prob(train_events[prefix])
        for prefix, event in iter_bit_events(text)
    )
    return sum(bit_log_probs) / log(10)


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Find email, IP address, card number and phone number spans with full-text regex scans."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(digits):
        weighted = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda n: 13 <= len(extract_digits(n)) <= 19
            and passes_luhn(extract_digits(n)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda number: 9 <= len(extract_digits(number)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_benchmark_overlaps(
    texts: list, items: list[tuple], ngram_size: int = 10
) -> list[tuple[int, int, list[str]]]:
    """Return each text's word count, count of words in benchmark n-grams, and matched item ids."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ngram_index = defaultdict(set)
    for item_id, item_words in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(item_words) - ngram_size + 1, 1) if item_words else 0):
            ngram_index[item_words[i : i + ngram_size]].add(
                "" if item_id is None else str(item_id)
            )
    lengths, results = set(map(len, ngram_index)), []
    for words in map(tokenize, texts):
        ngrams = (
            (i, words[i : i + n]) for n in lengths for i in range(len(words) - n + 1)
        )
        matches = [(i, ngram) for i, ngram in ngrams if ngram in ngram_index]
        matched_positions = {
            i + offset for i, ngram in matches for offset in range(len(ngram))
        }
        results.append(
            (
                len(words),
                len(matched_positions),
                sorted(
                    {item_id for _, ngram in matches for item_id in ngram_index[ngram]}
                ),
            )
        )
    return results
