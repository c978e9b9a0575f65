"""Brute-force, single-machine reference implementations of the operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

from cartlake.llm import ppm


def repeats(rows, window_size):
    """Find and remove duplicate byte spans by counting every sliding window in every text."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        text[i : i + window_size]
        for _, text in texts
        for i in range(len(text) - window_size + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = b"\1" * window_size
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), tuple(
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ), kept_bytes


def passages(rows, window_size):
    """Find duplicate word spans by counting every n-gram of ``window_size`` words in every text."""
    texts = [
        (doc_id, tuple((text or "").encode().lower().split())) for doc_id, text in rows
    ]
    window_counts = Counter(
        words[i : i + window_size]
        for _, words in texts
        for i in range(len(words) - window_size + 1)
    )
    for doc_id, words in texts:
        duplicate_mask = bytearray(len(words))
        for i in range(len(words) - window_size + 1):
            if window_counts[words[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = b"\1" * window_size
        yield doc_id, tuple(
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        )


def near_duplicate_groups(rows, threshold_percent):
    """Group near-duplicates by comparing the Jaccard similarity of all pairs of shingle sets."""
    shingle_sets = []
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            (
                doc_id,
                {
                    b" ".join(words[i : i + 5])
                    for i in range(max(1, len(words) - 4))
                    if words
                },
            )
        )
    groups = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        overlap = len(left & right)
        if (
            100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
            and groups[left_id] != groups[right_id]
        ):
            low, high = sorted([groups[left_id], groups[right_id]])
            groups = {
                doc_id: low if group == high else group
                for doc_id, group in groups.items()
            }
    return Counter(
        (doc_id, len(shingles), groups[doc_id], groups[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def steps(text, order):
    padded = ppm.BOUNDARY * order + (text or "").encode().lower() + ppm.BOUNDARY
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def train_trie(texts, order):
    """Train with update exclusion: count each byte in ever shorter contexts, stopping at the first that had seen it."""
    trie = defaultdict(Counter)
    for context, byte in (step for text in texts for step in steps(text, order)):
        for backoff in range(order + 1):
            trie[context[backoff:]][byte] += 1
            if trie[context[backoff:]][byte] > 1:
                break
    return trie


def probability(trie, context, byte):
    escape_prob, excluded = 1.0, set()
    for backoff in range(len(context) + 1):
        counts = {
            symbol: count
            for symbol, count in trie[context[backoff:]].items()
            if symbol not in excluded
        }
        if byte in counts:
            return escape_prob * (counts[byte] - 0.5) / sum(counts.values())
        if counts:
            escape_prob *= len(counts) / 2 / sum(counts.values())
        excluded |= set(counts)
    return escape_prob / (ppm.ALPHABET_SIZE - len(excluded))


def scores(rows, is_held_out, order):
    def tokenize(text):
        return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]

    train_texts = [text for doc_id, text in rows if not is_held_out(doc_id)]
    trie = train_trie(train_texts, order)
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        unigram_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        ppm_score = sum(
            frequency * math.log10(probability(trie, *step))
            for step, frequency in Counter(steps(text, order)).items()
        )
        yield doc_id, is_held_out(doc_id), len(token_counts), sum(
            map(bool, token_counts)
        ), total, unigram_score, ppm_score


def personal_data_spans(text):
    """Find PII spans using a minimal implementation of the fixed detection rules."""

    def extract_digits(value):
        return [int(digit) for digit in value if digit.isdigit()]

    def is_card_number(value):
        digits = extract_digits(value)
        doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
        return 12 <= len(digits) <= 19 and sum(digits[::-2] + doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = []
    for kind, (pattern, is_valid) in rules.items():
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[1])


def secret_spans(text):
    """Find secret spans using a minimal implementation of the fixed detection rules."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])
