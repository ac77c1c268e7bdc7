"""Brute-force reference implementations of the corpus operators in plain Python."""

import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def simhash(text, shingle_size=4):
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    ]
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles if shingle
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(fingerprints, max_distance):
    """Map each id to the smallest id in its component, given unsigned fingerprints by id."""
    parent = {node: node for node in fingerprints}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for (a, left), (b, right) in combinations(fingerprints.items(), 2):
        if (left ^ right).bit_count() <= max_distance:
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
    return {node: find_root(node) for node in fingerprints}


def text_counts(text):
    """Return ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def unigram_scores(train_texts, texts):
    """Yield ``n_tokens, n_known, train_tokens, base_score`` for each text."""
    counts = Counter(
        token for text in train_texts for token in [*split_lowercase_words(text), None]
    )
    total = counts.total()
    for text in texts:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        score = sum(
            math.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for c in token_counts
        )
        yield len(token_counts), sum(c > 0 for c in token_counts), total, score


def context_tree_scores(train_texts, texts, depth):
    """Yield each text's log10 probability under context tree weighting.

    A bit's probability is the ratio of the root's weight with and without that bit.
    """

    def iter_bit_contexts(text):
        data = (
            b"\xff" * depth + " ".join(split_lowercase_words(text)).encode() + b"\xff"
        )
        for offset in range(depth, len(data)):
            bits = f"{data[offset]:08b}"
            for bit_index in range(8):
                yield bits[:bit_index], data[offset - depth : offset][::-1], int(
                    bits[bit_index]
                )

    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for text in train_texts:
        for tree, context, bit in iter_bit_contexts(text):
            for length in range(depth + 1):
                counts[tree, context[:length]][bit] += 1
                children[tree, context[:length]].add(context[: length + 1])

    @cache
    def log_weight(tree, node, context=None, bit=None):
        zeros, ones = (counts[tree, node][value] + (bit == value) for value in (0, 1))
        log_kt = sum(math.log((i + 0.5) / (i + 1)) for i in range(zeros))
        log_kt += sum(math.log((i + 0.5) / (zeros + i + 1)) for i in range(ones))
        if len(node) == depth:
            return log_kt
        visited = set() if context is None else {context[: len(node) + 1]}
        log_split = sum(
            log_weight(tree, child) for child in children[tree, node] - visited
        )
        log_split += sum(log_weight(tree, child, context, bit) for child in visited)
        return max(log_kt, log_split) + math.log(
            (1 + math.exp(-abs(log_kt - log_split))) / 2
        )

    for text in texts:
        log_probs = [
            log_weight(t, b"", c, bit) - log_weight(t, b"")
            for t, c, bit in iter_bit_contexts(text)
        ]
        yield sum(log_probs) / math.log(10)


def passes_luhn(digits):
    doubled = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in doubled) % 10 == 0


def find_rule_based_spans(text):
    """Return ``(kind, start, end)`` for each rule-based PII match, sorted by start offset."""

    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
