"""Brute-force reference implementations of the operators."""

import base64
import re
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken
import tokenizers

from railstar.llm.bpe import SPLIT_PATTERN
from railstar.llm.queries import MULTILINGUAL_RANKS, TRAINING_TOKENIZER, vocabulary_path


def build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@cache
def multilingual_encoder():
    lines = Path(vocabulary_path(MULTILINGUAL_RANKS)).read_bytes().splitlines()
    return build_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@cache
def library_encoder(name=TRAINING_TOKENIZER):
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_groups(texts, threshold):
    shingle_sets = dict(enumerate(map(shingles, texts)))
    min_jaccard = Fraction(str(threshold))
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and overlap
        >= min_jaccard * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    roots = connected_components(shingle_sets, edges)
    return [
        (node, len(shingle_sets[node]), root, node == root)
        for node, root in roots.items()
    ]


def without_repeated_runs(texts, min_lines, min_chars, min_documents):
    """Remove repeated line runs, checking every length (the operator only checks short runs)."""
    line_sets = (
        {line.strip(" \t\v\f\r") for line in (text or "").split("\n")} for text in texts
    )
    doc_freq = Counter(line for lines in line_sets for line in lines)
    common_lines = {
        line
        for line, count in doc_freq.items()
        if min_documents and count >= min_documents
    }
    seen, results = set(), []
    for text in texts:
        lines, drop_indices = (text or "").split("\n"), set()
        nonblank_lines = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\v\f\r"))
        ]
        for start, stop in combinations(range(len(nonblank_lines) + 1), 2):
            indices, run = zip(*nonblank_lines[start:stop])
            is_long = len(run) >= min_lines or sum(map(len, run)) >= min_chars
            if run in seen and (is_long or common_lines.issuperset(run)):
                drop_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(run)
        deduplicated = "\n".join(
            line for i, line in enumerate(lines) if i not in drop_indices
        )
        results.append(deduplicated if drop_indices else text)
    return results


def _extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_card_number(value):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(_extract_digits(value)))
    )
    return (
        14 <= len(_extract_digits(value)) <= 19
        and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
    )


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", lambda match: _is_card_number(match[0])),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match[0])) <= 15,
    ),
}


def find_pattern_spans(text, rules):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
