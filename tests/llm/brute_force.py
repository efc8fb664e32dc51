"""Brute-force reference implementations that compute the operators' expected results."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import cache
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise
from math import inf
from os.path import commonprefix

from xxhash import xxh64_intdigest

from loantape.llm.quality_rules import (
    BOILERPLATE_PHRASES,
    MENU_ITEMS,
    LICENSE_NOTICE_MARKERS,
)

Document = tuple[int | None, str | None]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def id_order(doc_id: int | None) -> float:
    return inf if doc_id is None else doc_id


def text_measures(text: str | None) -> tuple[int, int, int, int, int, bool]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def find_line_violation(line: str) -> str | None:
    n_words, lowered = len(words(line)), line.lower()
    letter_positions = [i for i, char in enumerate(lowered) if char.isalpha()] or [0]
    n_separators = len(re.findall(r"(?a)\s[|>»›•·/]\s", line))
    if (
        n_separators >= max(2, 0.2 * n_words)
        or lowered[letter_positions[0] : letter_positions[-1] + 1] in MENU_ITEMS
    ):
        return "navigation"
    boilerplate_chars = sum(
        len(phrase) * lowered.count(phrase) for phrase in BOILERPLATE_PHRASES
    )
    license_patterns = (
        rf"(?<![^\W\d_]){re.escape(marker)}(?![^\W\d_])"
        for marker in LICENSE_NOTICE_MARKERS
    )
    if boilerplate_chars and n_words <= 30:
        if 100 * boilerplate_chars >= 40 * len(line) or any(
            re.search(pattern, lowered) for pattern in license_patterns
        ):
            return "boilerplate"
    has_sentence_end = any(
        word.rstrip("'\"”’»)]").endswith(tuple(".!?…")) for word in words(line)
    )
    n_symbol_runs = len(re.findall(r"[#*$%&|<>]+|[!?]{2,}", line))
    if n_words and (
        n_symbol_runs > max(1, 0.3 * n_words)
        or not (has_sentence_end or set(line) & set("。！？؟।"))
    ):
        return "punctuation"
    return None


def apply_quality_rules(text: str | None) -> tuple[bool, str]:
    """Return whether a document passes the rules, and its text with violating lines removed."""
    cleaned = "\n".join(
        line for line in (text or "").split("\n") if not find_line_violation(line)
    )
    return (
        not text_measures(text)[-1] and 2 * len(words(cleaned)) >= len(words(text)),
        cleaned,
    )


def simhash(text: str | None) -> int:
    tokens = words(ascii_lower(text))
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in bit_columns),
        2,
    )


def hamming_groups(values: set[int], radius: int) -> list[set[int]]:
    groups: list[set[int]] = []
    for value in values:
        neighbors = [
            g for g in groups if any((value ^ v).bit_count() <= radius for v in g)
        ]
        groups = [g for g in groups if g not in neighbors] + [{value}.union(*neighbors)]
    return groups


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@cache
def triples(line: str) -> int:
    return sum({1 << hash(line[i : i + 3]) % 2048 for i in range(len(line) - 2)})


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    # Trigram prefilter: a single edit changes at most three trigrams.
    if (triples(left) & ~triples(right)).bit_count() > 3 * max_edits:
        return False
    suffix_pairs, edit_offsets = {(left, right)}, ((1, 1), (1, 0), (0, 1))
    for _ in range(max_edits):
        with_prefix_lengths = (
            (a, b, len(commonprefix([a, b]))) for a, b in suffix_pairs
        )
        suffix_pairs = {
            (a[n + i :], b[n + j :])
            for a, b, n in with_prefix_lengths
            for i, j in edit_offsets
        }
    return any(a == b for a, b in suffix_pairs)


def without_repeated_lines(
    documents: Sequence[Document], max_edits: int, chars_per_edit: int = 0
) -> list[Document]:
    seen_by_length = defaultdict(set)

    def is_near_duplicate(line: str, seen_line: str) -> bool:
        edit_budget = (
            min(len(line), len(seen_line)) // chars_per_edit
            if chars_per_edit
            else max_edits
        )
        return line == seen_line or is_within_edit_distance(
            line, seen_line, min(max_edits, edit_budget)
        )

    def should_keep(line: str) -> bool:
        lengths = range(len(line) - max_edits, len(line) + max_edits + 1)
        is_duplicate = any(
            is_near_duplicate(line, seen) for n in lengths for seen in seen_by_length[n]
        )
        seen_by_length[len(line)].add(line)
        return not is_duplicate

    doc_lines = (
        (doc_id, (text or "").split("\n")) for doc_id, text in sorted(documents)
    )
    return [
        (doc_id, "\n".join(s for s in lines if not words(s) or should_keep(s)))
        for doc_id, lines in doc_lines
    ]


def deduplicate_passages(documents: Sequence[Document], window: int) -> list[tuple]:
    """Return each document's ID, removed spans and remaining bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    first_doc_by_window: dict[bytes, float] = {}
    for doc_id, text in sorted(texts, key=lambda row: id_order(row[0])):
        for i in range(len(text) - window + 1):
            first_doc_by_window.setdefault(text[i : i + window], id_order(doc_id))
    results = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if first_doc_by_window[text[i : i + window]] < id_order(doc_id):
                removal_mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(byte for byte, removed in zip(text, removal_mask) if not removed),
            )
        )
    return results


def collocations(
    rows: Sequence[tuple[str | None, str | None]],
    min_count: int,
    max_words: int,
    top: int,
) -> list[tuple]:
    """Return the top-ranked phrases per language from (language, text) rows."""
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            tokens = tuple(words(clause))
            counts_by_lang["und" if lang is None else lang].update(
                tokens[i : i + n]
                for n in range(1, max_words + 1)
                for i in range(len(tokens) - n + 1)
            )
    ranked = []
    for lang, counts in sorted(counts_by_lang.items()):
        candidates = [
            phrase
            for phrase in counts
            if len(phrase) > 1 and counts[phrase] >= min_count
        ]
        nested = {
            longer[i:j]
            for longer in candidates
            for i in range(len(longer))
            for j in range(i + 2, len(longer) + bool(i))
            if 100 * counts[longer] >= 80 * counts[longer[i:j]]
        }
        total_words, scored = (
            sum(counts[phrase] for phrase in counts if len(phrase) == 1),
            [],
        )
        for phrase in set(candidates) - nested:
            split_counts = [
                (counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
            ]
            scores = [2_000_000 * counts[phrase] // sum(pair) for pair in split_counts]
            weakest_split = split_counts[scores.index(min(scores))]
            scored.append(
                (
                    " ".join(phrase),
                    counts[phrase],
                    *weakest_split,
                    total_words,
                    min(scores),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(scored[:top], start=1)]
    return ranked


def conversation_report(
    rows: Sequence[tuple[int | None, str | None, str | None]],
) -> tuple:
    """Return the fault counts, repair cost, audit and digest for one conversation's (turn, role, text) rows."""
    ordered = sorted(
        (-inf if turn is None else turn, role or "", text or "")
        for turn, role, text in rows
    )
    messages = [row[1:] for row in ordered]
    faults = []
    for position, (role, text) in enumerate(messages):
        checks = {
            "blank": not words(text),
            "duplicate": (role, text) in messages[:position],
            "truncated": not "".join(words(text)).endswith((".", "!", "?")),
        }
        faults.append(
            next((name for name, has_fault in checks.items() if has_fault), None)
        )
    turns = {turn for turn, _, _ in rows if turn is not None}
    cost, audit, repaired = find_min_cost_repair(messages, faults)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        ),
        cost,
        audit,
        sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )


def find_min_cost_repair(
    messages: Sequence[tuple[str, str]], faults: Sequence[str | None]
) -> tuple:
    """Search edit sequences in (cost, audit) order until one yields a valid conversation."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, repaired = heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if position == len(messages) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, repaired
        if (position, role_initials[-1:]) in visited or not re.fullmatch(
            "s?(ua)*u?", role_initials
        ):
            continue
        visited.add((position, role_initials[-1:]))
        for role in ("user", "assistant"):
            heappush(queue, (cost + 5, audit + "I", position, (*repaired, (role, ""))))
        if position < len(messages):
            heappush(queue, (cost + 2, audit + "D", position + 1, repaired))
        if position < len(messages) and faults[position] in (None, "truncated"):
            (original_role, text), penalty = messages[position], 5 * bool(
                faults[position]
            )
            for edit, role, edit_cost in (
                ("K", original_role, 0),
                ("R", "user", 1),
                ("R", "assistant", 1),
            ):
                next_state = (
                    cost + edit_cost + penalty,
                    audit + edit,
                    position + 1,
                    (*repaired, (role, text)),
                )
                heappush(queue, next_state)


def mix_bits(value: int) -> int:
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        value = (value ^ value >> 32) * multiplier % 2**64
    return value ^ value >> 32


def weighted_fingerprint(text: str | None) -> int:
    encoded_words = [word.encode() for word in words(ascii_lower(text))]
    unigrams = [(xxh64_intdigest(word), min(len(word), 12)) for word in encoded_words]
    bigrams = [(mix_bits(a) + b, m + n) for (a, m), (b, n) in pairwise(unigrams)]
    votes = [0] * 64
    for (feature_hash, length), count in Counter(unigrams + bigrams).items():
        bits = mix_bits((feature_hash * 32 + length) % 2**64)
        weight = length * count.bit_length()
        for bit in range(64):
            votes[bit] += weight if bits >> bit & 1 else -weight
    return sum(1 << bit for bit in range(64) if votes[bit] > 0)
