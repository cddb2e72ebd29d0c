"""Brute-force reference implementations of the text operators in plain Python."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import xxhash

START, END = "<start>", "<end>"


def encode_utf8(text):
    return (text or "").encode()


def split_words(text):
    return encode_utf8(text).lower().split()


def distinct_docs_by_id(rows):
    """Return the distinct documents sorted by ID, with nulls last."""
    return sorted(set(rows), key=lambda row: math.inf if row[0] is None else row[0])


def simhash(text, shingle_size=3):
    words = split_words(text)
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    bits = "".join(
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    )
    return int(
        "".join(
            "01"[2 * bits[bit_index::64].count("1") > len(shingles)]
            for bit_index in range(64)
        ),
        2,
    )


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def hamming_groups(fingerprints, radius):
    return connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(set(fingerprints), 2)
            if (pair[0] ^ pair[1]).bit_count() <= radius
        ),
    )


def simhash_groups(rows, shingle_size=3, radius=3):
    fingerprints = [simhash(text, shingle_size) for _, text in rows]
    groups = hamming_groups(fingerprints, radius)
    ids_by_group = defaultdict(list)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids_by_group[groups[fingerprint]] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, fingerprint, min(ids_by_group[groups[fingerprint]], default=None))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def remove_repeated_substrings(rows, window_size):
    """Return ``(doc_id, removed spans, remaining bytes)`` for each row."""
    seen, results = set(), {}
    for row in distinct_docs_by_id(rows):
        data = encode_utf8(row[1])
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window_size + 1):
            if data[offset : offset + window_size] in seen:
                removal_mask[offset : offset + window_size] = b"x" * window_size
            seen.add(data[offset : offset + window_size])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results[row] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return [(row[0], *results[row]) for row in rows]


def remove_common_lines(rows, min_documents, min_chars=1, keep_first=False):
    """Return ``(doc_id, cleaned text, line count, dropped line count)`` for each row."""
    keys_by_doc = {
        row: [
            line.strip().decode() for line in encode_utf8(row[1]).lower().split(b"\n")
        ]
        for row in distinct_docs_by_id(rows)
    }
    doc_frequency = Counter(
        key for line_keys in keys_by_doc.values() for key in set(line_keys)
    )
    seen, results = set(), {}
    for row, line_keys in keys_by_doc.items():
        retained_lines = []
        for key, line in zip(line_keys, (row[1] or "").split("\n")):
            if (
                len(key) < min_chars
                or doc_frequency[key] < min_documents
                or (keep_first and key not in seen)
            ):
                retained_lines.append(line)
            seen.add(key)
        results[row] = (
            (
                row[1]
                if len(retained_lines) == len(line_keys)
                else "\n".join(retained_lines)
            ),
            len(line_keys),
            len(line_keys) - len(retained_lines),
        )
    return [(row[0], *results[row]) for row in rows]


class KneserNey:
    """Dict-based interpolated modified Kneser-Ney language model, with one start token per text."""

    def __init__(self, texts, order):
        self.order, raw_counts = order, Counter()
        for text in texts:
            tokens = [START, *split_words(text), END]
            raw_counts.update(
                tuple(tokens[start:end])
                for end in range(2, len(tokens) + 1)
                for start in range(end)[-order:]
            )
        self.unigrams = Counter(
            {ngram[0]: count for ngram, count in raw_counts.items() if len(ngram) == 1}
        )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.counts = {
            ngram: (
                n
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            for ngram, n in raw_counts.items()
        }
        self.discounts = {size: self._discounts(size) for size in range(1, order + 1)}
        self.total, self.spared = Counter(), Counter()
        for ngram, count in self.counts.items():
            self.total[ngram[:-1]] += count
            self.spared[ngram[:-1]] += self.discounts[len(ngram)][min(count, 3)]

    def _discounts(self, size):
        n = Counter(count for ngram, count in self.counts.items() if len(ngram) == size)
        if n[1] and n[2] and n[3]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1.0, 1.5]

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.unigrams) + 1)
        )
        if not self.total[ngram[:-1]]:
            return lower_order_prob
        count = self.counts.get(ngram, 0)
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.spared[ngram[:-1]] * lower_order_prob
        ) / self.total[ngram[:-1]]

    def scores(self, text):
        """Return the token count, in-vocabulary token count, and add-one unigram and Kneser-Ney log10 probabilities."""
        tokens = [START, *split_words(text), END]
        counts = [self.unigrams[token] for token in tokens[1:]]
        smoothed_total = self.unigrams.total() + len(self.unigrams) + 1
        ngrams = (
            tuple(tokens[max(0, end - self.order) : end])
            for end in range(2, len(tokens) + 1)
        )
        unigram_score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in counts
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            unigram_score,
            math.fsum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def shingle_set(text, shingle_size):
    words = split_words(text)
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def jaccard_groups(rows, shingle_size, threshold_pct):
    """Return ``(doc_id, distinct shingle count, minimum ID in its near-duplicate group)`` for each row."""
    shingle_sets = [shingle_set(text, shingle_size) for _, text in rows]
    distinct_sets = sorted(set(shingle_sets) - {frozenset()}, key=len)
    candidate_pairs = (
        pair
        for pair in combinations(distinct_sets, 2)
        if 100 * len(pair[0]) >= threshold_pct * len(pair[1])
    )
    edges = (
        (a, b)
        for a, b in candidate_pairs
        if (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    )
    groups = connected_components(distinct_sets, edges)
    ids_by_group = defaultdict(list)
    for (doc_id, _), shingles in zip(rows, shingle_sets):
        ids_by_group[groups.get(shingles)] += [] if doc_id is None else [doc_id]
    return [
        (
            doc_id,
            len(shingles),
            min(ids_by_group[groups[shingles]], default=None) if shingles else doc_id,
        )
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def find_turn_faults(turns):
    def detect_fault(index, text):
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": turns[index] in turns[:index],
            "truncated": last_char not in ".!?",
        }
        return next((name for name, detected in checks.items() if detected), None)

    return [detect_fault(index, text) for index, (_, text) in enumerate(turns)]


def find_min_cost_repair(turns, exhaustive=False):
    """Search edits from left to right and return the cheapest repair as ``(cost, audit, repaired turns)``.

    Unless ``exhaustive`` is set, prune the candidates after each turn to the best one per final role.
    """

    def encode_roles(repaired):
        return "".join(role[:1] or "-" for role, _ in repaired)

    def extend_candidates(candidates, edits):
        extended = (
            (total + cost, audit + op_code, repaired + added)
            for total, audit, repaired in candidates
            for cost, op_code, added in edits
        )
        return [
            candidate
            for candidate in extended
            if re.fullmatch("s?(ua)*u?", encode_roles(candidate[2]))
        ]

    inserts = [
        (0, "", ()),
        *((2, "I", ((role, ""),)) for role in ("user", "assistant")),
    ]
    candidates = [(0, "", ())]
    for (role, text), fault in zip(turns, find_turn_faults(turns)):
        penalty, edits = int(fault == "truncated"), [(3, "D", ())]
        if fault in (None, "truncated"):
            edits += [
                (penalty, "K", ((role, text),)),
                *(
                    (2 + penalty, "R", ((new_role, text),))
                    for new_role in ("user", "assistant")
                ),
            ]
        candidates = extend_candidates(
            set(extend_candidates(extend_candidates(candidates, inserts), inserts)),
            edits,
        )
        if not exhaustive:
            candidates = {
                encode_roles(candidate[2][-1:]): candidate
                for candidate in sorted(candidates, reverse=True)
            }.values()
    final_candidates = extend_candidates(
        extend_candidates(candidates, inserts), inserts
    )
    return min(
        candidate
        for candidate in final_candidates
        if re.fullmatch("(s?(ua)+)?", encode_roles(candidate[2]))
    )


def build_repair_report(rows):
    """Build the repair report for one conversation's ``(turn, role, text)`` rows.

    Return the counts of missing turns, each fault type and invalid role transitions, followed by the
    repair cost, audit string and SHA-256 digest of the repaired conversation.
    """
    sorted_rows = sorted(
        (-math.inf if turn is None else turn, role or "", text or "")
        for turn, role, text in rows
    )
    turns = [row[1:] for row in sorted_rows]
    turn_numbers = {row[0] for row in rows} - {None}
    missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, audit, repaired = find_min_cost_repair(turns)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (
        missing_turns,
        *map(find_turn_faults(turns).count, ("blank", "duplicate", "truncated")),
        invalid_transitions,
        cost,
        audit,
        digest,
    )
