"""Naive reference implementations of the corpus operators, used as test oracles."""

import re
from collections import Counter, defaultdict

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_for_index(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def word_ngrams(words, ngram_size):
    """Return all word n-grams. Non-empty input shorter than ngram_size yields a single n-gram."""
    starts = range(max(len(words) - ngram_size + 1, min(len(words), 1)))
    return [tuple(words[start : start + ngram_size]) for start in starts]


def quality_measures(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 2 * len(repeated) > len(words),
    }


def near_duplicate_groups(texts, shingle_size, threshold_pct=80):
    """Map each id to its shingle count and the smallest id in its connected component."""
    shingle_sets = {
        doc_id: set(
            word_ngrams(
                split_on_whitespace((text or "").translate(_LOWER)), shingle_size
            )
        )
        for doc_id, text in sorted(texts.items())
    }
    parents = {doc_id: doc_id for doc_id in shingle_sets}
    postings = defaultdict(list)

    def find_root(doc_id):
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for doc_id, shingles in shingle_sets.items():
        overlaps = Counter(
            other_id for shingle in shingles for other_id in postings[shingle]
        )
        for other_id, overlap in overlaps.items():
            if 100 * overlap >= threshold_pct * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                min_root, max_root = sorted((find_root(doc_id), find_root(other_id)))
                parents[max_root] = min_root
        for shingle in shingles:
            postings[shingle].append(doc_id)
    return {
        doc_id: (len(shingles), find_root(doc_id))
        for doc_id, shingles in shingle_sets.items()
    }


def contamination(texts, items, ngram_size):
    """Map each id to its word count, matched word count and matching benchmark item ids."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in word_ngrams(tokenize_for_index(text), ngram_size):
            items_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in items_by_ngram}
    results = {}
    for doc_id, text in texts.items():
        words = tokenize_for_index(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := items_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids - {None}
        results[doc_id] = (len(words), len(hit_positions), sorted(map(str, item_ids)))
    return results


def proximity_matches(words, terms, slop):
    """Yield the (start, end) span of every match, greedily taking each term's earliest position."""
    for start in (i for i, word in enumerate(words) if word == terms[0]):
        remaining_terms = list(terms)
        for end, word in enumerate(words[start : start + len(terms) + slop], start + 1):
            if word == remaining_terms[0]:
                remaining_terms.pop(0)
                if not remaining_terms:
                    yield start, end
                    break


def find_longest_previous_matches(sequences):
    """Map each (sequence, offset) to the length of its longest previous factor, if it has one."""
    seen_suffixes = defaultdict(list)
    match_lengths = {}
    for seq_id, symbols in sorted(sequences.items()):
        for offset, symbol in enumerate(symbols):
            if seen_suffixes[symbol]:
                match_lengths[seq_id, offset] = max(
                    shared_length(symbols[offset:], s) for s in seen_suffixes[symbol]
                )
            seen_suffixes[symbol].append(symbols[offset:])
    return match_lengths


def shared_length(one, other):
    mismatches = (i for i, (a, b) in enumerate(zip(one, other)) if a != b)
    return next(mismatches, min(len(one), len(other)))


def remove_repeated_spans(texts, min_chars):
    lines_by_doc = {
        doc_id: text.split("\n") for doc_id, text in texts.items() if text is not None
    }
    nonblank_lines = {
        doc_id: [
            (i, line.strip(" \t\v\f\r"))
            for i, line in enumerate(lines)
            if split_on_whitespace(line)
        ]
        for doc_id, lines in lines_by_doc.items()
    }
    removed_indices = defaultdict(set)
    sequences = {
        doc_id: [line for _, line in lines] for doc_id, lines in nonblank_lines.items()
    }
    for (doc_id, offset), length in find_longest_previous_matches(sequences).items():
        run = nonblank_lines[doc_id][offset : offset + length]
        if sum(len(line) for _, line in run) >= min_chars:
            removed_indices[doc_id].update(range(run[0][0], run[-1][0] + 1))
    return texts | {
        doc_id: "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices[doc_id]
        )
        for doc_id, lines in lines_by_doc.items()
    }
