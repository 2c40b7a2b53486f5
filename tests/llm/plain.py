"""The operators' results computed the obvious way in plain Python, on few rows."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import xxhash

SPACE = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def keep_first_lines(docs, min_chars=10):
    """{id: (lines, dropped, text)}"""
    holders = defaultdict(set)
    keys = {i: [line.strip(SPACE).translate(LOWER) for line in (t or "").split("\n")] for i, t in docs}
    for i, lines in keys.items():
        for line in lines:
            holders[line].add(i)
    out = {}
    for i, text in docs:
        gone = [len(k) >= min_chars and len(holders[k]) > 1 and min(holders[k]) != i for k in keys[i]]
        out[i] = len(gone), sum(gone), "\n".join(line for line, g in zip((text or "").split("\n"), gone) if not g)
    return out


def fingerprint(text, k=3):
    words = (text or "").translate(LOWER)
    words = [w for w in re.split(f"[{SPACE}]+", words) if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + k]).encode(), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def simhash_components(docs, max_bits=3):
    """{id: (fingerprint, smallest reachable id)}"""
    prints = {i: fingerprint(t) for i, t in docs}
    by_print = defaultdict(list)
    for i, f in prints.items():
        by_print[f].append(i)
    parent = {f: f for f in by_print}

    def root(f):
        while parent[f] != f:
            f = parent[f]
        return f

    values = np.array(list(by_print), dtype=np.uint64)
    for f in by_print:
        for g in values[np.bitwise_count(values ^ np.uint64(f)) <= max_bits]:
            parent[root(int(g))] = root(f)
    least = {}
    for i, f in prints.items():
        least[root(f)] = min(least.get(root(f), i), i)
    return {i: (f, least[root(f)]) for i, f in prints.items()}


def benchmark_overlap(docs, items, size=10):
    """{id: (words, hit words, sorted items)}"""
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: word.findall((t or "").translate(LOWER))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows[tuple(w[i : i + size])].add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for at in range(len(w) - n + 1):
                if tuple(w[at : at + n]) in windows:
                    hit.update(range(at, at + n))
                    found |= windows[tuple(w[at : at + n])]
        out[i] = len(w), len(hit), sorted(found)
    return out


def luhn(digits):
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def strict_personal_data(text):
    """[(kind, start, end)] by kind, then start."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    return [(kind, m.start(), m.end()) for kind, p, good in rules for m in re.finditer(p, text or "") if good(m[0])]


def spans_text(spans):
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def token_pieces(docs, tokenizer, size):
    """{(id, piece): (start, length, crc32)}"""
    out = {}
    for i, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, at in enumerate(range(0, len(ids), size)):
            part = np.array(ids[at : at + size], "<u4")
            out[i, piece] = at, len(part), zlib.crc32(part.tobytes())
    return out


def packing_faults(rows, size):
    """What is wrong with placed pieces ``(sequence, offset, length)``: gaps, overlaps or overflow."""
    faults, filled = [], Counter()
    for sequence, offset, length in sorted(rows):
        if offset != filled[sequence]:
            faults.append((sequence, offset))
        filled[sequence] += length
    return faults + [s for s, n in filled.items() if n > size]


def spot_signatures(text, anchors, stretch=8):
    """Hashes of the two words after each run of anchors, and of those that begin a long stretch without any."""
    marked = []
    for word in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER)):
        if word not in anchors:
            marked.append(word)
        elif marked[-1:] != ["|"]:
            marked.append("|")
    chains = []
    for i, word in enumerate(marked):
        content, near = [w for w in marked[i : i + 4] if w != "|"][:2], marked[i : i + stretch]
        if (word == "|" and len(content) == 2) or (len(near) == stretch and "|" not in near):
            chains.append("".join(w + " " for w in content))
    chains = chains or [" " + "".join(w + " " for w in marked if w != "|")]
    return {xxhash.xxh64_intdigest(c.encode(), 42) & 0xFFFFFFFF for c in chains}


def toxicity_activation(words, model, buckets_of):
    """The network applied window by window to a whole text, zeros after its end."""
    vectors = [model.embedding[buckets_of(w)].mean(0) for w in words]
    vectors += [np.zeros(model.embedding.shape[1])] * (max(map(len, model.filters)) - 1)
    pooled = []
    for bank in model.filters:
        windows = [sum(vectors[at + j] @ part for j, part in enumerate(bank)) for at in range(len(vectors) - len(bank) + 1)]
        pooled.append(np.max(windows, axis=0))
    return float(np.maximum(np.concatenate(pooled), 0) @ model.output + model.bias)


def class_steps(texts, class_of, classes, unseen=0.1):
    """log10 of P(class | class before) / size of the class, from texts given as lists of words."""
    pairs, words = Counter(), {w for t in texts for w in t}
    for text in texts:
        pairs.update(zip([0, *[class_of[w] for w in text[:-1]]], [class_of[w] for w in text]))
    first = [sum(pairs[c, d] for d in range(classes)) for c in range(classes)]
    size = [sum(pairs[d, c] for d in range(classes)) + unseen * (sum(class_of[w] == c for w in words) + 1) for c in range(classes)]
    return [[np.log10((pairs[c, d] + 0.5) / (first[c] + 0.5 * classes) / size[d]) for d in range(classes)] for c in range(classes)]


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def word_pairs(n):
    return combinations(range(n), 2)
