"""Plain versions of what the corpus operators compute, for small inputs."""

import re
from collections import Counter

FOLD = {i: i + 32 for i in range(65, 91)}
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall((text or "").translate(FOLD))


def shingles(text):
    w = words(text)
    if not w:
        return frozenset()
    return frozenset({tuple(w)} if len(w) < 5 else {tuple(w[i : i + 5]) for i in range(len(w) - 4)})


def alike(a, b, percent=75):
    return 100 * len(a & b) >= percent * len(a | b) > 0


def components(sets):
    """Smallest id reachable through pairs that are alike, per id."""
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in sets:
        for j in sets:
            if i < j and alike(sets[i], sets[j]):
                a, b = find(i), find(j)
                parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in sets}


def without_repeated_lines(docs):
    """doc_id -> text without lines that an earlier line matches."""
    earlier, out = [], {}
    for doc_id, text in sorted(docs):
        kept = []
        for line in (text or "").split("\n"):
            s = frozenset(words(line))
            if not any(alike(s, e) for e in earlier):
                kept.append(line)
            earlier.append(s)
        out[doc_id] = None if text is None else "\n".join(kept)
    return out


def without_repeated_strings(docs, length):
    """doc_id -> bytes outside strings of ``length`` that start twice or more."""
    texts = {d: (t or "").encode() for d, t in docs}
    starts = Counter(b[i : i + length] for b in texts.values() for i in range(len(b) - length + 1))
    out = {}
    for d, b in texts.items():
        gone = set()
        for i in range(len(b) - length + 1):
            if starts[b[i : i + length]] > 1:
                gone.update(range(i, i + length))
        out[d] = bytes(x for i, x in enumerate(b) if i not in gone)
    return out


def passes_luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def strict_spans(text):
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, "email", m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m.group().split(".")):
            found.append((m.start(), 1, "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m.group())
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m.group())) <= 15:
            found.append((m.start(), 3, "phone", m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]
