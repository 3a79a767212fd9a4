"""Plain Python versions of what the text operators compute, for comparison on small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def quality(text: str | None) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failed."""
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {r for r, n in Counter(runs).items() if n > 1}
    repeated = {i + k for i, r in enumerate(runs) if r in often for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def contamination(text: str | None, items: list[tuple], width: int = 10) -> tuple[int, int, list[str]]:
    split = lambda x: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(x or ""))
    words, hit, found = split(text), set(), set()
    for item, question in items:
        own = split(question)
        n = min(width, len(own))
        known = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1 if n else 0):
            if tuple(words[i:i + n]) in known:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def repeats(texts: dict, width: int = 35) -> dict:
    """Per document: words, removed words, kept text."""
    words = {k: WORD.findall(t or "") for k, t in texts.items()}
    seen = Counter(tuple(w[i:i + width]) for w in words.values() for i in range(len(w) - width + 1))
    out = {}
    for k, w in words.items():
        gone = {i + j for i in range(len(w) - width + 1) if seen[tuple(w[i:i + width])] > 1 for j in range(width)}
        out[k] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def near_groups(texts: dict, width: int = 4, percent: int = 80) -> dict:
    """Per document: size of its shingle set, smallest document reachable over links."""
    sets = {}
    for k, t in texts.items():
        w = WORD.findall(lower(t or ""))
        sets[k] = {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()}
    top = {k: k for k in sets}

    def root(k):
        while top[k] != k:
            k = top[k]
        return k

    holders = {}
    for k, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(k)
    common = Counter((a, b) for h in holders.values() for i, a in enumerate(h) for b in h[i + 1:])
    for (a, b), n in common.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((root(a), root(b)))
            top[b] = a
    return {k: (len(s), root(k)) for k, s in sets.items()}
