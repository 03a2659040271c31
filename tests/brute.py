"""Plain-Python versions of the cleaning rules, used as test oracles."""

from __future__ import annotations

import regex

TOKEN = regex.compile(r"[\p{L}\p{M}\p{N}_]+|[^\s\p{Z}]")
WORD = regex.compile(r"[\p{L}\p{M}\p{N}_]+")


def tokenize(text):
    return TOKEN.findall(text or "")


def segment(tokens, lexicon, max_len=3):
    out, i = [], 0
    while i < len(tokens):
        for k in range(max_len, 1, -1):
            run = tokens[i:i + k]
            if len(run) == k and all(WORD.fullmatch(t) for t in run) and "_".join(run) in lexicon:
                out.append("_".join(run))
                i += k
                break
        else:
            out.append(tokens[i])
            i += 1
    return out


def slang_map(rows):
    """rows: (line_no, slang, expansion); the lowest line wins."""
    best = {}
    for line_no, slang, expansion in sorted(rows, key=lambda r: r[0]):
        best.setdefault(slang, expansion)
    return best


def expand(tokens, slang):
    out = []
    for t in tokens:
        if t in slang:
            out.extend(w for w in (slang[t] or "").split(" ") if w)
        else:
            out.append(t)
    return out


def clean(text, lexicon, slang, stop):
    return " ".join(t for t in expand(segment(tokenize(text), lexicon), slang) if t not in stop)
