"""Personal data in texts, by weak supervision.

Four kinds of spans with a firm format (e-mail addresses, IP addresses, card and phone numbers) are
always reported. Looser candidates, such as spelled-out addresses or phone numbers without a country
code, are put to labelers: formats, gazetteers and the words around a span each vote for,
against or not at all. Expectation-maximisation estimates how reliable each labeler is from the
votes, with the firm spans as known personal data, and the resulting probabilities train a logistic
classifier that decides.
"""

from __future__ import annotations

import bisect
import hashlib
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hatelens.llm.common import id_and_text, read_corpus_table, slices, stored

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

HIDDEN_EMAIL = re.compile(
    r"(?<![\w.])[A-Za-z0-9._-]{2,64} ?(?:@|\(at\)|\[at\]| at ) ?[A-Za-z0-9-]{2,63}"
    r"(?: ?(?:\(dot\)|\[dot\]| dot ) ?[A-Za-z0-9-]{2,63}){1,3}(?!\w)", re.IGNORECASE)
NUMBER_GROUPS = re.compile(r"(?<![\w.+-])\(?[0-9]{2,5}\)?(?:[ .-]{1,2}[0-9]{2,5}){2,4}(?![\w-])")
#: Numbers of 8 to 15 digits in two groups or unbroken.
LONG_GROUPS = re.compile(r"(?<![\w.+-])\(?(?:%s|[0-9]{8,15}\)?)(?![\w-])" % "|".join(
    rf"[0-9]{{{n}}}\)?[ .-]{{1,2}}[0-9]{{{max(2, 8 - n)},{15 - n}}}" for n in range(2, 14)))

#: Top-level domains of most addresses.
DOMAIN_ENDINGS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "it", "uk", "vn", "eu", "ch", "at"}
#: Words beside contact details, and words beside numbers that only look like them.
CONTACT_WORDS = re.compile(r"\b(?:e-?mail|mail|contact|write|phone|tel|call|fax|mobile|reach|card|visa|telefon|correo|courriel)\b", re.I)
OTHER_WORDS = re.compile(r"\b(?:version|isbn|issn|page|pages|chapter|figure|table|order|serial|build|rfc|pp|vol)\b", re.I)
CONTEXT = 40

#: The highest probability of a candidate on which no labeler votes: without evidence, a number is just a number.
MOST_LIKELY_UNASKED = 0.4


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with the local part before it and a domain after it, in time linear in the text."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def firm_spans(text: str) -> list[tuple[str, int, int]]:
    """The spans (kind, start, end) with a firm format, by kind and start."""
    found = [("email", *span) for span in _emails(text)]
    for match in IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 8 <= len(re.sub("[^0-9]", "", match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def _ending_vote(address: str) -> str:
    return "+" if re.split(r"[^A-Za-z0-9-]+", address.lower().rstrip(")]"))[-1] in DOMAIN_ENDINGS else "-"


def _surrounding_votes(text: str, start: int, end: int) -> str:
    """The votes of the context and border labelers."""
    before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    near = "+" if CONTACT_WORDS.search(before) else "-" if OTHER_WORDS.search(before) else "0"
    return near + ("-" if re.match(r"\s*[%$€=*/^]", after) or re.search(r"[%$€=*/^#]\s*$", before) else "0")


def known_votes(text: str, firm: list[tuple[str, int, int]]) -> list[tuple[str, str]]:
    """Kind and votes of the firm e-mail addresses and phone numbers, without votes on the format that they were found by."""
    return [(kind, "0" + (_ending_vote(text[start:end]) if kind == "email" else "0") + _surrounding_votes(text, start, end))
            for kind, start, end in firm if kind in ("email", "phone")]


def merged_ranges(spans: list[tuple[str, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover, in order."""
    starts, ends = [], []
    for _, start, end in sorted(spans, key=lambda span: span[1]):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def loose_candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int, str]]:
    """Other spans that may be personal data, each with its votes and shape as a short code.

    The first four characters are the votes of the format, gazetteer, context and border labelers
    (+, - or 0); the rest is the shape: the number of digits in steps and the separators.
    """
    found = []
    starts, ends = merged_ranges(taken)
    ungrouped = NUMBER_GROUPS.sub(lambda match: "\n" * len(match[0]), text)
    for kind, pattern, searched in (("email", HIDDEN_EMAIL, text), ("phone", NUMBER_GROUPS, text), ("phone", LONG_GROUPS, ungrouped)):
        for match in pattern.finditer(searched):
            start, end = match.span()
            after = bisect.bisect_right(ends, start)
            if after < len(starts) and starts[after] < end:
                continue
            digits = re.sub("[^0-9]", "", match[0])
            if kind == "email":
                shaped = "+" if re.search(r"[(\[](?:at|dot)[)\]]", match[0], re.I) else "-" if match[0].count(" ") > 3 else "0"
                listed = _ending_vote(match[0])
            else:
                shaped = "-" if not 9 <= len(digits) <= 12 else "0" if match[0].isdigit() else "+"
                listed = "+" if match[0][0] in "(0" else "-" if digits[:2] in ("19", "20") else "0"
            separators = "".join(sorted(set(re.sub(r"[\w]", "", match[0]))))[:4]
            found.append((kind, start, end, f"{shaped}{listed}{_surrounding_votes(text, start, end)}{min(len(digits), 16) // 4}{separators}"))
    return found


def _span_text(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(
        spans, key=lambda span: (KINDS.index(span[0]), span[1])))


CANDIDATES = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("code", pa.string())]))
KNOWN = pa.list_(pa.struct([("kind", pa.string()), ("code", pa.string())]))


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        firm, loose, known = [], [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            firm.append(firm_spans(text))
            loose.append([dict(zip(("kind", "start", "end", "code"), c)) for c in loose_candidates(text, firm[-1])])
            known.append([dict(zip(("kind", "code"), k)) for k in known_votes(text, firm[-1])])
        counts = [pa.array([sum(s[0] == kind for s in spans) for spans in firm], pa.int64()) for kind in KINDS]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *counts, pa.array([_span_text(spans) for spans in firm]), pa.array(loose, CANDIDATES),
             pa.array(known, KNOWN)],
            ["doc_id", *[f"n_{kind}" for kind in KINDS], "firm", "loose", "known"])


def vote_reliabilities(votes: np.ndarray, counts: np.ndarray, known: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each row of votes (1, -1 or 0) marks personal data.

    Expectation-maximisation over how often each labeler is right when it votes; ``counts`` is how
    often each row occurs. Majorities are the starting point. Rows that are ``known`` to be personal
    data stay so, and no labeler counts against its own vote, so the two classes can't swap.
    """
    truth = np.where(known, 1, 1 / (1 + np.exp(-votes.sum(axis=1, dtype=float))))
    cast = (np.abs(votes) * counts[:, None]).sum(axis=0)
    for _ in range(rounds):
        share = np.clip((truth * counts)[~known].sum() / counts[~known].sum(), 0.01, MOST_LIKELY_UNASKED)
        right = (np.where(votes > 0, truth[:, None], 1 - truth[:, None]) * np.abs(votes) * counts[:, None]).sum(axis=0)
        right = np.clip((right + 2) / (cast + 3), 0.5, 0.99)
        odds = np.log(share / (1 - share)) + votes @ np.log(right / (1 - right))
        truth = np.where(known, 1, 1 / (1 + np.exp(-odds)))
    return truth


def accepted_codes(groups: list[tuple[str, str, int]], known: list[tuple[str, str, int]]) -> set[tuple[str, str]]:
    """Train the span classifier on counted (kind, code) groups and return those it accepts.

    ``known`` has the counted votes of spans that are personal data for certain.
    """
    accepted = set()
    for kind in KINDS:
        own = [(code, n) for k, code, n in groups if k == kind]
        if not own:
            continue
        sure = [(code, n) for k, code, n in known if k == kind]
        votes = np.array([[{"+": 1, "-": -1, "0": 0}[v] for v in code[:4]] for code, _ in own + sure])
        truth = vote_reliabilities(votes, np.array([n for _, n in own + sure], float), np.arange(len(votes)) >= len(own))[:len(own)]
        counts = np.array([n for _, n in own], float)
        names = sorted({f"{i}{c}" for code, _ in own for i, c in enumerate(code[:5])} | {c for code, _ in own for c in code[5:]})
        features = np.array([[1.0] + [float(name in {f"{i}{c}" for i, c in enumerate(code[:5])} | set(code[5:]))
                                      for name in names] for code, _ in own])
        weights = np.zeros(features.shape[1])
        for _ in range(25):  # Newton steps on soft labels
            chance = 1 / (1 + np.exp(-features @ weights))
            slope = features.T @ (counts * (truth - chance)) - 0.1 * weights
            curve = (features * (counts * chance * (1 - chance))[:, None]).T @ features + 0.1 * np.eye(len(weights))
            weights += np.clip(np.linalg.solve(curve, slope), -2, 2)
        accepted |= {(kind, code) for (code, _), score in zip(own, features @ weights) if score > 0}
    return accepted


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each document (doc_id, text).

    Returns one row per input row: doc_id, the number of firm spans of each kind, base_sha256 (of
    the firm spans written as kind:start:end) and spans (all spans, written so). Offsets are code
    points, the end exclusive. Null and empty texts have no spans; repeated rows and rows without
    an id are treated like any other.
    """
    found = stored(id_and_text(docs).mapInArrow(
        _found, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, firm string, "
        "loose array<struct<kind: string, start: bigint, end: bigint, code: string>>, "
        "known array<struct<kind: string, code: string>>"), "personal-data")
    # Codes have few values by construction, whatever the number of candidates.
    groups, known = ([(row["kind"], row["code"], row["count"]) for row in found.select(F.explode(column).alias("c"))
                      .groupBy("c.kind", "c.code").count().orderBy("kind", "code").collect()] for column in ("loose", "known"))
    accepted = accepted_codes(groups, known)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, hashes = [], []
            for firm, loose in zip(batch.column("firm").to_pylist(), batch.column("loose").to_pylist()):
                hashes.append(hashlib.sha256(firm.encode()).hexdigest())
                more = [(c["kind"], c["start"], c["end"]) for c in loose if (c["kind"], c["code"]) in accepted]
                own = [(k, int(a), int(b)) for k, a, b in (span.split(":") for span in firm.split(",") if span)]
                spans.append(_span_text(own + more))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(hashes, pa.string()), pa.array(spans, pa.string())],
                [*batch.schema.names[:5], "base_sha256", "spans"])

    return found.mapInArrow(joined, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                                    "base_sha256 string, spans string")


def find_corpus_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the whole documents table."""
    return find_personal_data(read_corpus_table(spark, data_dir, "documents"))
