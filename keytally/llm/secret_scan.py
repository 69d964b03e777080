"""Finds secrets in texts by their form and by the entropy of their characters.

Three kinds have a known form: assignments to a name like ``password``, access key ids
and long hexadecimal strings.  Other keys and tokens look random: over every window of a
candidate string, the Shannon entropy of its characters is followed by adding one
character and removing another, and stretches above the limit of their character class
are reported.  Candidates that are known to be harmless (UUIDs, words, paths, numbers)
are left out.  Findings of known form are cut out of a candidate first, and each part
that remains is looked at for itself.

Defined results for odd input: a null text is empty; every row is scanned for itself; an
empty table gives an empty result; columns other than doc_id and text are not read.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.common import documents, in_slices, text_or_empty

#: Kinds in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGNED_CHARS = 6
#: Anything that can hold an access key, a long hexadecimal string or a random token.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
#: Character classes, each with the bits per character from which a window is suspect.
#: The fewer symbols a class has, the lower is the entropy of its random strings.  Names
#: in mixed case are as varied as some keys, so the lower limit needs a digit among them.
CLASSES = ((re.compile(r"[0-9A-Fa-f]{20,}"), 2.85), (re.compile(r"[a-z0-9]{20,}"), 3.4),
           (re.compile(r"[A-Z0-9]{20,}"), 3.3), (re.compile(r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])[A-Za-z0-9]{20,}"), 3.6),
           (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 3.9))
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUID
    r"|[-+/_=]*([A-Z]?[a-z]+|[A-Z]+)([-+/_=]+([A-Z]?[a-z]+|[A-Z]+|[0-9]{1,8}))*[-+/_=]*"  # words, paths
    r"|[-+/_=0-9]+")  # numbers, dates, rules
_WEIGHT = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


class Finding(NamedTuple):
    start: int
    kind: int
    end: int
    secret_start: int


def random_stretches(text: str, limit: float) -> Iterator[tuple[int, int]]:
    """Stretches of ``text`` whose windows have an entropy of at least ``limit``."""
    most = WINDOW * (math.log2(WINDOW) - limit)  # sum of n*log2(n) over the counts n
    counts: dict[str, int] = {}
    total, start, end = 0.0, -1, -1
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += _WEIGHT[n + 1] - _WEIGHT[n] if n < WINDOW else 0.0
        if i >= WINDOW - 1:
            if total <= most + 1e-9:
                begin = i - WINDOW + 1
                if start >= 0 and begin > end:
                    yield start, end
                    start = -1
                start, end = (begin if start < 0 else start), i + 1
            old = text[i - WINDOW + 1]
            n = counts[old]
            counts[old] = n - 1
            total += _WEIGHT[n - 1] - _WEIGHT[n]
    if start >= 0:
        yield start, end


def suspect_stretches(string: str) -> list[tuple[int, int]]:
    """Stretches of ``string`` that look random for any character class, joined where they overlap."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted((m.start() + a, m.start() + b) for letters, limit in CLASSES
                             for m in letters.finditer(string) if not ALLOWED.fullmatch(m.group())
                             for a, b in random_stretches(m.group(), limit)):
        if joined and start < joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def parts_between(start: int, end: int, known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of ``start`` to ``end`` outside the ``known`` spans that can fill a window."""
    for a, b in sorted(known):
        if min(a, end) - start >= WINDOW:
            yield start, min(a, end)
        start = max(start, b)
    if end - start >= WINDOW:
        yield start, end


def find_secrets(text: str) -> list[Finding]:
    """All findings in a text, by start and then kind; positions are code points."""
    found = [Finding(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text)
             if m.end(2) - m.start(2) >= ASSIGNED_CHARS]
    known = [(f.start, f.end) for f in found]
    for candidate in CANDIDATE.finditer(text):
        string, at = candidate.group(), candidate.start()
        if string.isalpha() and string.islower():
            if len(string) >= 24:
                found.extend(Finding(at + m.start(), 2, at + m.end(), at + m.start()) for m in HEX.finditer(string))
            continue
        formed = [Finding(at + m.start(), kind, at + m.end(), at + m.start())
                  for kind, form in ((1, ACCESS), (2, HEX)) for m in form.finditer(string)]
        found.extend(formed)
        if not formed and ALLOWED.fullmatch(string):
            continue
        cuts = [(f.start, f.end) for f in formed] + [(a, b) for a, b in known if a < candidate.end() and at < b]
        for start, end in parts_between(at, candidate.end(), cuts):
            if not ALLOWED.fullmatch(text, start, end):
                found.extend(Finding(start + a, 3, start + b, start + a)
                             for a, b in suspect_stretches(text[start:end]))
    return sorted(found)


def spans_text(findings: list[Finding]) -> str:
    """Findings as kind:start:end, joined by commas."""
    return ",".join(f"{KINDS[f.kind]}:{f.start}:{f.end}" for f in findings)


def redact(text: str, findings: list[Finding], mark: str = "[secret]") -> str:
    """The text with each secret replaced; the name it is assigned to stays."""
    parts, done = [], 0
    for start, end in sorted((f.secret_start, f.end) for f in findings):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join(parts) + text[done:]


def scan_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, findings per known form, base_sha256 and spans.

    ``base_sha256`` is the digest of the spans of known form, ``spans`` lists all.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spans = [], [], []
            for _, part in in_slices(x.as_py() for x in batch["text"]):
                for text in part:
                    found = find_secrets(text)
                    base = [f for f in found if f.kind < 3]
                    counts.append([sum(f.kind == kind for f in base) for kind in range(3)])
                    digests.append(hashlib.sha256(spans_text(base).encode()).hexdigest())
                    spans.append(spans_text(found))
            columns = [pa.array(c, pa.int64()) for c in zip(*counts)] or [pa.array([], pa.int64())] * 3
            yield pa.record_batch([batch["doc_id"], *columns, pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                                  ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in text replaced; a column n_chars follows the text."""
    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(lambda text: text and redact(text, find_secrets(text)), na_action="ignore")

    cleaned = docs.withColumn("text", clean("text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each row of the documents table."""
    return scan_documents(documents(spark, base_dir))
