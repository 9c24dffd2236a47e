"""Secret scans: credential patterns, and strings that a tokenizer finds
incompressible.

A byte-pair vocabulary learned from ordinary text packs words and identifiers
into few tokens; keys and passwords fall apart into many. A long unbroken
string with few characters per token is therefore reported, unless it is a
plain number, a UUID, an identifier made of words or a digest.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.texts import documents, per_text

#: Credential patterns in order of precedence: pattern, group whose length
#: counts, least length.
PATTERNS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
OPAQUE = "opaque"

#: How the vocabulary's tokenizer splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_IDENTIFIER = re.compile(
    r"[0-9]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # numbers, UUIDs
    r"|[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}|[0-9a-fA-F]{128}"  # digests of files and commits
    r"|[+/_=-]*([A-Za-z][a-z]+|[A-Z]+|[0-9]{1,4})([+/_=-]+([A-Za-z][a-z]+|[A-Z]+|[0-9]{1,4}))*[+/_=-]*"  # joined words
)

#: Words written together, each of three letters or more.
_CAMEL_CASE = re.compile(r"([a-z]{3,}|[A-Z][a-z]{2,})([A-Z][a-z]{2,})*")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={}
    )


def _finder(ranks: bytes, max_ratio: float):
    encoding = _encoding(ranks)
    assign, access, hexes = (re.compile(p, re.I | re.A if k == "assign" else 0) for k, (p, _, _) in PATTERNS.items())
    hints = ("password", "passwd", "secret", "token", "apikey", "api_key")

    def ratio(text: str) -> float:
        # In pieces, so that one very long string costs linear time.
        return len(text) / sum(len(encoding.encode_ordinary(text[i : i + 1024])) for i in range(0, len(text), 1024))

    def find(data: bytes):
        text = data.decode("utf-8", "replace")
        lower = text.lower()
        spans = []
        searches = [("access", access)] if "AKIA" in text else []
        if any(h in lower for h in hints):
            searches.append(("assign", assign))
        for kind, pattern in (*searches, ("hex", hexes)):
            _, group, least = PATTERNS[kind]
            spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
        for m in _CANDIDATE.finditer(text):
            word = m.group()
            if not (_IDENTIFIER.fullmatch(word) or _CAMEL_CASE.fullmatch(word)) and ratio(word) <= max_ratio:
                spans.append((m.start(), OPAQUE, m.end()))
        order = {k: i for i, k in enumerate((*PATTERNS, OPAQUE))}
        spans.sort(key=lambda s: (s[0], order[s[1]]))
        return ([{"kind": k, "start": a, "end": b} for a, k, b in spans],)

    return lambda texts: map(find, texts)


def find_secrets(
    docs: DataFrame, ranks_path: str, max_ratio: float = 2.2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Possible secrets in every text: id and ``spans`` of kind, start and end
    (in characters, end exclusive), by start.

    Kinds are those of ``PATTERNS``, and ``opaque`` for strings of 20 or more
    characters with at most ``max_ratio`` characters per token of the
    vocabulary at ``ranks_path`` (a tiktoken rank file, read on the driver and
    broadcast: its size is that of a vocabulary).

    Null and empty texts have no spans; repeated rows are scanned each for
    itself; an empty table gives an empty result.
    """
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    return per_text(
        docs, "spans array<struct<kind string, start long, end long>>", lambda: _finder(ranks.value, max_ratio), id_col, text_col
    )


def secret_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Counts of credential patterns in each document, a digest of their
    positions, and the positions of everything found."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = find_secrets(documents(spark, tables_dir), f"{folder}/byte_bpe_50k.tiktoken")
    known = F.filter("spans", lambda s: s["kind"] != OPAQUE)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(kind) for kind in PATTERNS),
        F.sha2(joined(known), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
