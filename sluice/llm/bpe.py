"""Byte-pair encoding and decoding by a pair occurrence index.

A batch's distinct words are laid out as one list of symbols. An index maps
every mergeable pair to all its positions in that list; the lowest rank that
has positions is applied to all of them at once, which touches only the
lists of the neighbouring pairs. Each distinct word is thus merged once,
however often it occurs.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterable

import regex
from tokenizers import Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.texts import documents, per_text

#: Encoded words that a task keeps for later texts; older ones are encoded anew.
CACHED_WORDS = 500_000
#: Characters of text that is split into words at a time.
SLAB = 1 << 18

#: Characters beyond Latin, Greek, Cyrillic and general punctuation.
_RARE = re.compile("[^\x00-\u0377\u0400-\u052f\u2000-\u2064]")


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in vocabularies of
    byte-level tokenizers: itself where printable, else the next one free from
    U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


class WordBpe:
    """Encoder and decoder for a ``tokenizers`` file with lower-cased words,
    byte-level symbols and an end-of-word suffix."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.tokens = {i: t for t, i in (vocab | special).items()}
        #: (left, right) -> rank, and rank -> merged symbol.
        self.ranks = {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(model["merges"])}
        self.merged = [vocab[a + b] for a, b in model["merges"]]
        characters = byte_characters()
        self.inner = [vocab[characters[b]] for b in range(256)]
        self.last = [vocab[characters[b] + suffix] for b in range(256)]
        self.special = {t: array("I", [i]).tobytes() for t, i in special.items()}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.split = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.ascii_split = regex.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\x09-\x0d a-z0-9]+")
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """The words of a text without special tokens, normalised."""
        if text.isascii():
            return self.ascii_split.findall(text.lower())
        if _RARE.search(text):
            # Which characters are letters depends on the Unicode version, so the tokenizer's own says.
            text = self.tokenizer.normalizer.normalize_str(text)
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        # Lower case is taken character by character, without the final form of sigma.
        return self.split.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def merge(self, words: Iterable[str]) -> dict[str, bytes]:
        """Token ids of each distinct word, as little-endian 32-bit integers."""
        words = list(dict.fromkeys(words))
        symbols, owner = [], []
        for k, word in enumerate(words):
            data = word.encode()
            symbols += [self.inner[b] for b in data[:-1]]
            symbols.append(self.last[data[-1]])
            owner += [k] * len(data)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        positions: defaultdict[int, list[int]] = defaultdict(list)
        ranks, merged = self.ranks, self.merged

        for i in range(n - 1):
            if owner[i] == owner[i + 1] and (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None:
                positions[rank].append(i)
        active = list(positions)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            places = positions.pop(rank, None)
            if not places:
                continue
            places.sort()
            result, held = merged[rank], set()
            for i in places:
                j = after[i]
                if symbols[i] < 0 or j >= n or owner[j] != owner[i] or ranks.get((symbols[i], symbols[j])) != rank:
                    continue  # one of the pair has been merged meanwhile
                if owner[i] in held:
                    positions[rank].append(i)
                    continue
                symbols[i], symbols[j] = result, -1
                after[i] = k = after[j]
                if k < n:
                    before[k] = i
                for left, right in ((before[i], i), (i, k)):
                    if left < 0 or right >= n or owner[left] != owner[right]:
                        continue
                    new = ranks.get((symbols[left], symbols[right]))
                    if new is not None:
                        if new not in positions:
                            heapq.heappush(active, new)
                        positions[new].append(left)
                        if new < rank:
                            held.add(owner[i])  # that pair comes first in this word
            if rank in positions:
                heapq.heappush(active, rank)

        ids: list[list[int]] = [[] for _ in words]
        for k, symbol in zip(owner, symbols):
            if symbol >= 0:
                ids[k].append(symbol)
        return {word: array("I", x).tobytes() for word, x in zip(words, ids)}

    def parts(self, text: str) -> list[bytes | list[str]]:
        """A text as lists of words and, between them, ids of special tokens."""
        if self.special_split and any(t in text for t in self.special):
            pieces = self.special_split.split(text)
            return [self.special[p] if i % 2 else self.words(p) for i, p in enumerate(pieces)]
        return [self.words(text)]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Token ids of each text, as little-endian 32-bit integers."""
        texts = [self.parts(t) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        known = self.known
        needed = {w for parts in texts for words in parts if isinstance(words, list) for w in words}
        known |= self.merge(w for w in needed if w not in known)
        ids = lambda part: part if isinstance(part, bytes) else b"".join(map(known.__getitem__, part))
        return [b"".join(map(ids, parts)) for parts in texts]

    def decode(self, ids: bytes) -> str:
        """The tokens of these ids, special ones included, set apart by
        spaces: what a tokenizer without a decoder gives."""
        return " ".join(map(self.tokens.__getitem__, array("I", ids)))


def _codec(definition: str):
    codec = WordBpe(definition)

    def convert(texts: Iterable[bytes]):
        slab, size = [], 0
        for text in texts:
            slab.append(text.decode("utf-8", "replace"))
            size += len(text)
            if size >= SLAB:
                yield from ((ids, codec.decode(ids)) for ids in codec.encode(slab))
                slab, size = [], 0
        yield from ((ids, codec.decode(ids)) for ids in codec.encode(slab))

    return convert


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text and the text they decode to: id, ``ids`` (binary,
    little-endian unsigned 32-bit integers) and ``decoded``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file, read on the driver and
    broadcast: its size is that of a vocabulary. Null and empty texts have no
    ids and decode to an empty text; repeated rows are encoded each for
    itself; an empty table gives an empty result.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    return per_text(docs, "ids binary, decoded string", lambda: _codec(definition.value), id_col, text_col)


def token_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the
    text that they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_texts(documents(spark, tables_dir), f"{folder}/word_bpe_49k.json").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
