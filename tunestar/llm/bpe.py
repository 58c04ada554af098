"""Byte-level BPE encoding and decoding with a tokenization automaton.

The automaton's arcs carry tokens, and its states are the tokens read last. A
word has exactly one path whose labels spell it, and that path is the token
sequence that the merges give. Each merge ``u + v -> w`` is one gadget: it adds a
state ``w`` with the arcs of ``v``, adds an arc ``w`` wherever there is an arc
``u``, and removes the arc ``v`` that leaves ``u``.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
# How byte-level BPE files of this family cut text into words.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Transitions and words that a task keeps at most; a full table starts anew.
MOST_ARCS = 400_000
MOST_WORDS = 300_000
# Rows whose results are sent back together.
_ROWS = 500
_NEVER = 1 << 60
_START = -1


class TokenAutomaton:
    """Deterministic automaton over token arcs, compiled from an ordered merge list.

    All gadgets together would make an arc for nearly every pair of tokens. An arc
    only depends on the gadgets for the right parts of its state and the left parts
    of its label, so those are applied, in merge order, when the arc is first asked
    for, and the answer goes into the transition table.
    """

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]):
        self.labels = labels
        self.longest = max(map(len, labels.values()))
        self.formed = {token: -1 for token in labels}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merge_order: dict[tuple[int, int], int] = {}
        self.arcs: dict[int, bool] = {}
        for order, (left, right, whole) in enumerate(merges):
            if whole in self.parts:
                raise ValueError(f"two merges make the token {labels[whole]!r}")
            self.parts[whole] = left, right
            self.formed[whole] = order
            self.merge_order[left, right] = order
        # A merge whose parts an earlier merge always separates makes an idle state.
        self.tokens = {label: token for token, label in labels.items()
                       if (token not in self.parts and len(label) == 1)
                       or (token in self.parts and self._joined(*self.parts[token], self.formed[token]))}

    def _spine(self, token: int, side: int) -> list[int]:
        """The token and its outermost parts on one side, from single byte to whole."""
        found = [token]
        while token in self.parts:
            token = self.parts[token][side]
            found.append(token)
        return found[::-1]

    def _joined(self, state: int, token: int, until: int = _NEVER) -> bool:
        """Whether the gadgets before ``until`` leave an arc ``token`` out of ``state``."""
        lefts, rights = self._spine(state, 1), self._spine(token, 0)
        i = j = 0
        while True:
            cut = self.merge_order.get((lefts[i], rights[j]), _NEVER)
            left = self.formed[lefts[i + 1]] if i + 1 < len(lefts) else _NEVER
            right = self.formed[rights[j + 1]] if j + 1 < len(rights) else _NEVER
            # Where one merge applies to overlapping places, the leftmost comes first.
            if cut < until and cut < left and cut <= right:
                return False
            if left == right == _NEVER:
                return True
            if left <= right:
                i += 1
            else:
                j += 1

    def step(self, state: int, token: int) -> bool:
        """Whether the arc ``token`` leaves ``state``."""
        arc = self.arcs.get(state << 32 | token)
        if arc is None:
            if len(self.arcs) >= MOST_ARCS:
                self.arcs.clear()
            arc = self.arcs[state << 32 | token] = self._joined(state, token)
        return arc

    def encode_word(self, word: bytes) -> list[int]:
        """Tokens of one word: the labels on the only path that spells it."""
        whole = self.tokens.get(word)
        if whole is not None:
            return [whole]
        get, arcs, longest, size = self.tokens.get, self.arcs, self.longest, len(word)
        found: list[int] = []
        closed = set()
        state, at, end = _START, 0, min(size, longest)
        while at < size:
            while end > at:
                token = get(word[at:end])
                if token is not None:
                    arc = state == _START or arcs.get(state << 32 | token)
                    if (self.step(state, token) if arc is None else arc) and (end, token) not in closed:
                        break
                end -= 1
            else:
                # No arc leads on from here: close this state and try a shorter label before it.
                if not found:
                    raise ValueError(f"the vocabulary cannot spell {word[:40]!r}")
                closed.add((at, state))
                length = len(self.labels[found.pop()])
                state, at, end = found[-1] if found else _START, at - length, at - 1
                continue
            found.append(token)
            state, at, end = token, end, min(size, end + longest)
        return found


class _Words(dict):
    """Packed tokens of the words seen so far, emptied when it has grown large."""

    def __init__(self, automaton: TokenAutomaton, most: int = MOST_WORDS):
        super().__init__()
        self.automaton, self.most = automaton, most

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        tokens = self.automaton.encode_word(word.encode())
        packed = struct.pack(f"<{len(tokens)}I", *tokens)
        if len(word) <= 100:
            self[word] = packed
        return packed


class Tokenizer:
    """Encoder and decoder for one byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
        printed = byte_characters()
        labels = {token: bytes(printed[c] for c in text) for text, token in vocabulary.items()
                  if all(c in printed for c in text)}
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges)
        self.automaton = TokenAutomaton(
            labels, [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs])
        self.added = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        self.labels = labels | {token: text.encode() for text, token in self.added.items()}

    def _cut(self, text: str) -> Iterator[tuple[str, int | None]]:
        """The text around added tokens, and those tokens' ids."""
        if not any(added in text for added in self.added):
            yield text, None
            return
        longest_first = sorted(self.added, key=len, reverse=True)
        for part in regex.split("(" + "|".join(map(regex.escape, longest_first)) + ")", text):
            yield part, self.added.get(part)

    def words(self) -> _Words:
        return _Words(self.automaton)

    def encode(self, text: str | None, words: _Words) -> bytes:
        """Tokens of a text as little-endian unsigned 32-bit integers; null counts as empty."""
        find = _word_pattern().findall
        return b"".join(
            b"".join(map(words.__getitem__, find(part))) if added is None else added.to_bytes(4, "little")
            for part, added in self._cut(text or ""))

    def decode(self, tokens: bytes) -> str:
        """Text spelled by the tokens' labels."""
        labels = map(self.labels.__getitem__, np.frombuffer(tokens, "<u4").tolist())
        return b"".join(labels).decode("utf-8", "replace")


def _word_pattern() -> regex.Pattern:
    return regex.compile(WORDS)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes in order for
    the characters from code 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Read a vocabulary file, by default the 50k byte-level one in ``$TOKENIZER_DIR``."""
    return Tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def tokens_and_text(text: Column, tokenizer: Tokenizer) -> Column:
    """Struct of the packed ``tokens`` of a text and the text ``decoded`` from them."""

    @F.pandas_udf("tokens binary, decoded string")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = tokenizer.words()
        for batch in texts:
            for at in range(0, len(batch), _ROWS):
                tokens = [tokenizer.encode(text, words) for text in batch.iloc[at:at + _ROWS]]
                yield pd.DataFrame({"tokens": tokens, "decoded": [tokenizer.decode(t) for t in tokens]})

    return run(text)


def tokenize(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Every document with ``n_tokens``, packed ``tokens`` and the text ``decoded`` from them.

    Columns of these names are replaced. Null texts count as empty and have no
    tokens; rows are neither dropped nor merged.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("n_tokens", "tokens", "decoded")]
    return (documents.select(*kept, tokens_and_text(F.col("text"), tokenizer).alias("_coded"))
            .select(*kept, (F.octet_length("_coded.tokens") / 4).cast("long").alias("n_tokens"),
                    "_coded.tokens", "_coded.decoded"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the tokens and of the decoded text of every document in the data folder."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenize(documents, load_tokenizer()).select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
