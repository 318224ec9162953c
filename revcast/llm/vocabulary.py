"""Byte-pair encoders for the two kinds of public vocabulary file.

Both give the ids that the ``tokenizers`` library gives for the file with
``add_special_tokens=False``, several times faster.
"""

from __future__ import annotations

import functools
import json
import os
import re
import sys
import unicodedata
from array import array

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from revcast.llm.support import Memo

BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_BPE_FILE = "word_bpe_49k.json"

#: The split rules that belong to the two vocabularies.
BYTE_BPE_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_BPE_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: Packed ids take two bytes: both vocabularies have fewer than 65,536 entries.
PACKED = np.dtype("<u2")
WORD_END = b"\xff"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files spell bytes as printable letters: printable Latin-1
    bytes as themselves, the others as the letters from U+0100 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def _vocabulary(path: str) -> tuple[dict[str, int], dict[str, int]]:
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    return {k: v for k, v in content["model"]["vocab"].items() if k not in special}, special


def pack(ids: list[int]) -> bytes:
    packed = array("H", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def widen(packed: bytes) -> bytes:
    """Packed ids as little-endian unsigned 32-bit integers."""
    return np.frombuffer(packed, PACKED).astype("<u4").tobytes()


class ByteBpe:
    """Byte-level BPE over the raw text."""

    def __init__(self, path: str):
        vocabulary, self.special = _vocabulary(path)
        byte_of = _byte_of_letter()
        ranks = {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items()}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=BYTE_BPE_SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.token_bytes = {rank: token for token, rank in ranks.items()} | {i: s.encode() for s, i in self.special.items()}
        self.splitter = regex.compile(BYTE_BPE_SPLIT)
        #: Text and special tokens in turn.
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else "(?!)()")

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        if "<|" in text:
            return pack(self.encoding.encode(text, allowed_special="all", disallowed_special=()))
        return pack(self.encoding.encode_ordinary(text))

    def encode_run(self, run: bytes) -> list[int]:
        """Ids of bytes that no split rule divides."""
        return self.encoding._encode_single_piece(run) if run else []

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that aren't UTF-8 become U+FFFD."""
        token = self.token_bytes
        return b"".join([token[i] for i in np.frombuffer(packed, PACKED).tolist()]).decode("utf-8", "replace")


class WordBpe:
    """BPE with word ends over composed lower-case text without white space."""

    def __init__(self, path: str):
        vocabulary, self.special = _vocabulary(path)
        byte_of, end = _byte_of_letter(), "</w>"
        # The byte 0xFF never occurs in UTF-8, so it can stand for the word end.  Single letters
        # with a word end have the lowest ranks after the bytes, hence they are joined first.
        ranks = {
            bytes(byte_of[c] for c in token.removesuffix(end)) + WORD_END * token.endswith(end): rank
            for token, rank in vocabulary.items()
            if token != end
        }
        self.encoding = tiktoken.Encoding("word-bpe", pat_str=WORD_BPE_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.splitter = regex.compile(WORD_BPE_SPLIT)
        self.words = Memo(lambda word: pack(self.encoding._encode_single_piece(word.encode() + WORD_END)))
        self.chunks = Memo(self._encode_chunk)
        #: Control characters that Python splits at and the vocabulary's rule keeps.
        self.unusual = re.compile("[\x1c-\x1f]")

    def _by_library(self, text: str) -> bytes:
        return pack(self.library.encode(text, add_special_tokens=False).ids)

    def _encode_chunk(self, chunk: str) -> bytes:
        if not chunk.isascii():
            if max(chunk) >= "\u0370":  # beyond Latin, letters may differ between versions of Unicode
                return self._by_library(chunk)
            chunk = unicodedata.normalize("NFC", chunk)
        words, chunk = self.words, chunk.lower()
        if chunk.isalpha():  # most chunks are a word, or a word and a mark: no need to search them
            return words[chunk]
        if chunk[-1] in ".,;:!?" and chunk[:-1].isalpha():
            return words[chunk[:-1]] + words[chunk[-1]]
        return b"".join([words[word] for word in self.splitter.findall(chunk)])

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        if "<|" in text or self.unusual.search(text):
            return self._by_library(text)
        chunks = self.chunks
        return b"".join([chunks[chunk] for chunk in text.split()])


@functools.lru_cache(maxsize=4)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder for each worker process and file."""
    return ByteBpe(path)


@functools.lru_cache(maxsize=4)
def word_bpe(path: str) -> WordBpe:
    return WordBpe(path)
