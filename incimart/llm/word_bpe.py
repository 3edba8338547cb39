"""Token ids of a lower-casing BPE vocabulary with end-of-word marks, fast enough for a whole corpus.

The vocabulary file belongs to the ``tokenizers`` library. White space never takes part in its tokens, so
a text's ids are those of its blank-separated words in a row, and most words repeat. Each task therefore
keeps the ids of words it has seen. New words of plain Latin script go through tiktoken, which runs the
same merges about ten times as fast; every other word goes through the ``tokenizers`` library itself.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Words whose ids are kept at a time; about 250 bytes each.
CACHED_WORDS = 1_000_000

# Latin letters, digits and ASCII punctuation, without "<", which may begin a special token.
_PLAIN = re.compile(r"[!-;=-~¡-¬®-ɏ]+")
_END = "\0"


def _byte_alphabet() -> dict[str, int]:
    """The printable stand-in character of each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts with the vocabulary file's content ``definition``."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        added = {t["content"] for t in parts["added_tokens"]}
        alphabet = _byte_alphabet()
        suffix = "</w>"
        ranks: dict[bytes, int] = {}
        for token, rank in parts["model"]["vocab"].items():
            if token in added:
                continue
            at_end = token.endswith(suffix) and token != suffix
            body = bytes(alphabet[c] for c in (token[: -len(suffix)] if at_end else token))
            ranks.setdefault(body + _END.encode() * at_end, rank)
        self.newline = ranks[b"\n"]
        self.merges = tiktoken.Encoding(
            "words", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=ranks, special_tokens={}
        )
        split = next(p for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, words: list[str]) -> None:
        if len(self.known) + len(words) > CACHED_WORDS:
            self.known = {"": b""}
        plain = [w for w in words if _PLAIN.fullmatch(w)]
        lines = unicodedata.normalize("NFC", "".join(w + "\n" for w in plain)).lower()
        ids = np.array(self.merges.encode_ordinary(self.pieces.sub(rf"\g<0>{_END}", lines)), "<u4")
        start = 0
        for word, end in zip(plain, np.flatnonzero(ids == self.newline).tolist(), strict=True):
            self.known[word] = ids[start:end].tobytes()
            start = end + 1
        for word in set(words) - set(plain):
            found = self.library.encode(word, add_special_tokens=False).ids
            self.known[word] = np.array(found, "<u4").tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The text's ids, without special tokens; none for a null or blank text."""
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        try:
            return np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")
        except KeyError:
            pass
        found = []
        for i in range(0, len(words), CACHED_WORDS // 4):  # a huge text has more words than are kept
            some = words[i : i + CACHED_WORDS // 4]
            while new := {w for w in some if w not in self.known}:  # again if learning made room
                self._learn([*new])
            found.append(b"".join(map(self.known.__getitem__, some)))
        return np.frombuffer(b"".join(found), "<u4")


@lru_cache(maxsize=2)
def word_encoder(definition: bytes) -> WordEncoder:
    return WordEncoder(definition.decode())
