"""Token ids of whole texts, with every distinct word encoded once per worker.

The pre-tokenizers of byte-level and word-end BPE vocabularies always start a new
piece at a single space between two other characters, so a text's ids are those of
its space-separated words put together. Natural text repeats its words; looking
them up is several times faster than merging them again. Words of plain letters and
marks are cut further, where letters, marks and line breaks meet: there, too, a new
piece starts. A text with other runs of white space around a space is encoded as a whole.
"""

from __future__ import annotations

import gc
import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_ODD_SPACE = re.compile(r"\s | \s|^ | $")
_OTHER_SPACE = re.compile(r"[^\S \n]")
_LETTERS, _MARKS = "[A-Za-zÀ-ÖØ-öø-ÿ]+", r"[!-&(-/:;=-@\[-`{-~]+"  # no apostrophe, which joins letters, and no "<", which opens control tokens
_PLAIN = re.compile(rf" ?(?:{_LETTERS}|{_MARKS}|(?<!\n)\n(?!\n))+")
_CUT = re.compile(rf" ?{_LETTERS}| ?{_MARKS}|\n")
#: Words kept by one worker; the cache starts anew beyond it, which changes no result.
_CACHED_WORDS = 1_000_000
_ENCODERS: dict[str, "WordEncoder"] = {}


def _has_odd_space(text: str) -> bool:
    """Whether a space stands at an end or beside other white space."""
    if text[0] == " " or text[-1] == " " or "  " in text or "\n " in text or " \n" in text:
        return True
    return bool(_OTHER_SPACE.search(text) and _ODD_SPACE.search(text))


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        # What the normalizer and the pre-tokenizer make of each character of plain words.
        norm, pre = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        plain = [chr(c) for c in range(33, 256) if _PLAIN.fullmatch(chr(c))]
        self.table = {ord(c): pre.pre_tokenize_str(norm.normalize_str(c) if norm else c)[0][0] for c in plain}
        self.table[32] = pre.pre_tokenize_str(" a")[0][0][:-1]

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _piece(self, piece: str) -> bytes:
        """Ids of letters or of marks alone: one piece for the merges, without the steps before them."""
        ids = [t.id for t in self.tokenizer.model.tokenize(piece.translate(self.table))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of words, each with the space before it, if it has one."""
        out, known = [], self.pieces
        for w in words:
            if w in known:
                out.append(known[w])
                continue
            if not _PLAIN.fullmatch(w):
                out.append(self._whole(w))
                continue
            parts = _CUT.findall(w)
            for p in parts:
                if p not in known:
                    known[p] = self._piece(p) if p != "\n" else self._whole(p)
            out.append(known[w] if len(parts) == 1 else b"".join([known[p] for p in parts]))
        return out

    def encode(self, text: str) -> bytes:
        if not text or _has_odd_space(text):
            return self._whole(text)
        head, *rest = text.split(" ")
        if len(self.words) + len(self.pieces) > _CACHED_WORDS:
            self.words.clear()
            self.pieces.clear()
        new = list(set(rest).difference(self.words))
        self.words.update(zip(new, self._words([" " + w for w in new])))
        return self._words([head])[0] + b"".join(map(self.words.__getitem__, rest))


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for the tokenizer file at ``path``."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def release_encoders() -> None:
    """Give back what this worker's encoders remember; tasks without tokens call it before they fill memory of their own."""
    _ENCODERS.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()


def encode_texts(texts: Iterable[str | None], path: str, end_id: int) -> Iterator[bytes]:
    """The ids of each text (none for null), followed by ``end_id``."""
    enc, end = encoder(path), np.uint32(end_id).astype("<u4").tobytes()
    for text in texts:
        yield (enc.encode(text) if text else b"") + end
