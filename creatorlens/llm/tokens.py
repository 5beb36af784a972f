"""Token ids of many texts at once.

Any tokenizer file works.  For word-level byte-pair files (lower case, white
space dropped, word ends marked) each distinct word of a batch is encoded once and
its ids are copied to every place where it stands; texts with anything that the
words' context could change go through the tokenizer itself."""

from __future__ import annotations

import json
import re
import unicodedata

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from creatorlens.llm.words import span_hashes

#: The pieces such a tokenizer cuts a text into.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END = "</w>"
#: Contractions, special tokens, a letter whose lower case depends on its place, and the byte used as word end.
_SPECIAL = re.compile("['\0Σ]|<\\|")
#: Characters encoded together; their arrays take about a hundred bytes each.
_SLAB = 500_000
_LETTER, _NUMBER, _SPACE, _OTHER, _UNKNOWN = 1, 2, 3, 4, 5


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others
    as the characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _character_classes() -> np.ndarray:
    classes = np.full(0x110000, _OTHER, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))
        if kind[0] in "LN":
            classes[code] = _LETTER if kind[0] == "L" else _NUMBER
        elif kind == "Cn":
            classes[code] = _UNKNOWN
    spaces = [c for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]
    classes[spaces] = _SPACE
    return classes


class TokenIds:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.words = None
        made = json.loads(self.tokenizer.to_str())
        if _PIECES in json.dumps(made["pre_tokenizer"], ensure_ascii=False).replace("\\\\", "\\") \
                and made["model"].get("end_of_word_suffix") == _WORD_END:
            special = {t["content"] for t in made["added_tokens"]}
            self._prepare({t: i for t, i in self.tokenizer.get_vocab().items() if t not in special})

    def _prepare(self, vocabulary: dict[str, int]) -> None:
        byte, ranks = _byte_of_character(), {}
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, number in vocabulary.items():
            end = token.endswith(_WORD_END)
            ranks[bytes(byte[c] for c in token.removesuffix(_WORD_END)) + b"\0" * end] = number
            self.ends[number] = end
        self.words = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self.classes = _character_classes()

    def _exact(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _slab(self, given: list[str]) -> list[np.ndarray]:
        texts = [unicodedata.normalize("NFC", t).lower() + "\n" for t in given]
        joined = "".join(texts)
        data = np.frombuffer(joined.encode(), np.uint8)
        kinds = self.classes[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
        place = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        change = np.ones(len(kinds) + 1, bool)
        change[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _NUMBER)
        first = np.flatnonzero(change[:-1] & (kinds != _SPACE))
        last = np.flatnonzero(change[1:] & (kinds != _SPACE)) + 1
        row_ends = np.searchsorted(first, np.cumsum([len(t) for t in texts]))
        if not len(first):
            return [np.zeros(0, np.uint32)] * len(texts)
        starts, ends = place[first], place[last]
        _, example, word = np.unique(span_hashes(data, starts, ends, fold_case=False), return_index=True, return_inverse=True)
        whole = data.tobytes()
        distinct = b"\0".join([whole[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist())]) + b"\0"
        ids = np.array(self.words.encode_ordinary(distinct.decode()), np.uint32)
        stop = np.flatnonzero(self.ends[ids]) + 1
        start = np.concatenate([[0], stop[:-1]])
        size = (stop - start)[word]
        until = np.cumsum(size)
        out = ids[np.arange(until[-1]) + np.repeat(start[word] - until + size, size)]
        found = np.split(out, np.concatenate([[0], until])[row_ends[:-1]])
        # Characters newer than Python's tables may be letters to the tokenizer.
        for row in np.unique(np.searchsorted(np.cumsum([len(t) for t in texts]), np.flatnonzero(kinds == _UNKNOWN), side="right")):
            found[row] = self._exact(given[row])
        return found

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without special tokens added."""
        out: list = [None] * len(texts)
        slab, size = [], 0
        for i, text in enumerate(texts):
            if self.words is None or _SPECIAL.search(text):
                out[i] = self._exact(text)
                continue
            slab.append(i)
            size += len(text)
            if size >= _SLAB:
                for j, ids in zip(slab, self._slab([texts[j] for j in slab])):
                    out[j] = ids
                slab, size = [], 0
        if slab:
            for j, ids in zip(slab, self._slab([texts[j] for j in slab])):
                out[j] = ids
        return out
