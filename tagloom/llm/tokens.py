"""Token ids of whole texts by a public tokenizer, with a cache of words."""

from __future__ import annotations

import os
import re
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space beyond ASCII. Next to other white space it decides where tokens end, so such texts are encoded whole.
WIDE_SPACE = "[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: Kinds of bytes: space, other white space, letter, digit, mark, apostrophe, part of a character beyond ASCII.
BLANK, BREAK, LETTER, DIGIT, MARK, APOSTROPHE, BEYOND = range(7)
KINDS = bytes(BLANK if c == 32 else BREAK if 9 <= c <= 13 else BEYOND if c > 127 else LETTER if chr(c).isalpha() else DIGIT if chr(c).isdigit()
              else APOSTROPHE if c == 39 else MARK for c in range(256))


def parted(kind: int, after: int) -> bool:
    """Whether both tokenizers always split between two bytes of these kinds; of white space, they join one space to the word behind it."""
    if after <= BREAK or kind <= BREAK:
        return kind > BREAK or kind == BREAK < after
    together = {(APOSTROPHE, LETTER), (APOSTROPHE, MARK), (MARK, APOSTROPHE)}
    return kind != after and BEYOND not in (kind, after) and (kind, after) not in together


#: The same for ``8 * kind + after``.
PARTED = bytes(k < 56 and k % 8 < 7 and parted(k // 8, k % 8) for k in range(256))
CACHED_WORDS = 400_000
CACHED_LENGTH = 64


def split_pieces(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Pieces that tokenize the same alone as in their text, and how many of them lie before each text and before the end.

    ``texts`` has no nulls and starts at the beginning of its buffers.
    """
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[: len(texts) + 1]
    size = int(ends[-1])
    if not size:
        return pa.array([], pa.string()), np.zeros(len(texts) + 1, np.int64)
    kind = np.frombuffer(data[:size].to_pybytes().translate(KINDS), np.uint8)
    begins = np.ones(size + 1, bool)
    begins[1:-1] = np.frombuffer((kind[:-1] << 3 | kind[1:]).tobytes().translate(PARTED), bool)
    white = np.append(kind <= BREAK, True)
    white_next = white[1:].copy()
    white_next[ends[1:][ends[1:] > 0] - 1] = True
    within = np.flatnonzero(white[1:-1] & white[:-2]) + 1
    begins[within] = ~white_next[within]  # the last one before a word leaves the others
    begins[ends] = True
    at = np.flatnonzero(begins)
    return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), data), np.searchsorted(at, ends)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: A digit of the N'Ko script. Both tokenizers split between digits and letters or marks, so words without digits can be
#: encoded in one go with it between them.
BETWEEN, TOGETHER = "\u07c0", 50
MARKS = " .,;:!?\"'()-"
#: Lines of Latin, Greek or Cyrillic letters with a space before and ASCII marks behind them. Both tokenizers split such words
#: between letters and marks only. A capital I with a dot is none of them: in lower case it is a letter and a mark.
LETTERS = "".join(c for c in map(chr, range(0x530)) if c.isalpha() and c != "\u0130")
SIMPLE_WORDS = re.compile(f"^( ?[{LETTERS}]+)([!-/:-@\\[-`{{-~]*)$", re.MULTILINE).findall
#: The characters that stand for bytes in the vocabularies: printable ones for themselves, the others from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = np.arange(256, dtype="<u2")
BYTE_CHARS[np.setdiff1d(BYTE_CHARS, PRINTABLE)] = np.arange(256, 512 - len(PRINTABLE))


class WordTokenizer:
    """Encodes texts word by word, each distinct word once as long as it is in the cache.

    The ids equal those of the tokenizer over the whole text. Texts that hold the name of a special token, which may
    stand within a word, or white space beyond ASCII next to other white space are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        names = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([*names, f"[ \\t-\\r]{WIDE_SPACE}", f"{WIDE_SPACE}[ \\t-\\r]"])
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.byte_level = self.tokenizer.normalizer is None
        self.same_in_lower_case = self._ids(["ABC Xyz"]) == self._ids(["abc xyz"])
        self.words: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.kind).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_simple(self, new: list[str]) -> list[str]:
        """Adds the ids of simple words, whose letters go to the tokenizer's model at once; returns the other words."""
        known, tokenize = self.words, self.tokenizer.model.tokenize
        simple = SIMPLE_WORDS("\n".join(new))
        marks = list({m for _, m in simple})
        behind = dict(zip(marks, self._ids(marks)))
        stems = list({s for s, _ in simple}.difference(known))
        lines = "\n".join(stems)
        if not self.byte_level:  # the steps before this tokenizer's model; it has one small sigma
            lines = unicodedata.normalize("NFC", lines).replace(" ", "").replace("\u03a3", "\u03c3").lower()
        spelt = BYTE_CHARS[np.frombuffer(lines.encode(), np.uint8)].tobytes().decode("utf-16-le")
        ids, ends = [], [0]
        for chars in spelt.split(chr(BYTE_CHARS[10])) if stems else []:
            ids += [t.id for t in tokenize(chars)]
            ends.append(len(ids) * self.kind.itemsize)
        data = np.array(ids, self.kind).tobytes()
        own = {s: data[a:b] for s, a, b in zip(stems, ends, ends[1:])}
        words = {s + m: (own.get(s) or known[s]) + behind[m] for s, m in simple}
        known.update(words)
        return [w for w in new if w not in words]

    def _learn(self, new: list[str]) -> None:
        """Adds the ids of words."""
        known = self.words
        new = self._learn_simple(new)
        plain = [w for w in new if w.strip(MARKS).isalpha()]
        if len(plain) < len(new):
            others = list(set(new).difference(plain))
            known.update(zip(others, self._ids(others)))
        groups = [plain[k : k + TOGETHER] for k in range(0, len(plain), TOGETHER)]
        mark, step = self._ids([BETWEEN])[0], self.kind.itemsize
        first, *rest = np.frombuffer(mark, self.kind)
        for words, ids in zip(groups, self._ids([BETWEEN.join(g) for g in groups])):
            own = np.frombuffer(ids, self.kind)
            at = np.flatnonzero(own == first)
            for k, x in enumerate(rest, 1):
                at = at[own.take(at + k, mode="clip") == x]
            ends = (at * step).tolist()
            starts = (at * step + len(mark)).tolist()
            known.update(zip(words, [ids[a:b] for a, b in zip([0, *starts], [*ends, len(ids)])]))

    def encode(self, texts: pa.StringArray | list[str | None], end: int) -> list[np.ndarray]:
        """The ids of every text, followed by ``end``; a null text has only that."""
        texts = pc.fill_null(pa.array(texts, pa.string()) if isinstance(texts, list) else texts.cast(pa.string()), "")
        whole = pc.match_substring_regex(texts, self.whole)
        pieces, before = split_pieces(pa.concat_arrays([pc.if_else(whole, "", texts)]))
        coded = pieces.dictionary_encode()
        words, known = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), self.words
        new = [w for w in words if w not in known]
        self._learn(new)
        ids = pa.array([known[w] for w in words], pa.binary()).take(coded.indices)
        if len(known) > CACHED_WORDS:  # the words of the texts at hand stay, frequent ones among them
            known = self.words = {w: known[w] for w in words}
        for word in new:
            if len(word) > CACHED_LENGTH:
                del known[word]
        _, offsets, data = ids.buffers()
        found = np.frombuffer(data or b"", self.kind)
        ends = (np.frombuffer(offsets, np.int32)[before] // self.kind.itemsize).tolist() if len(ids) else [0] * len(before)
        tail = np.array([end], self.kind)
        own = [np.concatenate((found[a:b], tail)) for a, b in zip(ends, ends[1:])]
        for k in np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist():
            own[k] = np.concatenate((np.frombuffer(self._ids([texts[k].as_py()])[0], self.kind), tail))
        return own


@cache
def shared_tokenizer(path: str) -> WordTokenizer:
    """One for each Python worker, so that its tasks go on with the same cache."""
    return WordTokenizer(path)


def slices(texts: pa.StringArray, most: int) -> list[slice]:
    """Consecutive slices of texts that add up to about ``most`` bytes each, so that memory doesn't hang on the batch size."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    cuts, total = [0], 0
    for k, n in enumerate(sizes):
        if total + n > most and k > cuts[-1]:
            cuts.append(k)
            total = 0
        total += n
    return [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(sizes)]) if b > a]
