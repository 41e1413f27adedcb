"""Token ids of texts by a tokenizer file, with repeated words encoded once.

Byte-level BPE splits a text into words and encodes each on its own, so a word's
ids can be kept and used again. Many texts are split at once, as numpy arrays.
That is many times faster than encoding whole texts, with the same ids. Texts for
which the split could differ between libraries, and all other kinds of tokenizer,
are encoded whole.
"""

from __future__ import annotations

import codecs
import json
import re
import struct
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

# Control characters other than white space, and scripts still growing with Unicode.
_RARE = re.compile("[\x1c-\x1f\u0530-\u1fff\u2070-\U0010ffff]")
_END = "\x1c"  # closes each text; no text split into words holds it
SLICE_CHARS = 1 << 22  # text split at once; one longer text is split whole
KEPT_WORDS = 1_000_000  # about 200 MB


class _Kept(dict):
    """Ids by word, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: bytes) -> bytes:
        self[word] = ids = self.encode(codecs.utf_16_le_decode(word)[0])
        return ids


def _kinds() -> np.ndarray:
    """For each character below U+2070: 0 end of a text, 1 white space, 2 letter, 3 number, 4 other."""
    every, kinds = "".join(map(chr, range(0x2070))), np.full(0x2070, 4, np.uint8)
    for kind, pattern in enumerate((r"\s", r"\p{L}", r"\p{N}"), 1):
        kinds[[ord(c) for c in regex.findall(pattern, every)]] = kind
    kinds[ord(_END)] = 0
    return kinds


_KINDS = _kinds()


def _word_starts(codes: np.ndarray) -> np.ndarray:
    """Where byte-level BPE starts a word: runs of one kind, with the space before them.

    Of several white-space characters before a word, the last stands apart or joins the word.
    """
    kinds = _KINDS.take(codes)
    before, now = kinds[:-1], kinds[1:]
    starts = np.ones(len(codes), bool)
    starts[1:] = (now != before) & (codes[:-1] != ord(" ")) | (now == 0)
    starts[:-1] |= (before == 1) & (now > 1)
    # 's, 't, 'm, 'd, 're, 've and 'll are words of their own, whatever follows.
    quotes = np.flatnonzero(starts & (codes == ord("'")))
    first, second = codes[quotes + 1], codes.take(quotes + 2, mode="clip")
    short = np.isin(first, [ord(c) for c in "stmd"])
    long = np.logical_or.reduce([(first == ord(a)) & (second == ord(b)) for a, b in ("re", "ve", "ll")])
    starts[quotes[short | long] + 1] = False
    starts[quotes[short] + 2] = starts[quotes[long] + 3] = True
    return np.flatnonzero(starts)


def _byte_letters() -> str:
    """The printable characters that byte-level BPE writes for bytes 0 to 255."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    letters = {b: b for b in plain} | {b: 256 + k for k, b in enumerate(others)}
    return "".join(chr(letters[b]) for b in range(256))


def _is_rare(text: str) -> bool:
    """Whether the split of a text could differ between libraries."""
    if text.isascii():  # much faster than the pattern
        return any(c in text for c in "\x1c\x1d\x1e\x1f")
    return bool(_RARE.search(text))


class TokenEncoder:
    """Encodes texts without adding special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self.tokenizer.to_str())
        split = parts["pre_tokenizer"] or {}
        self.by_word = (
            parts["model"]["type"] == "BPE" and not parts["normalizer"] and not parts["model"].get("ignore_merges")
            and split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
        )
        self.added = [t["content"] for t in parts["added_tokens"]]
        self.letters, self.kept = _byte_letters(), _Kept(self._word)

    def _word(self, word: str) -> bytes:
        if word == _END:
            return b""
        spelled = codecs.charmap_decode(word.encode(), "strict", self.letters)[0]
        ids = [token.id for token in self.tokenizer.model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _by_words(self, texts: list[str]) -> list[bytes]:
        codes = np.frombuffer((_END.join(texts) + _END).encode("utf-16-le"), "<u2")
        starts = _word_starts(codes)
        bounds = pa.py_buffer(2 * np.append(starts, len(codes)))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, bounds, pa.py_buffer(codes)]).dictionary_encode()
        if len(self.kept) > KEPT_WORDS:
            self.kept.clear()
        ids = pa.array(map(self.kept.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)), pa.large_binary()).take(words.indices)
        _, bounds, data = ids.buffers()
        ends = np.frombuffer(bounds, np.int64)[np.flatnonzero(codes[starts] == ord(_END))].tolist()
        data = memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in zip([0, *ends], ends, strict=False)]

    def packed(self, text: str | None) -> bytes:
        """Ids of one text (null: none) as little-endian unsigned 32-bit integers."""
        return self.packed_all([text])[0]

    def packed_all(self, texts: list[str | None]) -> list[bytes]:
        """:meth:`packed` of each text, much faster than one by one."""
        out, apart, size = [b""] * len(texts), [], 0
        for k, text in enumerate(texts):
            if text and (not self.by_word or _is_rare(text) or any(t in text for t in self.added)):
                out[k] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            elif text:
                apart.append(k)
                size += len(text)
            if apart and (size >= SLICE_CHARS or k == len(texts) - 1):
                for at, ids in zip(apart, self._by_words([texts[i] for i in apart]), strict=True):
                    out[at] = ids
                apart, size = [], 0
        return out


@cache
def encoder(path: str) -> TokenEncoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return TokenEncoder(path)
