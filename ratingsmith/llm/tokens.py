"""Token ids of whole texts, from a byte-level BPE file of the tokenizers library.

Byte-level BPE never merges across the places where white space follows another character or
where a word ends, so a text's ids are those of its stretches between such places. Stretches
repeat, and each worker remembers the ids of those it has met; the library encodes every new one.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterable, Iterator

from tokenizers import Tokenizer

#: Id appended to every document.
END_ID = 2
ID_BYTES = 4
#: File used when none is named, in the folder that TOKENIZER_DIR names.
DEFAULT_FILE = "byte_bpe_50k.json"
#: Stretches a worker remembers before it starts afresh.
REMEMBERED = 600_000

#: White space as Unicode defines it, which is what the library's split pattern uses.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN = "A-Za-z\\u00c0-\\u00d6\\u00d8-\\u00f6\\u00f8-\\u024f"
#: A Latin word before ASCII punctuation or a space, or else everything up to the next space.
STRETCH = re.compile(rf" ?[{LATIN}]+(?=[\x00-@\[-`{{-\x7f]|\Z)|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
LATIN_WORD = re.compile(f" ?[{LATIN}]+")


def tokenizer_file(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class StretchTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self.tokenizer.to_str())
        split = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.known: dict[str, bytes] = {}
        # A Latin word needs no splitting, so the model can take it in the library's byte alphabet.
        letters = [chr(code) for code in range(0x250) if LATIN_WORD.fullmatch("a" + chr(code))]
        self.alphabet = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in [" ", *letters]}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Each text's ids with END_ID after them; a null text counts as empty."""
        end = END_ID.to_bytes(ID_BYTES, "little")
        for text in texts:
            stretches = STRETCH.findall(text or "")
            try:
                ids = b"".join(map(self.known.__getitem__, stretches))
            except KeyError:
                self._learn(set(stretches))
                ids = b"".join(map(self.known.__getitem__, stretches))
            yield ids + end

    def _learn(self, stretches: set[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        others = []
        for stretch in stretches:
            if stretch in self.known:
                continue
            if LATIN_WORD.fullmatch(stretch):
                found = self.tokenizer.model.tokenize(stretch.translate(self.alphabet))
                self.known[stretch] = b"".join(token.id.to_bytes(ID_BYTES, "little") for token in found)
            else:
                others.append(stretch)
        for stretch, found in zip(others, self.tokenizer.encode_batch(others, add_special_tokens=False), strict=True):
            self.known[stretch] = b"".join(i.to_bytes(ID_BYTES, "little") for i in found.ids)


@functools.lru_cache(maxsize=2)
def load(path: str) -> StretchTokenizer:
    """The worker's tokenizer for this file, with what it remembers."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return StretchTokenizer(path)
