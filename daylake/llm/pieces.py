"""Splitting texts for a byte-level BPE vocabulary, with a memory of pieces seen.

The vocabulary's split pattern starts a new piece at every space that precedes a
non-space character, so a text can be cut there and each part encoded on its
own.  Parts repeat a lot, hence their ids are remembered between texts.
"""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import regex

from daylake.llm.common import slices

# A space at the end or before another white-space character does not start a part by itself.
_WIDE_GAP = re.compile(r" (?:\s|\Z)")
_PART_START = regex.compile(r" (?=\S)")
REMEMBERED = 500_000


def special_tokens(tokenizer_json: str) -> dict[str, int]:
    """The added tokens of a tokenizer file, which are recognised inside texts."""
    return {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}


class PieceEncoder:
    """Encode texts with ``encode_parts``, which maps strings to their ids as unsigned 32-bit integers.

    ``encode_later``, if given, does so for strings that all begin with a space and another character.
    """

    def __init__(self, encode_parts: Callable[[list[str]], Iterable[bytes]], specials: dict[str, int],
                 encode_later: Callable[[list[str]], Iterable[bytes]] | None = None):
        self._encode = {"": encode_parts, " ": encode_later or encode_parts}
        self._specials = {text: np.uint32(i).tobytes() for text, i in specials.items()}
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) + ")") if specials else None
        self._first: dict[str, bytes] = {}
        self._later: dict[str, bytes] = {}

    def _ids(self, memory: dict[str, bytes], parts: list[str], lead: str) -> list[bytes]:
        """Ids of each part with ``lead`` before it, from memory where possible."""
        while len(memory) > REMEMBERED:  # frequent parts came first and stay
            for part in list(itertools.islice(reversed(memory), REMEMBERED // 2)):
                del memory[part]
        new = list(set(parts).difference(memory))
        if new:
            memory.update(zip(new, self._encode[lead]([lead + p for p in new])))
        return list(map(memory.__getitem__, parts))

    def _stretch(self, texts: list[str]) -> list[bytes]:
        """Encode texts without special tokens."""
        cut = [_PART_START.split(t) if _WIDE_GAP.search(t) else t.split(" ") for t in texts]
        first = self._ids(self._first, [c[0] for c in cut], "")
        later = self._ids(self._later, [p for c in cut for p in c[1:]], " ")
        out, at = [], 0
        for head, c in zip(first, cut):
            out.append(head + b"".join(later[at:at + len(c) - 1]))
            at += len(c) - 1
        return out

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Token ids of each text; a null text has none."""
        out: list[np.ndarray] = []
        for run in slices(len(t or "") for t in texts):
            stretches = [self._special.split(t) if any(s in t for s in self._specials) else [t]
                         for t in (t or "" for t in texts[run])]
            plain = [s for parts in stretches for s in parts if s and s not in self._specials]
            ids = iter(self._stretch(plain))
            out.extend(np.frombuffer(b"".join(self._specials[s] if s in self._specials else next(ids) for s in parts if s),
                                     dtype=np.uint32) for parts in stretches)
        return out
