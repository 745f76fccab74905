"""Token ids of whole texts, exactly as a tokenizer file's library gives them.

The tokenizer must drop white space, lower-case, split words off from digits and
symbols, and merge bytes within each part. Then each run of characters between
white space is encoded on its own, and a worker process keeps the ids of the runs
and parts it has met. Parts of plain Latin text go straight to the library's
merging model; any other run goes through the whole library.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice
from struct import pack

import numpy as np

#: White space as the tokenizers count it; str.split() also splits at SEPARATORS.
RUN = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = re.compile("[\x1c-\x1f]")
PLAIN = re.compile("[!-;=-~À-ÖØ-öø-ÿ]+")
PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
KEPT_RUNS = 100_000
KEPT_PARTS = 100_000


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next free one from 256."""
    shown = [33 <= b <= 126 or 161 <= b <= 172 or b >= 174 for b in range(256)]
    return [chr(b) if shown[b] else chr(256 + shown[:b].count(False)) for b in range(256)]


BYTE_LETTERS = _byte_letters()


class Known(dict):
    """Remembers what ``find`` gives for each key asked for."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, key: str) -> bytes:
        ids = self[key] = self.find(key)
        return ids

    def shrink(self, limit: int) -> None:
        """Beyond ``limit`` keys, forget the later half: frequent keys are met early."""
        if len(self) > limit:
            for key in list(islice(reversed(self), limit // 2)):
                del self[key]


class RunEncoder:
    """Encodes texts with a tokenizers file, keeping what it has met."""

    def __init__(self, tokenizer_json: bytes):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer_json.decode("utf-8"))
        self.model = self.library.model
        if not all("<" in t.content for t in self.library.get_added_tokens_decoder().values()):
            raise ValueError("special tokens must hold a '<', which plain runs don't")
        self.runs = Known(self._run)
        self.parts = Known(self._part)

    def _part(self, part: str) -> bytes:
        letters = part if part.isascii() else "".join([BYTE_LETTERS[b] for b in part.encode("utf-8")])
        tokens = self.model.tokenize(letters)
        return pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def _run(self, run: str) -> bytes:
        if PLAIN.fullmatch(run):
            return b"".join([self.parts[x] for x in PARTS.findall(run.lower())])
        return np.array(self.library.encode(run, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for NULL."""
        for text in texts:
            text = text or ""
            runs = RUN.findall(text) if SEPARATORS.search(text) else text.split()
            self.runs.shrink(KEPT_RUNS)
            self.parts.shrink(KEPT_PARTS)
            yield b"".join(map(self.runs.__getitem__, runs))


@lru_cache(maxsize=2)
def _encoder(digest: int, holder: "TokenizerFile") -> RunEncoder:
    return RunEncoder(zlib.decompress(holder.packed))


class TokenizerFile:
    """A tokenizer file's content, read on the driver and sent to the tasks; workers load it once."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            content = file.read()
        self.packed = zlib.compress(content)
        self.digest = zlib.crc32(content)

    def __hash__(self) -> int:
        return self.digest

    def __eq__(self, other: object) -> bool:
        return isinstance(other, TokenizerFile) and other.packed == self.packed

    def encoder(self) -> RunEncoder:
        return _encoder(self.digest, self)
