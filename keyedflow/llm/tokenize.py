"""Token ids of whole texts, with each word sent to the tokenizer only once per task.

Byte-pair tokenizers first cut a text into small pieces, at the latest where white space begins and
between letters and signs, and pieces never influence each other.  So the ids of a
text are those of its words joined together, and a table of known words saves most of the
work.  Whatever could cross such a cut is handed to the tokenizer whole.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array

import numpy as np

END_ID = 2
MAX_KNOWN = 500_000
ENCODE_BYTES = 1 << 20  # text to encode at once; more of it takes more memory and saves no time
LEARN_AT_ONCE = 10_000  # what the tokenizer returns takes far more memory than the ids

# White space other than blank, tab and line ends, directly before one of these: the
# pieces then depend on the whole run.
_MIXED_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0  -     　]"
                          "[ \t\n\r]")
_RARE_SPACE = "\x0b\x0c\x1c\x1d\x1e\x1f"
_IRREGULAR = ("  ", "\n\n", " \n", "\n ", "\t", "\r", "\0")
_CHUNKS = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
_WHOLE = re.compile(r"[\s']")
_RUNS = re.compile(r"[^\W_]+|[\W_]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library."""

    def __init__(self, path: str, max_known: int = MAX_KNOWN) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([r"[\s']", *map(re.escape, added)]))
        self.lettered = not any(t.isalpha() for t in added)  # words of letters alone are one piece
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(self.code)
        plain, *others = self._direct(["a b", " a\nb", "A B"])
        # What the tokenizer ignores anyway need not tell words apart.
        self.spaceless, self.caseless = (x == plain for x in others)
        self.max_known = max_known
        self.known: dict[str, bytes] = {}

    def _direct(self, texts: list[str]) -> list[bytes]:
        return [array(self.code, e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _runs(self, chunk: str) -> list[str]:
        """Pieces of a chunk that the tokenizer treats apart from each other."""
        head = chunk[:1] if chunk[:1] in (" ", "\n") else ""
        body = chunk[1:] if head else chunk
        if self.lettered and head != "\n" and body.isalpha() and body.isascii():
            return [chunk]
        if not body or self.whole.search(body) or not (
                body.isascii() or unicodedata.is_normalized("NFC", body)):
            return [chunk]
        runs = _RUNS.findall(body)
        if head == " ":
            runs[0] = " " + runs[0]
        elif head:
            runs.insert(0, head)
        return runs

    def _learn(self, chunks: set[str]) -> None:
        """Add the ids of ``chunks`` to ``known``, and those of the pieces they are made of."""
        known, cut, new = self.known, {}, []
        for chunk in chunks:
            runs = self._runs(chunk)
            if len(runs) == 1:
                new.append(chunk)
            else:
                cut[chunk] = runs
        new += {run for runs in cut.values() for run in runs}.difference(known, new)
        for low in range(0, len(new), LEARN_AT_ONCE):
            part = new[low:low + LEARN_AT_ONCE]
            known.update(zip(part, self._direct(part), strict=True))
        for chunk, runs in cut.items():
            known[chunk] = b"".join([known[run] for run in runs])

    def _chunks(self, text: str) -> list[str] | None:
        """Words with the white space before them; None if the text can only be encoded whole."""
        if self.caseless and "\u03a3" not in text and "\u0130" not in text:
            text = text.lower()
        if self.spaceless:
            return text.replace("\n", " ").split(" ")
        if ((not text.isascii() or any(c in text for c in _RARE_SPACE))
                and _MIXED_SPACE.search(text)):
            return None
        if any(pair in text for pair in _IRREGULAR):
            return _CHUNKS.findall(text)
        return text.replace("\n", "\0\n").replace(" ", "\0 ").split("\0")  # the same chunks, found faster

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; null counts as empty."""
        if len(self.known) > self.max_known:
            self.known.clear()
        cut = [self._chunks(text or "") for text in texts]
        new = set().union(*filter(None, cut)).difference(self.known)
        if new:
            self._learn(new)
        ids = self.known.__getitem__
        return [np.frombuffer(self._direct([text or ""])[0] if chunks is None else b"".join(map(ids, chunks)), self.dtype)
                for text, chunks in zip(texts, cut, strict=True)]

    def forget(self) -> None:
        """Free the table of known words."""
        self.known = {}


_loaded: dict[str, WordTokenizer] = {}


def load(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, read once per worker.

    A task that is done with it calls ``forget``: the worker lives on, and its next task may need the
    memory for something else.
    """
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
