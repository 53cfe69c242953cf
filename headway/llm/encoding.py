"""Whole-text encoding with a ``tokenizers`` vocabulary, piece by piece.

A text is cut only where the vocabulary's own splitting always cuts: at a single
space or line break between two visible characters, and between a plain letter and closing
signs.  The tokens of a text are then those of its pieces in order, so each different piece is
encoded once per worker and texts of any length need bounded memory.

Most new pieces are words of plain letters.  The vocabulary prepares such a word letter by
letter (lower case, bytes), so it goes to the vocabulary's model at once, spelled by a table.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from tokenizers import Tokenizer

#: Characters of remembered pieces after which a worker starts afresh.
REMEMBERED_CHARS = 8_000_000
#: Characters of text that are split together, and those whose pieces are looked up together.
BATCH_CHARS = 1 << 20
GROUP_CHARS = 1 << 22

#: Signs that may close a word of plain letters.
_SIGNS = ",.;:!?%&$#*)"
_SPACE = re.compile(r" (?<=\S )(?=\S)")
_BREAK = re.compile(r"\n(?<=\S\n)(?=\S)")
#: Letters that are plain, unless a vocabulary changes them into more than letters.
_LETTERS = [chr(c) for c in range(0x180) if chr(c).isalpha()]


def spans(text: str, size: int = BATCH_CHARS) -> Iterator[str]:
    """The text in slices of about ``size`` characters, each cut before a safe space."""
    start = 0
    while len(text) - start > size:
        cut = _SPACE.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def pieces(text: str) -> list[str]:
    """Keys of a text's pieces in order.

    A key is the piece itself when a space precedes it; a piece at the start of a
    text or line carries a leading line break instead.
    """
    keys: list[str] = []
    for n, line in enumerate(_BREAK.split(text)):
        if n:
            keys.append("\n\n")
        words = line.split(" ")
        if words != line.split():  # several spaces on end, or other white space
            words = _SPACE.split(line)
        words[0] = "\n" + words[0]
        keys += words
    return keys


def _source(key: str) -> str:
    return key[1:] if key[0] == "\n" else " " + key


def _prepared(tokenizer: Tokenizer, text: str) -> str | None:
    """What the vocabulary's model gets for this text; None if that is not a single word."""
    if tokenizer.normalizer:
        text = tokenizer.normalizer.normalize_str(text)
    words = tokenizer.pre_tokenizer.pre_tokenize_str(text) if tokenizer.pre_tokenizer else []
    return words[0][0] if len(words) == 1 else None


class PieceEncoder:
    """Remembers ``keep(ids)`` for every piece; kept values add up along a text.

    Broadcast it, so that a worker's later tasks find known pieces, and so that the worker lets go
    of them when it turns to other work.  It travels without what it remembers.
    """

    def __init__(self, vocabulary: str, keep: Callable[[list[int]], object]):
        self.vocabulary = vocabulary
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores already
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.keep = keep
        self.spelling = {ord(c): p for c in _LETTERS if (p := _prepared(self.tokenizer, c))}
        letters = "".join(map(chr, self.spelling))
        spelled, after_space = letters.translate(self.spelling), _prepared(self.tokenizer, f" {letters}") or ""
        special = any(set(t.content) <= set(letters) for t in self.tokenizer.get_added_tokens_decoder().values())
        if special or _prepared(self.tokenizer, letters) != spelled or not after_space.endswith(spelled):
            letters = ""  # this vocabulary prepares letters by what is beside them
        self.space = after_space.removesuffix(spelled)
        self.plain = frozenset(letters)
        self.known: dict[str, object] = {}
        self.known_chars = 0

    def __reduce__(self):
        return PieceEncoder, (self.vocabulary, self.keep)

    def _encode(self, keys: Iterable[str]) -> None:
        """Encode unknown pieces that are no plain words, in batches of about equal bytes."""
        batch, size = [], 0
        for key in keys:
            batch.append(key)
            size += len(key)
            if size >= BATCH_CHARS // 8:
                self._encode_batch(batch)
                batch, size = [], 0
        self._encode_batch(batch)

    def _encode_word(self, start: str, letters: str) -> object:
        word = letters.translate(self.spelling)
        return self.keep([t.id for t in self.tokenizer.model.tokenize(word if start else self.space + word)])

    def _encode_batch(self, keys: list[str]) -> None:
        encodings = self.tokenizer.encode_batch_fast([_source(k) for k in keys], add_special_tokens=False)
        self.known.update((k, self.keep(e.ids)) for k, e in zip(keys, encodings, strict=True))

    def learn(self, keys: list[str]) -> None:
        """Encode these different pieces, which aren't known."""
        if self.known_chars > REMEMBERED_CHARS:
            self.known.clear()
            self.known_chars = 0
        known, others = self.known, []
        for key in keys:
            word = key.rstrip(_SIGNS)
            letters = word.removeprefix("\n")
            if not letters or not self.plain.issuperset(letters):
                others.append(key)
                continue
            value = known.get(word)
            if value is None:
                value = self._encode_word(word[:-len(letters)], letters)
            if word != key:
                signs = "\n" + key[len(word):]
                if signs not in known:
                    self._encode([signs])
                value += known[signs]
            known[key] = value
        self._encode(others)
        self.known_chars += sum(map(len, keys))

    def values(self, texts: Iterable[str]) -> Iterator[pa.ListArray]:
        """The kept values of the texts' pieces, in order: a list for each text, some texts at a time."""
        split, ends, group, size, total = [], [0], [], 0, 0
        for text in texts:
            keys = pieces(text)
            split += keys
            ends.append(ends[-1] + len(keys))
            size += len(text)
            if size >= BATCH_CHARS:
                group.append(pa.array(split, pa.string()))
                split, size, total = [], 0, total + size
            if total >= GROUP_CHARS:
                yield self._known_values(group, ends)
                ends, group, total = [0], [], 0
        if len(ends) > 1:
            yield self._known_values([*group, pa.array(split, pa.string())], ends)

    def _known_values(self, group: list[pa.StringArray], ends: list[int]) -> pa.ListArray:
        """Each different piece is looked up once, however often it occurs in the group."""
        found = pa.concat_arrays(group).dictionary_encode()
        keys = found.dictionary.to_pylist()
        values = list(map(self.known.get, keys))
        new = [n for n, value in enumerate(values) if value is None]
        self.learn([keys[n] for n in new])
        for n in new:
            values[n] = self.known[keys[n]]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values).take(found.indices))
