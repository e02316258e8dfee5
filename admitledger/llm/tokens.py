"""Token ids of many texts at once, through a table of pieces.

The tokenizers never let a token cross certain places: before a space that follows another character than white
space, and between letters and punctuation.  Texts are cut there, and a text's ids are those of its pieces in a row.
Pieces are found, hashed and looked up with numpy, and only those that the table lacks go to the tokenizer.
Single words among them go straight to its model, since nothing is left to part in them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import chain

import numpy as np

from admitledger.llm.words import BYTE_VALUES, LOWER, prefix_sums, run_hash

#: What a byte can be, as bits.
SPACE, MARK, LETTER, ACCENTED, IN_WORD = 1, 2, 4, 8, 16
_ASCII_LETTERS = [*range(65, 91), *range(97, 123)]
#: Last bytes of the accented letters from À to ÿ, whose first byte is C3.
_ACCENTED_ENDS = [x for x in range(128, 192) if x not in (0x97, 0xB7)]
_KINDS = np.zeros(256, np.uint8)
_KINDS[[*range(9, 14), *range(28, 33)]] |= SPACE
#: Punctuation that never shares a token with a letter.  An apostrophe may, and so may white space.
_KINDS[list(b"""!"#$%&()*+,-./:;<=>?@|""")] |= MARK
_KINDS[_ASCII_LETTERS] |= LETTER
_KINDS[_ACCENTED_ENDS] |= ACCENTED
#: A piece of these bytes alone has no other characters than those letters: any other begins with another byte.
_KINDS[[*_ASCII_LETTERS, 0xC3, *_ACCENTED_ENDS]] |= IN_WORD
#: Last two bytes of white space outside ASCII; other characters may share them, which only makes a piece longer.
_WIDE_SPACE = np.array([a << 8 | b for a, b in [(0xC2, 0x85), (0xC2, 0xA0), (0x9A, 0x80), (0x80, 0xA8), (0x80, 0xA9), (0x80, 0xAF),
                                                (0x81, 0x9F), *((0x80, x) for x in range(0x80, 0x8B))]], np.uint16)
#: Slots of the table; a piece takes the place of another one in its slot.
SLOTS = 1 << 20
#: Ids that the table holds before it is begun anew.
MOST_IDS = 1 << 22
#: New pieces that the tokenizer gets as one text; longer texts take it more time for each piece.
JOINED = 256
#: Characters to hand over at once; a piece that is new and frequent is then encoded once.
BLOCK_CHARS = 250_000

_encoders: dict[tuple[str, int], "PieceEncoder"] = {}


def kinds(data: np.ndarray) -> np.ndarray:
    """What each byte can be."""
    return np.frombuffer(data.tobytes().translate(_KINDS.tobytes()), np.uint8)


def pieces(data: np.ndarray, text_start: np.ndarray) -> np.ndarray:
    """Where pieces begin in the UTF-8 bytes of texts that each end in a line break."""
    kind = kinds(data)
    before, here = data[:-1], data[1:]
    accented = np.zeros(len(data), bool)  # at the last byte
    accented[1:] = (before == 0xC3) & (kind[1:] & ACCENTED != 0)
    ascii_letter, mark = kind & LETTER != 0, kind & MARK != 0
    letter = ascii_letter | accented
    begins_letter = ascii_letter[1:].copy()
    begins_letter[:-1] |= accented[2:]
    cut = np.zeros(len(data), bool)
    cut[1:] = (letter[:-1] & (mark[1:] | (here == 10))) | (mark[:-1] & begins_letter)
    spaces = np.flatnonzero((here == 32) & (kind[:-1] & SPACE == 0)) + 1
    wide = spaces[(data[spaces - 1] >= 128) & (spaces > 1)]
    last_two = data[wide - 2].astype(np.uint16) << 8 | data[wide - 1]
    cut[spaces] = True
    cut[wide[np.isin(last_two, _WIDE_SPACE)]] = False
    cut[text_start[:-1]] = True
    return np.flatnonzero(cut)


def byte_letters(tokenizer) -> np.ndarray | None:
    """The UTF-16 letter that stands for each byte in the model of a byte-level tokenizer; None for other tokenizers.

    Such a tokenizer takes a word with the space before it as one unit.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    split = tokenizer.pre_tokenizer
    if tokenizer.normalizer is not None or not isinstance(split, ByteLevel) or split.add_prefix_space or not split.use_regex:
        return None
    sample = "".join(map(chr, range(0x800)))
    [(letters, _)] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(sample)
    table = np.zeros(256, "<u2")
    table[np.frombuffer(sample.encode(), np.uint8)] = np.frombuffer(letters.encode("utf-16-le"), "<u2")
    return table


class PieceEncoder:
    """Encodes texts with the tokenizers file at ``path``, without special tokens added.

    Pieces are told apart by 64-bit hashes.  New ones are encoded as one text, parted by a special token of the
    vocabulary, but for words that the model takes as they are; a text that may hold a special token itself goes to
    the tokenizer whole.
    """

    def __init__(self, path: str, separator: str = "<|endoftext|>"):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.separator, self.separator_id = separator, self.tokenizer.token_to_id(separator)
        if self.separator_id is None:
            raise ValueError(f"{path} has no token {separator}")
        ids = [e.ids for e in self.tokenizer.encode_batch(["A", " a"], add_special_tokens=False)]
        self.plain = ids[0] == ids[1]  # neither case nor spaces matter
        self.letters = byte_letters(self.tokenizer)
        self._begin()

    def _begin(self) -> None:
        self.keys, self.at = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32)
        self.sizes = np.zeros(SLOTS, np.int32)
        self.ids, self.used = np.zeros(1 << 16, self.dtype), 0

    def _encoded(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces in a row, and how many each has."""
        found = [data[a:b].tobytes() for a, b in zip(start.tolist(), end.tolist())]
        ids, sizes = [], []
        for at in range(0, len(found), JOINED):
            joined = self.separator.encode().join([*found[at:at + JOINED], b""]).decode("utf-8", "replace")
            made = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, self.dtype)
            ends = np.flatnonzero(made == self.separator_id)
            sizes.append(np.diff(ends, prepend=-1) - 1)
            ids.append(made[made != self.separator_id])
        return np.concatenate(ids), np.concatenate(sizes)

    def _encoded_words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`_encoded`, for pieces that are single words to a byte-level tokenizer."""
        letters, tokenize = self.letters[data].tobytes().decode("utf-16-le"), self.tokenizer.model.tokenize
        ids = [[token.id for token in tokenize(letters[a:b])] for a, b in zip(start.tolist(), end.tolist())]
        return np.array(list(chain.from_iterable(ids)), self.dtype), np.array(list(map(len, ids)), np.int64)

    def _single_words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Which pieces the model takes as they are: letters alone, but for a space in front."""
        if self.letters is None:
            return np.zeros(len(start), bool)
        others = np.concatenate(([0], np.cumsum(kinds(data) & IN_WORD == 0)))
        begin = start + (data[start] == 32)
        return (begin < end) & (others[begin] == others[end])

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode new pieces and enter them in the table; returns where the ids of each begin and how many there are."""
        at, sizes = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        word = self._single_words(data, start, end)
        for chosen, encoded in ((word, self._encoded_words), (~word, self._encoded)):
            if not chosen.any():
                continue
            new, n = encoded(data, start[chosen], end[chosen])
            if self.used + len(new) > len(self.ids):
                self.ids = np.concatenate((self.ids[:self.used], np.zeros(self.used + len(new), self.dtype)))
            self.ids[self.used:self.used + len(new)] = new
            at[chosen], sizes[chosen] = self.used + np.cumsum(n) - n, n
            self.used += len(new)
        slots = (hashes % SLOTS).astype(np.int64)
        self.keys[slots], self.at[slots], self.sizes[slots] = hashes, at, sizes
        return at, sizes

    def encode_all(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin (with the end of the last); null is empty."""
        texts = [text or "" for text in texts]
        whole = [i for i, text in enumerate(texts) if "<|" in text]
        if whole:
            ids = self._mixed(texts, set(whole))
            return np.concatenate([np.empty(0, self.dtype), *ids]), np.cumsum([0, *map(len, ids)])
        blobs = [text.encode("utf-8", "replace") for text in texts]
        data = np.frombuffer(b"\n".join([*blobs, b""]), np.uint8)
        text_start = np.cumsum([0, *(len(b) + 1 for b in blobs)])
        if len(data) < 2:
            return np.empty(0, self.dtype), np.zeros(len(texts) + 1, np.int64)
        start = pieces(data, text_start)
        first = np.searchsorted(start, text_start)
        # the line break after each text belongs to no piece
        end = np.append(start[1:], len(data))
        end[first[1:] - 1] = text_start[1:] - 1
        end = np.maximum(start, end)
        seen, begin = data, start
        if self.plain:
            seen = LOWER[data]
            begin = np.minimum(start + (data[start] == 32), end)
        hashes = run_hash(prefix_sums(BYTE_VALUES[seen]), begin, end)
        if self.used > MOST_IDS:
            self._begin()
        slots = (hashes % SLOTS).astype(np.int64)
        at, sizes = self.at[slots], self.sizes[slots]
        missed = np.flatnonzero((self.keys[slots] != hashes) & (begin < end))
        if len(missed):
            new, one, of = np.unique(hashes[missed], return_index=True, return_inverse=True)
            one = missed[one]
            new_at, new_sizes = self._learn(data, start[one], end[one], new)
            at[missed], sizes[missed] = new_at[of], new_sizes[of]
        sizes = np.where(begin < end, sizes, 0)
        total = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        return self.ids[np.repeat(at - total[:-1], sizes) + np.arange(total[-1])], total[first]

    def _mixed(self, texts: list[str], whole: set[int]) -> list[np.ndarray]:
        rest = [text for i, text in enumerate(texts) if i not in whole]
        ids, bounds = self.encode_all(rest)
        others = iter(np.split(ids, bounds[1:-1])) if rest else iter(())
        return [np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype) if i in whole else next(others)
                for i, text in enumerate(texts)]

    def encode_closed(self, texts: Sequence[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`encode_all`, with ``end_id`` after each text."""
        ids, bounds = self.encode_all(texts)
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Ids of each text."""
        ids, bounds = self.encode_all(texts)
        return np.split(ids, bounds[1:-1]) if len(texts) else []


def encoder(path: str) -> PieceEncoder:
    """The process's encoder for a file, so that tasks share one table."""
    key = (path, os.getpid())
    if key not in _encoders:
        _encoders[key] = PieceEncoder(path)
    return _encoders[key]
