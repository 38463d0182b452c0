"""Byte-level BPE over words: token ids of whole texts and exact token counts of every prefix.

Both readers split a text into words as the vocabulary file's pre-tokenizer does and keep the
answer for words already seen, so that a text costs one regular-expression pass.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

CONTRACTION = "'s|'t|'re|'ve|'m|'ll|'d"
ANY_WORD = regex.compile(rf"{CONTRACTION}| ?\p{{L}}+| ?\p{{N}}+| ?[^\s\p{{L}}\p{{N}}]+|\s+(?!\S)|\s+")
ANY_RUN = regex.compile(r"\s{2,}(?=\S)")
# Letters of these texts are exactly [^\W\d_], which the faster standard module can match.
LATIN = re.compile("[\x00-\x7f\xc0-ɏ]*")
LATIN_WORD = re.compile(rf"{CONTRACTION}| ?[^\W\d_]+| ?[0-9]+| ?(?:[^\w\t-\r ]|_)+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
LATIN_RUN = re.compile(r"[\t-\r ]{2,}(?=[^\t-\r ])")
WORDS_KEPT = 600_000
SHORT_WORD = 64
PAIR = 1 << 32


def byte_symbols() -> dict[int, str]:
    """The printable symbol that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordCache(dict):
    """Answers by word; emptied when full, so its memory is bounded."""

    def __init__(self, answer, most: int = WORDS_KEPT):
        super().__init__()
        self.answer, self.most = answer, most

    def __missing__(self, word):
        if len(self) >= self.most:
            self.clear()
        value = self[word] = self.answer(word)
        return value


class ByteBpe:
    """Token ids and prefix counts under one vocabulary file of the tokenizers library.

    Ids of merged tokens must follow the order of the merges, as byte-level vocabularies have it.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.split_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        symbols = {symbol: b for b, symbol in byte_symbols().items()}
        self.tokens = {bytes(map(symbols.__getitem__, t)): i
                       for t, i in tokenizer.get_vocab(with_added_tokens=False).items() if t not in self.special}
        self.longest = max(map(len, self.tokens))
        self.word = tiktoken.Encoding("word", pat_str="(?s).+", mergeable_ranks=self.tokens, special_tokens={})
        self.word_ids = WordCache(self._word_ids)
        self.word_counts = WordCache(self._word_counts)
        self.pairs = WordCache(self._is_pair)

    @staticmethod
    def words(text: str) -> list[str]:
        return (LATIN_WORD if LATIN.fullmatch(text) else ANY_WORD).findall(text)

    # --- ids

    def _word_ids(self, word: str) -> bytes:
        return array("I", self.word.encode_ordinary(word)).tobytes()

    def ids(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit numbers; special strings become their own id."""
        out, at = [], 0
        for found in self.split_special.finditer(text):
            out += map(self.word_ids.__getitem__, self.words(text[at:found.start()]))
            out.append(array("I", [self.special[found[0]]]).tobytes())
            at = found.end()
        out += map(self.word_ids.__getitem__, self.words(text[at:] if at else text))
        return b"".join(out)

    # --- prefix counts

    def _is_pair(self, pair: int) -> bool:
        """Whether the second token can follow the first: their joined bytes encode to just these two."""
        first, second = divmod(pair, PAIR)
        joined = b"".join(self.word.decode_single_token_bytes(t) for t in (first, second))
        return self.word._encode_single_piece(joined) == [first, second]

    def _long_counts(self, text: bytes) -> list[int]:
        """Token counts of the prefixes of one long word, byte by byte.

        The encoding of a prefix ends in the one token that may follow the last token of the
        encoding of what stands before it, so each count is an earlier count plus one.
        """
        token_of, pairs, longest = self.tokens.get, self.pairs, self.longest
        last, count = [0], [0]
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - longest), end):
                token = token_of(text[start:end])
                if token is not None and (not start or pairs[last[start] * PAIR + token]):
                    last.append(token)
                    count.append(count[start] + 1)
                    break
        return count

    def _word_counts(self, word: str) -> bytes:
        """Token counts (32-bit) of the word's prefixes, one for each character; words share those of common prefixes."""
        if len(word) == 3 and word in ("'re", "'ve", "'ll"):  # cut short, these are two words
            return array("i", [1, 2, len(self.word.encode_ordinary(word))]).tobytes()
        if len(word) > SHORT_WORD:
            ends = np.cumsum([len(c.encode()) for c in word])
            return np.array(self._long_counts(word.encode()), np.int32)[ends].tobytes()
        known_counts, encode, known, counts = self.word_counts, self.word.encode_ordinary, len(word) - 1, b""
        while known and not (counts := known_counts.get(word[:known], b"")):
            known -= 1
        for end in range(known + 1, len(word) + 1):
            counts += len(encode(word[:end])).to_bytes(4, "little")
            known_counts[word[:end]] = counts
        return counts

    def _plain_counts(self, text: str) -> np.ndarray:
        latin = LATIN.fullmatch(text)
        words = (LATIN_WORD if latin else ANY_WORD).findall(text)
        if not words:
            return np.zeros(0, np.int32)
        within = np.frombuffer(b"".join(map(self.word_counts.__getitem__, words)), np.int32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        totals = within[np.cumsum(lengths) - 1]
        counts = within + np.repeat(np.cumsum(totals, dtype=np.int32) - totals, lengths)
        for run in (LATIN_RUN if latin else ANY_RUN).finditer(text):
            # A prefix that ends after the run holds it as one word; the whole text gives its last character to the next.
            before = counts[run.start() - 1] if run.start() else 0
            counts[run.end() - 1] = before + np.frombuffer(self.word_counts[run[0]], np.int32)[-1]
        return counts

    def prefix_counts(self, text: str) -> np.ndarray:
        """Token count of text[:1], text[:2], ..., of the whole text."""
        out, at, base = [], 0, 0
        for found in self.split_special.finditer(text):
            part = self._plain_counts(text[at:found.end() - 1]) + base
            own = found.start() - at
            base = (int(part[own - 1]) if own else base) + 1
            out += [part, np.array([base], np.int32)]
            at = found.end()
        tail = self._plain_counts(text[at:] if at else text)
        return np.concatenate([*out, tail + base]).astype(np.int32) if out else tail
