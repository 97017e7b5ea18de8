"""Token ids of whole texts under a tokenizer whose words end at white space."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

#: Words of visible ASCII characters and Latin letters, which keep their form under
#: normalisation.  The sign that opens a special token is left out, and so is the
#: dotted capital I, whose lower case is two characters.
PLAIN = r"^[!-;=-~À-ÖØ-öø-įı-ſ]*$"
#: How the tokenizer splits a lower-case word before merging.
PIECE = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write the 256 bytes.

    Visible Latin-1 characters stand for themselves, the others follow from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokens:
    """Encodes many texts at once, each different word only once.

    The vocabulary drops white space and never joins across it, so a text's ids
    are those of its words in order.  Plain words go in one string to a merger
    that knows the same vocabulary, with a blank for the end of a word; all others
    go to the tokenizer itself.  Strings that spell a special token are ordinary text.
    """

    def __init__(self, path: str):
        # A task has one core; threads of the library would only take others' time.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        letters, ranks = byte_letters(), {}
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            word = token.removesuffix("</w>")
            if all(c in letters for c in word) and i not in self.tokenizer.get_added_tokens_decoder():
                ranks[bytes(letters[c] for c in word) + b" " * (word != token)] = i
        self.merger = tiktoken.Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})
        self.newline = ranks[b"\n"]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words, and where each word's begin and how many they are."""
        is_plain = pc.match_substring_regex(words, PLAIN)
        plain, others = words.filter(is_plain), words.filter(pc.invert(is_plain)).to_pylist()
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(plain)], plain), "\n")[0].as_py().lower() + "\n"
        found = self.merger.encode_to_numpy(PIECE.sub(r"\g<0> ", lines), disallowed_special=())
        ends = found == self.newline
        rest = [np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        first = np.diff(np.flatnonzero(ends), prepend=-1)[: len(plain)] - 1
        size = np.concatenate([first, [len(x) for x in rest]]).astype(np.int32)
        # The other words' ids stand behind those of all plain ones.
        order = np.argsort(~is_plain.to_numpy(zero_copy_only=False), kind="stable")
        sizes, starts = np.zeros((2, len(words)), dtype=np.int32)
        sizes[order], starts[order] = size, np.cumsum(size) - size
        return np.concatenate([found[~ends], *rest]).astype("<u4"), starts, sizes

    def encode(self, texts: pa.Array, block_bytes: int = 16_000_000) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; null counts as empty.

        Texts go in blocks of about ``block_bytes``; a longer one is a block of its own.
        """
        texts = pc.fill_null(texts, "")
        length, start = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64), 0
        while start < len(texts):
            before = length[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(length, before + block_bytes, side="right")))
            yield from self._encode_block(texts[start:end])
            start = end

    def _encode_block(self, texts: pa.Array) -> Iterator[bytes]:
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.values.dictionary_encode()
        ids, starts, sizes = self.encode_words(words.dictionary)
        word = words.indices.to_numpy()
        size = sizes[word]
        ends = np.append(0, np.cumsum(size, dtype=np.int64))
        # Within a block all places fit 32 bits.
        shift = starts[word] - ends[:-1].astype(np.int32)
        ids = ids[np.repeat(shift, size) + np.arange(ends[-1], dtype=np.int32)]
        bounds = ends[split.offsets.to_numpy()].tolist()
        for a, b in zip(bounds, bounds[1:]):
            yield ids[a:b].tobytes()


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """One encoder per Python worker, kept between its tasks."""
    return WordTokens(path)
