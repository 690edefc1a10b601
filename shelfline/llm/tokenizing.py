"""Public tokenizer files, made ready to encode texts inside tasks.

A file is read once, where the job is submitted, and travels with the tasks. Executors need only the library.
"""

import hashlib
import os
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, field
from functools import cached_property, partial
from importlib import metadata
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column

from shelfline.llm.batches import Conversion, convert_in_slices
from shelfline.llm.corpus import WHITE_SPACE, or_empty
from shelfline.llm.plain_words import PLAIN_WORD_PATTERN, PlainWordEncoder

LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
ID_LISTS = pa.list_(pa.int32())
CACHE_BYTES = 48 * 2**20
# Slices of this much text repay a look-up in the word cache.
SLICE_BYTES = 4 * 2**20
_WORDS_PER_CALL = 128
# A word that is seldom part of another.
_SEPARATOR = " ~ "

_Encode = Callable[[str], list[int]]


@dataclass(frozen=True)
class Tokenizer:
    """The ``content`` of a tokenizer file, and the ``library`` that reads it.

    Texts are encoded without added special tokens, truncation or padding. Special strings inside a text are
    treated as the library does by default.
    """

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Tokenizer":
        """Read a ``.json`` or ``.model`` file. A relative name lies in ``folder``, by default ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in LIBRARIES:
            raise ValueError(f"{name} is not a {' or '.join(LIBRARIES)} file")
        return cls(LIBRARIES[path.suffix], path.read_bytes())

    @cached_property
    def version(self) -> str:
        """A digest that changes with the file's content and with the release of the library."""
        return hashlib.sha256(
            f"{self.library} {metadata.version(self.library)}\n".encode() + self.content
        ).hexdigest()

    @cached_property
    def ignores_spacing(self) -> bool:
        """Whether white space only separates words, as tried with each kind of it between each kind of word."""
        words = ("the", "New", "York", "'s", "é", "\u0301", "7", ".", "語")
        trials = product(words, [*WHITE_SPACE, "  ", "\n\n"], words)
        encode = self._library_encoder()
        alone = {word: encode(word) for word in words}
        return all(
            encode(gap + left + gap + right + gap) == alone[left] + alone[right]
            for left, gap, right in trials
        )

    def encoder(self) -> Conversion:
        """A function from an array of texts, none of them null, to their lists of ids. Make one per task."""
        encode = self._library_encoder()
        if not self.ignores_spacing:
            return partial(_encode_each, encode)
        encode_words = partial(_encode_joined, encode)
        return _WordCache(
            self._plain_words.encode if self._plain_words else encode_words,
            encode_words,
        ).encode

    def __getstate__(self) -> dict:
        """What follows from the file alone is worked out once and travels with it, so that no task repeats that."""
        return {
            **vars(self),
            "ignores_spacing": self.ignores_spacing,
            "_plain_words": self._plain_words,
        }

    @cached_property
    def _plain_words(self) -> PlainWordEncoder | None:
        if self.library == "tokenizers" and self.ignores_spacing:
            with suppress(ValueError):
                return PlainWordEncoder(self._from_json())
        return None

    def _library_encoder(self) -> _Encode:
        if self.library == "sentencepiece":
            return sentencepiece.SentencePieceProcessor(model_proto=self.content).encode
        tokenizer = self._from_json()
        return lambda text: tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )[0].ids

    def _from_json(self) -> tokenizers.Tokenizer:
        # A task has one core, so threads of the library's own would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def token_ids(tokenizer: Tokenizer, text: Column | str = "text") -> Column:
    """A text's ids as the tokenizer's own library gives them. A null or empty text has none."""
    return convert_in_slices(
        or_empty(text), tokenizer.encoder, "array<int>", SLICE_BYTES
    )


class _WordCache:
    """Encodes each word once and assembles texts from the results, for tokenizers that ignore spacing.

    Most running words of a corpus are repeats, and looking one up costs a small fraction of encoding it.
    """

    def __init__(self, encode_plain: Conversion, encode_others: Conversion):
        self._encode_plain = encode_plain
        self._encode_others = encode_others
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LISTS)

    def encode(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        coded = words.flatten().dictionary_encode()
        ids = self._ids_of(coded.dictionary).take(coded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            # Frequent words were met early, so the older half is the one worth keeping.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        asked = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        slots = np.full(len(words), -1)
        slots[asked[asked >= 0]] = np.flatnonzero(asked >= 0)
        missed = np.flatnonzero(slots < 0)
        is_plain = pc.match_substring_regex(
            words.take(missed), PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        slots[np.append(missed[is_plain], missed[~is_plain])] = len(
            self._words
        ) + np.arange(len(missed))
        plain = words.take(missed[is_plain])
        others = words.take(missed[~is_plain])
        self._words = pa.concat_arrays([self._words, plain, others])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_plain(plain), self._encode_others(others)]
        )
        return self._ids.take(slots)


def _encode_joined(encode: _Encode, words: pa.Array) -> pa.Array:
    """Encode many words in each call, unless their ids cannot be told from those of the separator."""
    separator = encode(_SEPARATOR)
    found = [pa.array([], ID_LISTS)]
    for some in (
        words[start : start + _WORDS_PER_CALL]
        for start in range(0, len(words), _WORDS_PER_CALL)
    ):
        ids = np.array(
            encode(_SEPARATOR.join([*some.to_numpy(zero_copy_only=False), ""])),
            np.int32,
        )
        ends = np.flatnonzero(np.isin(ids, separator, kind="sort"))
        if len(separator) == 1 and len(ends) == len(some):
            found.append(
                pa.ListArray.from_arrays(
                    np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
                )
            )
        else:
            found.append(_encode_each(encode, some))
    return pa.concat_arrays(found)


def _encode_each(encode: _Encode, texts: pa.Array) -> pa.Array:
    return pa.array(
        [np.array(encode(text), np.int32) for text in texts.to_pylist()], ID_LISTS
    )
