"""Vectorized word-level BPE encoding for batches of thousands of plain words.

Most cache misses are plain words: Latin-1 letters with an optional trailing period or comma. For these, normalization
and pre-tokenization reduce to a per-character lookup, and vectorized merging is several times faster than the
``tokenizers`` library's per-word loop. The library provides the character mappings and encodes all other words.
"""

import json
import re

import numpy as np
import pyarrow as pa
import tokenizers

from shelfline.llm.batches import sizes_to_offsets, concat_ranges

LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1")))
PLAIN_WORD_PATTERN = f"^[{LETTERS}]{{1,32}}[.,]?$"
_IS_LETTER = np.array([chr(code) in LETTERS for code in range(256)])
_SLOT_BITS = 20
_NOTHING = _CLASH = -1


class PlainWordEncoder:
    """BPE encoder for plain words. Raises ``ValueError`` if the tokenizer might encode them differently."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        model = json.loads(tokenizer.to_str())["model"]
        added_chars = [
            set(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        is_unsupported = any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        if (
            is_unsupported
            or not model.get("end_of_word_suffix")
            or any(map(set(LETTERS + ".,").issuperset, added_chars))
        ):
            raise ValueError("The tokenizer is no simple BPE with word ends")
        self._spellings = _spellings(
            tokenizer, model["vocab"], model["end_of_word_suffix"]
        )

        ids = [
            [model["vocab"][part] for part in (left, right, left + right)]
            for left, right in model["merges"]
        ]
        left_ids, right_ids, self._merged = np.array(ids, np.int32).reshape(-1, 3).T
        # Append a sentinel pair for "no merge". No symbols can form it, and it ranks after all real merges.
        self._pairs = np.append(_pack_pairs(left_ids, right_ids), 2**62)
        self._no_merge = len(ids)
        self._by_pair = np.argsort(self._pairs)
        slots = _hash_to_slot(self._pairs)
        self._rank_in_slot = np.full(2**_SLOT_BITS, self._no_merge, np.int32)
        self._rank_in_slot[slots] = np.where(
            np.bincount(slots)[slots] > 1, _CLASH, np.arange(len(slots))
        )

        test_words = [
            word
            for c in LETTERS
            for word in (c, f"{c}he", f"in{c},", f"T{c}{c}{c}ing.")
        ]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                test_words, add_special_tokens=False
            )
        ]
        if self.encode(pa.array(test_words)).to_pylist() != expected:
            raise ValueError(
                "The tokenizer does more to plain words than respell their letters"
            )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each plain word.

        Words are grouped by symbol count, longest first. After its best merge, a word moves to the next shorter group.
        """
        codes = np.frombuffer(
            " ".join([*words.to_numpy(zero_copy_only=False), ""]).encode("latin-1"),
            np.uint8,
        )
        padded_ids = self._spellings.take(
            codes[:-1] + 256 * ~_IS_LETTER.take(codes[1:]), axis=0
        ).ravel()
        symbols = padded_ids[padded_ids != _NOTHING]
        sizes = np.diff(
            sizes_to_offsets(padded_ids != _NOTHING)[
                2 * np.flatnonzero(codes == ord(" "))
            ],
            prepend=0,
        )
        starts = sizes_to_offsets(sizes)[:-1]
        counts = np.empty_like(sizes)

        max_size = sizes.max(initial=0)
        word_indices, rows, ranks = (
            np.empty(shape, np.int32)
            for shape in (0, (0, max_size + 2), (0, max_size + 1))
        )
        for size in range(max_size, 0, -1):
            new_indices = np.flatnonzero(sizes == size)
            new_rows = np.full((len(new_indices), size + 2), _NOTHING, np.int32)
            new_rows[:, 1:-1] = symbols[starts[new_indices, None] + np.arange(size)]
            word_indices = np.append(word_indices, new_indices)
            rows = np.vstack([rows, new_rows])
            ranks = np.vstack([ranks, self._ranks(new_rows[:, :-1], new_rows[:, 1:])])

            best = ranks.argmin(axis=1)
            is_done = ranks[np.arange(len(best)), best] == self._no_merge
            symbols[starts[word_indices[is_done], None] + np.arange(size)] = rows[
                is_done, 1:-1
            ]
            counts[word_indices[is_done]] = size
            word_indices, (rows, ranks) = word_indices[~is_done], self._merge(
                rows[~is_done], ranks[~is_done], best[~is_done]
            )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(counts), symbols[concat_ranges(starts, counts)]
        )

    def _merge(
        self, rows: np.ndarray, ranks: np.ndarray, pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at ``pos`` in each row and update the ranks of the two pairs containing the new symbol."""
        row_idx = np.arange(len(pos))
        merged = self._merged[ranks[row_idx, pos]]
        prev_ids = rows[row_idx, pos - 1]
        next_ids = rows[row_idx, pos + 2]
        rows, ranks = (
            np.where(np.arange(m.shape[1] - 1) < pos[:, None], m[:, :-1], m[:, 1:])
            for m in (rows, ranks)
        )
        rows[row_idx, pos] = merged
        ranks[row_idx, pos - 1], ranks[row_idx, pos] = self._ranks(
            prev_ids, merged
        ), self._ranks(merged, next_ids)
        return rows, ranks

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank in the hash table, falling back to binary search for the few collisions."""
        pairs = _pack_pairs(left_ids, right_ids)
        ranks = self._rank_in_slot.take(_hash_to_slot(pairs))
        is_collision = ranks == _CLASH
        ranks[is_collision] = self._by_pair[
            self._pairs.searchsorted(pairs[is_collision], sorter=self._by_pair)
        ]
        return np.where(self._pairs.take(ranks) == pairs, ranks, self._no_merge)


def _spellings(
    tokenizer: tokenizers.Tokenizer, vocabulary: dict[str, int], end_of_word_suffix: str
) -> np.ndarray:
    """Build a lookup table from character code to one or two symbol ids. End-of-word forms are at ``code + 256``."""
    symbol_table = np.full((512, 2), _NOTHING, np.int32)
    for char in LETTERS + ".,":
        text = (
            tokenizer.normalizer.normalize_str(char) if tokenizer.normalizer else char
        )
        if tokenizer.pre_tokenizer:
            text = "".join(
                piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            )
        for row, parts in (
            (ord(char), [*text]),
            (ord(char) + 256, [*text[:-1], text[-1:] + end_of_word_suffix]),
        ):
            if len(parts) > 2 or not vocabulary.keys() >= set(parts):
                raise ValueError(f"The tokenizer has no short spelling of {char!r}")
            symbol_table[row, : len(parts)] = [vocabulary[part] for part in parts]
    return symbol_table


def _pack_pairs(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


def _hash_to_slot(pairs: np.ndarray) -> np.ndarray:
    return (
        pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> (64 - _SLOT_BITS)
    ).view(np.int64)
