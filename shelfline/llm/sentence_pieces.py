"""N-best segmentation and decoding of texts with a SentencePiece model.

Alternative segmentations are used for subword regularisation (Kudo, 2018). A path's score is the sum of its pieces'
log-probabilities. A unigram model stores these, so the paths match the library's. A BPE model only ranks its
pieces, so probabilities are derived from the ranks using Zipf's law. Its best path is then a likely segmentation,
but may differ from the one its merges produce; use :mod:`shelfline.llm.tokenizing` for that.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfline.llm.batches import (
    code_points,
    convert_in_slices,
    sizes_to_offsets,
    spans,
    value_sizes,
)
from shelfline.llm.corpus import or_empty
from shelfline.llm.piece_lattice import FIRST_BYTE_SYMBOL, Lattice, PieceTrie
from shelfline.llm.tokenizing import ID_LISTS, Tokenizer

# SentencePiece's whitespace marker, its decoded text for an unknown id, and its score penalty for an unknown id.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0
SLICE_BYTES = 2**20


@dataclass(frozen=True)
class PieceModel:
    """A model's vocabulary: a piece ``trie``, a ``has_piece`` mask by code point, and UTF-8 ``spellings`` by id."""

    trie: PieceTrie
    has_piece: np.ndarray
    spellings: pa.Array
    unknown_id: int
    prefix: str

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "PieceModel":
        """Read a lossless ``.model``: one with byte fallback that neither rewrites text nor joins words."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
        pieces, piece_bytes = {}, []
        for piece_id in range(processor.vocab_size()):
            text = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                piece_bytes.append(bytes.fromhex(text[3:5]))
                pieces[(FIRST_BYTE_SYMBOL + piece_bytes[-1][0],)] = piece_id
            elif processor.is_unknown(piece_id) or processor.is_control(piece_id):
                piece_bytes.append(
                    UNKNOWN_TEXT.encode() if processor.is_unknown(piece_id) else b""
                )
            else:
                piece_bytes.append(text.encode())
                if " " in text.lstrip(" "):
                    raise ValueError(f"The piece {text!r} spans words")
                if not processor.is_unused(piece_id):
                    pieces[tuple(map(ord, text))] = piece_id

        probe_text = "ﬁne  Ａ\tb\n\U0010fffd "
        if processor.decode(processor.encode(probe_text)) != probe_text:
            raise ValueError(
                "The model loses text: it normalises it or has no byte fallback"
            )
        has_piece = np.zeros(FIRST_BYTE_SYMBOL + 256, bool)
        has_piece[[piece[0] for piece in pieces if len(piece) == 1]] = True
        prefix = " " if processor.normalize("a").startswith(SPACE_MARK) else ""
        trie = PieceTrie(pieces, piece_scores(processor))
        return cls(trie, has_piece, pa.array(piece_bytes), processor.unk_id(), prefix)


def piece_scores(processor: sentencepiece.SentencePieceProcessor) -> np.ndarray:
    """Return the log-probability of each id. If all scores are integers, they are treated as BPE merge ranks."""
    ids = range(processor.vocab_size())
    is_text = np.array(
        [
            not (
                processor.is_byte(i)
                or processor.is_control(i)
                or processor.is_unknown(i)
            )
            for i in ids
        ]
    )
    scores = np.array([processor.get_score(i) for i in ids])
    if (scores == np.round(scores)).all():
        frequencies = 1 / np.maximum(np.cumsum(is_text), 1)
        scores = np.log(frequencies / frequencies[is_text].sum())
    return np.where(is_text, scores, scores[is_text].min() - UNKNOWN_PENALTY)


def best_segmentations(docs: DataFrame, model: PieceModel, n: int) -> DataFrame:
    """Return the ``n`` best segmentations of each full text as ``doc_id``, one-based ``rank``, ``score`` and ``ids``.

    A text with fewer than ``n`` yields all of them, and a null or empty text yields one with no ids. Tie-breaking
    depends only on the text. Out-of-vocabulary characters use byte fallback, so encoding is lossless. ``round_trip``
    verifies this by decoding each segmentation in the same task, while the text is still in memory.
    """
    if n < 1:
        raise ValueError("Ask for at least one segmentation")

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in spans(value_sizes(batch["text"]), SLICE_BYTES):
                yield _segment_batch(
                    model, n, batch["doc_id"][span], batch["text"][span]
                )

    schema = "doc_id bigint, rank int, score double, ids array<int>, round_trip boolean"
    return docs.select(
        col("doc_id").cast("bigint"), or_empty().alias("text")
    ).mapInArrow(segment_partition, schema)


def decode(model: PieceModel, ids: Column | str) -> Column:
    """Decode an array of ids to text, returning null for a null array.

    Control ids are dropped, null and unknown ids become ``UNKNOWN_TEXT``, and invalid UTF-8 becomes U+FFFD.
    """
    ids = col(ids) if isinstance(ids, str) else ids
    return convert_in_slices(
        ids, lambda: lambda id_lists: _decode(model, id_lists), "string"
    )


def _segment_batch(
    model: PieceModel, n: int, doc_ids: pa.Array, texts: pa.Array
) -> pa.RecordBatch:
    """Segment a slice of texts, building each distinct word's lattice once.

    No piece spans words, so a text's lattice is the concatenation of its words' lattices.
    """
    words, word_offsets = _split_words(texts, model.prefix)
    dict_encoded = words.dictionary_encode()
    lattice = Lattice(
        model.trie, *_words_to_symbols(dict_encoded.dictionary, model.has_piece)
    )
    best_ids, best_scores, margins = lattice.best_paths()
    word_indices = dict_encoded.indices.to_numpy()
    ids_per_word = best_ids.take(dict_encoded.indices)
    ids = ids_per_word.values.to_numpy()
    id_offsets = ids_per_word.offsets.to_numpy()
    get_word_paths = cache(
        lambda word_index: list(islice(lattice.ranked_paths(word_index), n))
    )

    rows = []
    for doc_index, (start, end) in enumerate(pairwise(word_offsets)):
        doc_words = word_indices[start:end]
        best_score = best_scores[doc_words].sum()
        for rank, (loss, edits) in enumerate(
            _best_variants(get_word_paths, doc_words, margins[doc_words], n), start=1
        ):
            rows.append(
                (
                    doc_index,
                    rank,
                    best_score - loss,
                    _splice_ids(ids, id_offsets[start : end + 1], edits),
                )
            )
    doc_indices, ranks, scores, paths = map(
        pa.array, zip(*rows), (pa.int32(), pa.int32(), pa.float64(), ID_LISTS)
    )
    round_trip = pc.equal(_decode(model, paths), texts.take(doc_indices))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "rank": ranks,
            "score": scores,
            "ids": paths,
            "round_trip": round_trip,
        }
    )


def _best_variants(
    get_word_paths: Callable, words: np.ndarray, margins: np.ndarray, n: int
) -> list[tuple[float, list]]:
    """Return a text's ``n`` best paths, each as its score loss and ``(position, ids)`` word edits to the best path.

    Only the ``n - 1`` words with the smallest margins over their second-best paths need searching. Resegmenting just
    one of those gives ``n - 1`` paths, and none of them is worse than a path that resegments any other word.
    """
    variants = [(0.0, [])]
    for position in sorted(np.argsort(margins, kind="stable")[: n - 1].tolist()):
        paths = get_word_paths(int(words[position]))
        candidates = [
            (loss + delta, [*edits, (position, ids)])
            for loss, edits in variants
            for delta, ids in paths
        ]
        variants = sorted(candidates, key=itemgetter(0))[:n]
    return variants


def _splice_ids(
    ids: np.ndarray, id_offsets: np.ndarray, edits: list[tuple[int, list[int]]]
) -> np.ndarray:
    parts, cursor = [], id_offsets[0]
    for position, replacement_ids in edits:
        parts += [ids[cursor : id_offsets[position]], replacement_ids]
        cursor = id_offsets[position + 1]
    return np.concatenate([*parts, ids[cursor : id_offsets[-1]]], dtype=np.int32)


def _split_words(texts: pa.Array, prefix: str) -> tuple[pa.Array, list[int]]:
    """Return a flat array of words, including their leading spaces, and each text's offset into it."""
    prefixed = [
        text and prefix.encode() + text for text in texts.cast(pa.binary()).to_pylist()
    ]
    data = b"".join(prefixed)
    text_starts = sizes_to_offsets(np.array([len(text) for text in prefixed], np.int64))
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return words, np.searchsorted(starts, text_starts).tolist()


def _words_to_symbols(
    words: pa.Array, has_piece: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' code points, with byte fallback for those without a piece, and each word's symbol count."""
    chars = code_points(
        pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[0].as_py()
    )
    is_unknown = ~has_piece[chars]
    widths = np.ones(len(chars), np.int64)
    widths[is_unknown] += np.searchsorted(
        [0x80, 0x800, 0x10000], chars[is_unknown], "right"
    )
    unknown_bytes = np.frombuffer(
        chars[is_unknown].tobytes().decode("utf-32-le").encode(), np.uint8
    )
    symbols = chars.repeat(widths)
    symbols[is_unknown.repeat(widths)] = (
        unknown_bytes.astype(np.uint32) + FIRST_BYTE_SYMBOL
    )
    return symbols, np.diff(
        sizes_to_offsets(widths)[sizes_to_offsets(pc.utf8_length(words).to_numpy())]
    )


def _decode(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(model.unknown_id).to_numpy()
    piece_bytes = model.spellings.take(
        np.where((ids >= 0) & (ids < len(model.spellings)), ids, model.unknown_id)
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays(sizes_to_offsets(value_sizes(id_lists)), piece_bytes),
        b"",
    )
    texts = [
        data.decode(errors="replace").removeprefix(model.prefix)
        for data in joined.to_pylist()
    ]
    return pa.array(
        texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
    )
