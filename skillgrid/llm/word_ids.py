"""Token ids of whole texts, put together from those of their words.

Texts are cut before white space, and each distinct word is encoded once. A comma or
full stop between a letter and white space is a word of its own. Words and their ids
are kept in Arrow arrays, which take a small part of the memory that as many Python
objects would, and texts are cut and put together without a step per word.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skillgrid.llm.text import encoded

BYTES_AT_ONCE = 4_000_000
ROWS_AT_ONCE = 500

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


class WordIds:
    """Encodes texts by word and remembers their ids in about `most_bytes`.

    `encode_words` gives the ids of each of a list of words, or None for a word beside
    which a text may not be cut; `encode_text` those of a text that holds such a word.
    A word has the white space before it, one of the bytes `cuts`. Bytes of a text are
    replaced by `table` before it is cut. Ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], list[bytes | None]],
                 encode_text: Callable[[str], bytes], cuts: bytes, table: bytes | None = None,
                 most_bytes: int = 24_000_000):
        self.encode_words, self.encode_text = encode_words, encode_text
        self.is_cut = np.isin(np.arange(256), list(cuts))
        self.table, self.most_bytes = table, most_bytes
        self.words, self.ids = pa.array([], pa.binary()), pa.array([], pa.large_binary())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; NULL and empty texts have none."""
        data = [encoded(text) for text in texts]
        ends = np.cumsum([0, *map(len, data)])
        joined = b"".join(data)
        if not joined:
            return data
        if self.table:
            joined = joined.translate(self.table)
        starts = np.append(self._word_starts(np.frombuffer(joined, np.uint8), ends), len(joined))
        ids = self._ids(pa.Array.from_buffers(
            pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(joined)]))
        word = np.searchsorted(starts, ends)
        at = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)[word].tolist()
        unknown = np.append(0, np.cumsum(np.asarray(ids.is_null())))[word] if ids.null_count else np.zeros(len(word))
        found = memoryview(ids.buffers()[2] or b"")
        return [self.encode_text(text) if whole else bytes(found[start:end])
                for text, whole, start, end in zip(texts, np.diff(unknown).tolist(), at, at[1:])]

    def _word_starts(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        start = self.is_cut[data]
        start[ends[ends < len(data)]] = True
        points = np.flatnonzero((data == ord(",")) | (data == ord(".")))
        points = points[np.append(start, True)[points + 1] & _IS_LETTER[data[points - 1]]]
        start[points] = True
        return np.flatnonzero(start)

    def _ids(self, words: pa.Array) -> pa.Array:
        found = words.dictionary_encode()
        row = pc.index_in(found.dictionary, value_set=self.words)
        new = found.dictionary.filter(row.is_null())
        row = row.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        row[row < 0] = np.arange(len(self.words), len(self.words) + len(new))
        known = pa.concat_arrays([self.words, new])
        ids = pa.concat_arrays([self.ids, pa.array(self.encode_words(new.to_pylist()), pa.large_binary())])
        of_distinct = ids.take(pa.array(row))
        # Words of the latest texts stay when there are too many.
        fits = known.nbytes + ids.nbytes <= self.most_bytes
        self.words, self.ids = (known, ids) if fits else (found.dictionary, of_distinct)
        return of_distinct.take(found.indices)


def special_tokens(tokenizer: Tokenizer) -> re.Pattern:
    """Finds a word that holds one of the tokenizer's special tokens, or a part of it, in either case."""
    tokens = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    parts = [max(re.split(r"[\s.,]+", token), key=len) for token in tokens]
    return re.compile("|".join(map(re.escape, parts)).encode() or rb"(?!)", re.IGNORECASE)


def ids_of_joined(tokenizer: Tokenizer, words: list[bytes], marked: np.ndarray, first: bool) -> list[bytes]:
    """The ids of each of `words`, encoded together; the first or the last token of each is `marked`."""
    out = []
    for start in range(0, len(words), 1000):
        some = words[start:start + 1000]
        ids = np.array(tokenizer.encode_batch_fast([b"".join(some).decode()], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(marked[ids])
        ends = np.append(ends[1:], len(ids)) if first else ends + 1
        data, at = ids.tobytes(), 0
        for _, end in zip(some, (ends * 4).tolist(), strict=True):
            out.append(data[at:end])
            at = end
    return out


def ids_of_each(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    return [np.array(found.ids, "<u4").tobytes() for start in range(0, len(texts), 1000)
            for found in tokenizer.encode_batch_fast(texts[start:start + 1000], add_special_tokens=False)]


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str | None]]]:
    """The doc_ids and texts of `batches`, in groups of about as many bytes."""
    doc_ids, texts, size = [], [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            some = batch.slice(start, ROWS_AT_ONCE)
            doc_ids += some["doc_id"].to_pylist()
            texts += some["text"].to_pylist()
            size += some["text"].nbytes
            if size >= BYTES_AT_ONCE:
                yield doc_ids, texts
                doc_ids, texts, size = [], [], 0
                # Arrow would keep the memory of every worker at its highest.
                pa.default_memory_pool().release_unused()
    if doc_ids:
        yield doc_ids, texts
    pa.default_memory_pool().release_unused()
