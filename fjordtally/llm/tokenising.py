"""Batch encoding of texts to token ids, using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fjordtally.llm.arrays import lengths_to_offsets, concat_ranges, text_slices

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_WORD_BYTES_PER_CHUNK = 1 << 10
_MAX_KNOWN_WORDS = 1_000_000
_MAX_KNOWN_BYTES = 32 << 20
_SEPARATOR = "^"
_PROBE_TEXT = " One  word's\tend,\nthen 12 (more) words.\r\n\x0b\x0c"


def default_tokenizer_path() -> str:
    """Return the path of the default vocabulary file under ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"Set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}."
        )
    return str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)


class Encoder:
    """Encodes whole texts without special tokens, padding or truncation.

    If the tokenizer drops whitespace, a word has the same token ids regardless of its position. In
    that case each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        text_ids, word_ids = (
            self._encode(texts)[0] for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self.drops_white_space = np.array_equal(text_ids, word_ids)
        self._divider = self._encode([_SEPARATOR])[0]
        self._known_words = pa.array([_SEPARATOR])
        self._known_ids = self._divider, np.array([len(self._divider)])

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each batch's row slice, token ids and offsets, in order. Nulls encode as empty."""
        slices = list(text_slices(texts))
        batches = (texts[rows].fill_null("") for rows in slices)
        if not self.drops_white_space:
            for rows, batch in zip(slices, batches):
                yield rows, *self._encode(batch.to_pylist())
            return
        batch_offsets, batch_words = [], []
        for split in map(pc.ascii_split_whitespace, batches):
            batch_offsets.append(split.offsets.to_numpy())
            batch_words.append(split.values.dictionary_encode())
        dictionaries = [self._known_words, *(words.dictionary for words in batch_words)]
        unified = (
            pa.chunked_array(dictionaries, pa.string()).dictionary_encode().chunks[1:]
        )
        pa.default_memory_pool().release_unused()
        word_ids, word_offsets = self._ids_of(unified[-1].dictionary)
        for rows, text_offsets, words, mapping in zip(
            slices, batch_offsets, batch_words, unified, strict=True
        ):
            word_indices = mapping.indices.to_numpy()[words.indices.to_numpy()]
            starts = word_offsets[word_indices]
            lengths = word_offsets[word_indices + 1] - starts
            yield rows, word_ids[concat_ranges(starts, lengths)], lengths_to_offsets(
                lengths
            )[text_offsets]

    def _ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for distinct ``words``. The cached words must come first."""
        parts = [self._known_ids, *self._encode_words(words[len(self._known_words) :])]
        ids, lengths = (
            np.concatenate(part).astype(np.int32, copy=False) for part in zip(*parts)
        )
        if len(words) <= _MAX_KNOWN_WORDS and words.nbytes <= _MAX_KNOWN_BYTES:
            self._known_words, self._known_ids = words, (ids, lengths)
        return ids, lengths_to_offsets(lengths)

    def _encode_words(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token ids and per-word token counts for each chunk of words.

        A chunk is encoded as one joined text, unless its words contain the separator.
        """
        for rows in text_slices(words, _WORD_BYTES_PER_CHUNK):
            chunk = words[rows].to_numpy(zero_copy_only=False).tolist()
            joined_ids = self._encode([f" {_SEPARATOR} ".join([*chunk, ""])])[0]
            is_separator = np.isin(joined_ids, self._divider)
            if len(self._divider) == 1 and is_separator.sum() == len(chunk):
                yield joined_ids[~is_separator], np.diff(
                    np.flatnonzero(is_separator), prepend=-1
                ) - 1
            else:
                word_ids, offsets = self._encode(chunk)
                yield word_ids, np.diff(offsets)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(id_lists), np.int32), lengths_to_offsets(
            list(map(len, id_lists))
        )
