"""Text tokenization, with a per-word cache of token ids where that gives identical results."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pricetrail.llm.text import RaggedArray, raw_bytes

TOKEN_TYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 64 * 1024**2
_WORDS_PER_CALL = 250
_PROBE_TEXT = " It's  a probe,\twith 12\r\nkinds of\x0b\x0cspace . \n"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached across a worker's tasks."""
    return Encoder(Tokenizer.from_str(definition))


class Encoder:
    """Encodes texts without special tokens, padding or truncation.

    If the tokenizer drops whitespace, encoding word by word is equivalent to encoding the whole
    text, so token ids are cached per word. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        per_word_ids = [
            token for word in _PROBE_TEXT.split() for token in self._ids(word)
        ]
        self._drops_space = per_word_ids == self._ids(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self._drops_space:
            ids = [np.array(self._ids(text), TOKEN_TYPE) for text in texts.to_pylist()]
            return RaggedArray.of_sizes(
                np.concatenate(ids), np.array([len(row) for row in ids])
            )
        words = pc.ascii_split_whitespace(texts)
        encoded = words.values.dictionary_encode()
        packed = raw_bytes(
            self._look_up(encoded.dictionary.cast(pa.string())).take(encoded.indices)
        )
        bounds = packed.bounds[words.offsets.to_numpy()] // TOKEN_TYPE.itemsize
        return RaggedArray(packed.values.view(TOKEN_TYPE), bounds)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return packed token ids for distinct `words`, encoding and caching any cache misses."""
        is_hit = pc.is_in(self._known["word"], words)
        hits = self._known.filter(is_hit)
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"].combine_chunks())))
        new_entries = pa.table(
            {"word": misses, "ids": pack_token_ids(self._encode_words(misses))}
        )
        lookup = pa.concat_tables([hits, new_entries]).combine_chunks()
        is_cache_full = self._known.nbytes > _REMEMBERED_BYTES
        self._known = (
            lookup if is_cache_full else pa.concat_tables([self._known, new_entries])
        )
        return lookup["ids"].chunk(0).take(pc.index_in(words, lookup["word"].chunk(0)))

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        ids = array("I")
        sizes = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = word_list[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.extend(encoding.ids)
            np.add.at(sizes, start + np.array(encoding.word_ids, np.int64), 1)
        return RaggedArray.of_sizes(np.array(ids, TOKEN_TYPE), sizes)


def pack_token_ids(ids: RaggedArray) -> pa.Array:
    """Pack each row's token ids into a single binary value."""
    buffers = [
        None,
        pa.py_buffer(ids.bounds * TOKEN_TYPE.itemsize),
        pa.py_buffer(ids.values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), buffers).cast(pa.binary())
