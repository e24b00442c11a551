"""Encode texts as token ids within a Spark task, using a Hugging Face `tokenizers` file."""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from landfall.llm.batches import Batches, split_batches_by_size, lengths_to_offsets
from landfall.llm.words import dictionary_encode_words
from landfall.operators.joins import estimate_size_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "word_bpe_49k.json"

_TASK_BYTES = 128 << 20
_CHUNK_BYTES = 4 << 20
_REMEMBERED_BYTES = 56 << 20

# A tokenizer ignores whitespace if encoding this text whole and word by word gives the same ids.
_PROBE_TEXT = " It's 12 o'clock,  they\tsaid:\n\nÉté . . déjà-vu ! \r\n"


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.

    The contents are sent to the tasks, so the file only needs to exist on the driver.
    """
    path = path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER)
    return Path(path).read_text(encoding="utf-8")


def coalesce_small_partitions(texts: DataFrame) -> DataFrame:
    """Coalesce small partitions without idling cores, since each task rebuilds its word cache."""
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    return texts.coalesce(
        min(max(n_cores, estimate_size_bytes(texts) // _TASK_BYTES), 1 << 30)
    )


class Encoder:
    """Encodes the texts of one task, without added special tokens, truncation or padding.

    If the tokenizer ignores whitespace, each distinct word is encoded once and cached, which gives
    the same ids several times faster. With `literal_specials`, special tokens that appear in the
    input are encoded as ordinary text rather than as their special token ids.
    """

    def __init__(self, tokenizer_json: str, literal_specials: bool = False):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = literal_specials
        self._by_word = (
            self._encode([_PROBE_TEXT]).values
            == self._encode(_PROBE_TEXT.split()).values
        )
        if self._by_word:
            # Words never contain a newline, so a newline token can delimit words encoded together.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._forget()

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield chunks of the batches, each with the token ids of `text` and their row offsets."""
        for batch in split_batches_by_size(batches, "text", _CHUNK_BYTES):
            if self._by_word:
                words, word_counts = dictionary_encode_words(batch["text"])
                ids = self._look_up(words.dictionary).take(words.indices)
                text_bounds = lengths_to_offsets(word_counts)
            else:
                ids = self._encode(batch["text"].to_pylist())
                text_bounds = slice(None)
            yield batch, ids.values.to_numpy(), ids.offsets.to_numpy()[text_bounds]

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        # To minimize memory use, hash the chunk's few words and probe with the larger cache.
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()

        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(uncached_words.to_pylist())]
        )
        # The memory pool would otherwise retain the old buffers each time the two arrays grow.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), self._encode([])

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        texts = (
            b"\n".join(chunk).decode(errors="replace") + "\n"
            for chunk in batched(words, 256)
        )
        ids = self._encode(texts).values.to_numpy()
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        offsets = lengths_to_offsets(np.diff(ends, prepend=-1) - 1)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, ends))

    def _encode(self, texts: Iterable[str]) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [np.array(encode([text])[0].ids, np.uint32) for text in texts]
        return pa.array(ids, pa.list_(pa.uint32()))
