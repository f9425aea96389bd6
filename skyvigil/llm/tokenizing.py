"""Text encoding with a `tokenizers` (.json) or `sentencepiece` (.model) vocabulary.

Words repeat, so encoding each distinct word once is many times faster than encoding every text. This
gives the same ids only if no token can span a word boundary. `Encoder` checks this for its vocabulary,
and falls back to encoding whole texts.
"""

import hashlib
import importlib.metadata
import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from skyvigil.llm.batches import to_binary_array, get_bytes_and_offsets
from skyvigil.llm.jobs import per_worker

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# Size limit of each worker's cache of words and their ids, enough for about a million words.
_REMEMBERED_BYTES = 40 << 20

# The libraries' result objects are large, so limit how many are in memory at once.
_TEXT_BATCH_SIZE = 512

# Matches a token that spans a word boundary. Vocabularies represent a space as "▁" or "Ġ", a line break
# as "Ċ", and other whitespace as "ĉ", "č" or "Âł".
_CROSS_BOUNDARY_PATTERN = re.compile(r"[^\s▁ĠĊĉč](?<!Âł)[ ▁Ġ]|[A-Za-z][.,\nĊ]")

# Whitespace and scripts that tokenizers treat specially. Splitting this into words must not change its ids.
_PROBE_TEXT = " It's  a test,of: 1,234.5 e.g. x\n\n y\tz ▁ é é ́ΟΔΟΣ. 漢字 字 <s> <|endoftext|> end. \n  "


def tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file. They are sent to the executors, which do not need the file itself."""

    library: str
    content: bytes

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Read a .json or .model file on the machine that starts the job."""
        suffix = os.path.splitext(path)[1]
        if suffix not in _LIBRARIES:
            raise ValueError(f"{path} is not one of {sorted(_LIBRARIES)}")
        with open(path, "rb") as file:
            return cls(_LIBRARIES[suffix], file.read())

    @property
    def version(self) -> str:
        """A digest of everything that determines the token ids: the file, the library and its version."""
        release = f"{self.library} {importlib.metadata.version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()

    def encoder(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Return a function that tasks call to get their worker's `Encoder`."""
        return per_worker(spark, Encoder, self.library, self.content)


class Encoder:
    """Encodes texts to the same ids as the underlying library, without BOS/EOS tokens, truncation or padding."""

    def __init__(self, library: str, content: bytes):
        self._encode, splittable = (
            _load_sentencepiece if library == "sentencepiece" else _load_hf_tokenizer
        )(content)
        self._known_words = self._known_ids = pa.array([], pa.binary())
        # Some tokenizers mark the start of a text. Words after the first are then encoded with a dummy prefix.
        self._lead = next(
            (prefix for prefix in ("", "a") if splittable and self._keeps_ids(prefix)),
            None,
        )

    @property
    def cuts_texts(self) -> bool:
        """Whether texts are encoded word by word."""
        return self._lead is not None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and each text's offset into them."""
        packed, text_starts = (
            self._by_words(texts)
            if self.cuts_texts
            else (self._packed(texts), slice(None))
        )
        data, offsets = get_bytes_and_offsets(packed)
        return data.view("<u4"), offsets[text_starts] // 4

    def _by_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the packed ids of each word and the index of each text's first word."""
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets, text_starts = _find_word_boundaries(data, text_offsets)
        words = to_binary_array(data, word_offsets)
        distinct = words.dictionary_encode()
        encodings = pa.concat_arrays(
            [
                self._recalled(distinct.dictionary),
                self._packed(words.take(text_starts[:-1])),
            ]
        )
        indices = distinct.indices.to_numpy().copy()
        indices[text_starts[:-1]] = np.arange(len(distinct.dictionary), len(encodings))
        return encodings.take(indices), text_starts

    def _packed(self, texts: pa.Array, prefix: str = "") -> pa.Array:
        """Encode each text as if preceded by `prefix`, and return its ids packed as bytes."""
        ids = array("I")
        offsets = [0]
        prefix_len = len(self._encode([prefix])[0])
        for batch in batched(texts.cast(pa.string()).to_numpy(False), _TEXT_BATCH_SIZE):
            for encoded in self._encode([prefix + text for text in batch]):
                ids.fromlist(encoded[prefix_len:])
                offsets.append(len(ids))
        return to_binary_array(np.asarray(ids, "<u4"), offsets)

    def _recalled(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of distinct non-initial words, encoding only the cache misses."""
        while self._known_words.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newest entries, since the words seen first tend to be the frequent ones.
            retained = slice(len(self._known_words) * 3 // 4)
            self._known_words, self._known_ids = (
                self._known_words[retained],
                self._known_ids[retained],
            )
        # Look up the many cached words in the few input words to keep the hash table small.
        input_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(misses)
        )
        self._known_words, self._known_ids = (
            pa.concat_arrays([self._known_words, misses]),
            pa.concat_arrays([self._known_ids, self._packed(misses, self._lead)]),
        )
        return self._known_ids.take(cache_indices)

    def _keeps_ids(self, prefix: str) -> bool:
        probe = pa.array([_PROBE_TEXT])
        data, text_offsets = get_bytes_and_offsets(probe)
        words = to_binary_array(data, _find_word_boundaries(data, text_offsets)[0])
        word_encodings = [
            *self._packed(words[:1]).to_pylist(),
            *self._packed(words[1:], prefix).to_pylist(),
        ]
        return b"".join(word_encodings) == self._packed(probe)[0].as_py()


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets that split texts into words, and the indices of the text offsets among them.

    Texts are split before a space that follows a visible character, and before a full stop, comma or
    line break that follows an ASCII letter.
    """
    previous, current = data[:-1], data[1:]
    after_visible = (previous > 0x20) & (previous < 0x7F)
    # No two-byte character from U+00C0 onwards is whitespace.
    after_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_delimiter = (
        (current == ord(".")) | (current == ord(",")) | (current == ord("\n"))
    )
    is_boundary[1:-1] = (
        after_visible & (current == ord(" ")) | after_letter & is_delimiter
    )
    is_boundary[text_offsets] = False
    inner_offsets = np.flatnonzero(is_boundary)
    insert_at = np.searchsorted(inner_offsets, text_offsets)
    return np.insert(inner_offsets, insert_at, text_offsets), insert_at + np.arange(
        len(text_offsets)
    )


def _load_sentencepiece(content: bytes) -> tuple[Callable, bool]:
    """Return a batch encode function and a flag that is true if no token spans a word boundary."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    tokens = model.id_to_piece(list(range(model.get_piece_size())))
    return (lambda texts: model.encode(texts, num_threads=1)), not any(
        map(_CROSS_BOUNDARY_PATTERN.search, tokens)
    )


def _load_hf_tokenizer(content: bytes) -> tuple[Callable, bool]:
    """Return a batch encode function and a flag that is true if no token spans a word boundary."""
    import tokenizers

    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = tokenizers.Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    strips_whitespace = any(
        token.rstrip for token in model.get_added_tokens_decoder().values()
    )
    return encode, not strips_whitespace and not any(
        map(_CROSS_BOUNDARY_PATTERN.search, model.get_vocab())
    )
