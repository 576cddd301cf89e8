"""Encode texts with a pretrained tokenizer file."""

import os
import re
import string
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from eventmere.llm.batches import map_texts, sizes_to_offsets

_WORDS_PER_CALL = 256
_UNMAPPED_CHAR = "\0"
# Exclude the apostrophe, which may start a contraction, and <, | and >, used in special tokens.
_PUNCTUATION = "".join(char for char in string.punctuation if char not in "'<|>")
_TRAILING_PUNCTUATION_PATTERN = rf"[\p{{Ll}}A-Z][{re.escape(_PUNCTUATION)}]+$"
_PUNCTUATION_PROBE = " ".join(f"word{char} é{char} SO{char}." for char in _PUNCTUATION)
_WHITESPACE_PROBE = "A  word ,\tor two\n\nwords' 12 é \u0301x "


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` JSON file and its end-of-document token ID.

    Set ``by_word`` if the tokenizer discards whitespace and no token spans it. Each distinct word
    is then encoded once, which gives the same IDs several times faster. Each worker caches
    ``cache_bytes`` of words and encodes a quarter as much text at a time, using about five times
    ``cache_bytes`` of memory in total. The cache size affects speed but not results.

    Also set ``letter_runs`` if the tokenizer normalizes each run of letters character by character
    and passes it to its model as one pre-token, separate from trailing punctuation. This avoids
    re-encoding a word for each punctuation suffix, and normalizes each distinct letter only once.
    """

    path: str
    end_id: int
    by_word: bool = False
    cache_bytes: int = 32 * 2**20
    letter_runs: bool = False

    @property
    def slice_bytes(self) -> int:
        """The number of bytes of text to encode at a time."""
        return self.cache_bytes // 4

    def id_type(self) -> np.dtype:
        """Return uint16 if every token ID fits, including ``end_id``, and int32 otherwise."""
        ids = [self.end_id, *Tokenizer.from_file(str(self.path)).get_vocab().values()]
        return np.dtype("<u2" if min(ids) >= 0 and max(ids) < 2**16 else "<i4")

    def share(self, spark: SparkSession) -> Broadcast:
        """Validate the settings and broadcast the tokenizer definition for ``get_encoder``."""
        tokenizer_json = Path(self.path).read_text(encoding="utf-8")
        settings = (
            tokenizer_json,
            self.cache_bytes if self.by_word else 0,
            self.letter_runs,
        )
        if self.by_word:
            encoder = _Encoder(*settings)
            space_probe = pa.array([_WHITESPACE_PROBE])
            punct_probe = pa.array([_PUNCTUATION_PROBE])
            if encoder.encode(space_probe) != encoder.encode_whole(space_probe):
                raise ValueError(
                    f"White space matters to {self.path}, so by_word can't be used"
                )
            if encoder.encode(punct_probe) != encoder.encode_whole(punct_probe):
                raise ValueError(
                    f"{self.path} joins marks to words, so letter_runs can't be used"
                )
        return spark.sparkContext.broadcast(
            SimpleNamespace(settings=settings, encoder=None)
        )


def word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the 49k end-of-word BPE vocabulary in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Vocabulary(path, end_id=2, by_word=True, letter_runs=True)


def get_encoder(vocab_broadcast: Broadcast) -> "_Encoder":
    """Return the worker's encoder, creating it on first use.

    The encoder is stored on the broadcast value, so its word cache persists across tasks.
    """
    state = vocab_broadcast.value
    if state.encoder is None:
        state.encoder = _Encoder(*state.settings)
    return state.encoder


def count_tokens(spark: SparkSession, text: Column, vocabulary: Vocabulary) -> Column:
    """Count all tokens in a text, including the end token. Null or empty text counts as 1."""
    vocab_broadcast = vocabulary.share(spark)

    def count(texts: pa.Array) -> pa.Array:
        return pc.add(
            pc.list_value_length(get_encoder(vocab_broadcast).encode(texts)), 1
        )

    return map_texts(text, count, "bigint", vocabulary.slice_bytes)


class _Encoder:
    """A tokenizer with a cache of token IDs per word.

    Entries are never evicted, since the frequent words are among the first ones seen.
    """

    def __init__(
        self, tokenizer_json: str, cache_bytes: int, letter_runs: bool
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache_bytes = cache_bytes
        self._letter_runs = letter_runs
        self._spellings = _CharTranslationTable(self._tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, without adding special tokens."""
        if not self._cache_bytes:
            return self.encode_whole(texts)
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        return _encode_parts(
            words, self._recall_marked if self._letter_runs else self._recall
        )

    def encode_whole(self, texts: pa.Array) -> pa.ListArray:
        """Return the same IDs as ``encode``, using one tokenizer call per text and no cache."""
        encode = self._tokenizer.encode
        encoded = (
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(ids, np.int32) for ids in encoded], pa.list_(pa.int32())
        )

    def _recall_marked(self, words: pa.Array) -> pa.ListArray:
        parts = _split_trailing_punctuation(words)
        # If the tokenizer lowercases ASCII letters, a word's case variants can share a cache entry.
        if (
            string.ascii_letters.translate(self._spellings)
            == string.ascii_lowercase * 2
        ):
            values = parts.values
            lowercased = pc.if_else(
                pc.utf8_is_alpha(values), pc.ascii_lower(values), values
            )
            parts = pa.ListArray.from_arrays(parts.offsets, lowercased)
        return _encode_parts(parts, self._recall)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table from the distinct input words, the smaller side of the lookup.
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        use_fast_path = (
            np.asarray(pc.utf8_is_alpha(words.take(misses))) & self._letter_runs
        )
        fast_idx = misses[use_fast_path]
        slow_idx = misses[~use_fast_path]
        misses = np.concatenate([fast_idx, slow_idx])
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [
                self._ids,
                *map(
                    self._encode_plain_words, _iter_word_batches(words.take(fast_idx))
                ),
                *map(self._encode_words, _iter_word_batches(words.take(slow_idx))),
            ]
        )
        if self._words.nbytes + self._ids.nbytes < self._cache_bytes:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                ids,
            )
        return ids.take(cache_idx)

    def _encode_plain_words(self, words: list[str]) -> pa.ListArray:
        """Encode alphabetic words directly with the tokenizer's model.

        Falls back to the full tokenizer if a character is unmapped or the text is not in NFC form.
        """
        text = " ".join(words)
        normalized = text.translate(self._spellings)
        if _UNMAPPED_CHAR in normalized or not unicodedata.is_normalized("NFC", text):
            return self._encode_words(words)
        ids, offsets = [], [0]
        for tokens in map(self._tokenizer.model.tokenize, normalized.split(" ")):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, np.int32)
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), np.array(encoding.ids, np.int32)
        )


class _CharTranslationTable(dict):
    """A ``str.translate`` table that maps each letter to its normalized form within a word.

    A letter maps to ``_UNMAPPED_CHAR`` if it splits the word or could start an added token in it.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        initials = "".join(token[0] for token in added_tokens if token.isalpha())
        super().__init__(
            dict.fromkeys(map(ord, initials + initials.swapcase()), _UNMAPPED_CHAR)
        )
        self[ord(" ")] = " "
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def __missing__(self, code_point: int) -> str:
        word = f"a{chr(code_point)}a"
        word = (
            word if self._normalizer is None else self._normalizer.normalize_str(word)
        )
        (token, _), *rest = self._splitter.pre_tokenize_str(word)
        self[code_point] = (
            _UNMAPPED_CHAR if rest or token[0] + token[-1] != "aa" else token[1:-1]
        )
        return self[code_point]


def _encode_parts(
    parts: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct part once, and concatenate the token IDs for each list of parts."""
    distinct = parts.flatten().dictionary_encode()
    ids = encode(distinct.dictionary).take(distinct.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)


def _split_trailing_punctuation(words: pa.Array) -> pa.ListArray:
    """Split any punctuation after each word's last letter into a second part.

    ``words`` must be an unsliced array.
    """
    has_punct = np.asarray(
        pc.match_substring_regex(words, _TRAILING_PUNCTUATION_PATTERN)
    )
    bounds = sizes_to_offsets(pc.binary_length(words).to_numpy())
    idx = np.flatnonzero(has_punct)
    trimmed_lengths = pc.binary_length(
        pc.ascii_rtrim(words.take(idx), _PUNCTUATION)
    ).to_numpy()
    offsets = np.insert(bounds, idx + 1, bounds[idx] + trimmed_lengths).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), words.buffers()[2]
    )
    return pa.ListArray.from_arrays(sizes_to_offsets(has_punct + 1), parts)


def _iter_word_batches(words: pa.Array) -> Iterator[list[str]]:
    for offset in range(0, len(words), _WORDS_PER_CALL):
        yield words.slice(offset, _WORDS_PER_CALL).to_numpy(
            zero_copy_only=False
        ).tolist()
