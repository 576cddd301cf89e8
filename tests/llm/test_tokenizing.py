"""Test the per-word encoder against the reference tokenizer. All texts are synthetic."""

import random
import sys
from dataclasses import replace
from unittest.mock import Mock

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from eventmere.llm.tokenizing import get_encoder, word_vocabulary
from tests.llm.samples import make_prose

PUNCTUATION = '!"#$%&()*+,-./:;=?@[\\]^_`{}~'


def encode_with_reference_tokenizer(texts):
    encode = Tokenizer.from_file(word_vocabulary().path).encode
    return [encode(text, add_special_tokens=False).ids for text in texts]


def test_word_is_encoded_once_regardless_of_trailing_punctuation(spark):
    words = sorted(set(make_prose(1, 500).split()))
    texts = [" ".join(word + punct for word in words) for punct in ["", *PUNCTUATION]]
    encoder = get_encoder(word_vocabulary().share(spark))
    spy = encoder._tokenizer = Mock(wraps=encoder._tokenizer)
    assert [
        encoder.encode(pa.array([text]))[0].as_py() for text in texts
    ] == encode_with_reference_tokenizer(texts)

    assert [
        word for call in spy.encode.call_args_list for word in call.args[0]
    ] == list(PUNCTUATION)
    assert [call.args[0] for call in spy.model.tokenize.call_args_list] == words


def test_word_is_encoded_once_regardless_of_case(spark):
    texts = ["thing Thing THING, <|ENDOFTEXT|> J\u030c j\u030c"]
    encoder = get_encoder(word_vocabulary().share(spark))
    spy = encoder._tokenizer = Mock(wraps=encoder._tokenizer)
    assert encoder.encode(
        pa.array(texts)
    ).to_pylist() == encode_with_reference_tokenizer(texts)
    spy.model.tokenize.assert_called_once_with("thing")


def test_all_unicode_letters_match_reference_tokenizer(spark):
    letters = "".join(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
    texts = [letters[start : start + 8] for start in range(0, len(letters), 8)]
    encoder = get_encoder(word_vocabulary().share(spark))
    for batch in [texts, ["\u1100\u1161"], ["İstanbul"], ["ΟΔΟΣ"]]:
        assert encoder.encode(
            pa.array(batch)
        ).to_pylist() == encode_with_reference_tokenizer(batch)


def test_punctuation_after_cased_letters_matches_reference_tokenizer(spark):
    letters = [
        c for c in map(chr, range(sys.maxunicode + 1)) if c.islower() or c.isupper()
    ]
    texts = [
        " ".join(f"a{letter}{punct}" for punct in ["", *PUNCTUATION])
        for letter in letters
    ]
    encoder = get_encoder(word_vocabulary().share(spark))
    assert encoder.encode(
        pa.array(texts)
    ).to_pylist() == encode_with_reference_tokenizer(texts)


@pytest.mark.parametrize("cache_bytes", [2**8, 2**20])
def test_multi_token_words_match_reference_tokenizer(spark, cache_bytes):
    rng = random.Random(6)
    fragments = [
        *PUNCTUATION,
        *"   \n\u00a0\u0301aesAİΣßé\u0958語1" * 3,
        *"'<|>",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["", " ", *("".join(rng.choices(fragments, k=20)) for _ in range(1_000))]
    encoder = get_encoder(
        replace(word_vocabulary(), cache_bytes=cache_bytes).share(spark)
    )
    encoded_batches = [
        encoder.encode(pa.array(texts[start : start + 2]))
        for start in range(0, len(texts), 2)
    ]
    assert pa.concat_arrays(
        encoded_batches
    ).to_pylist() == encode_with_reference_tokenizer(texts)


def test_rejects_tokenizer_that_does_not_split_punctuation(spark, tmp_path):
    tokenizer = Tokenizer.from_file(word_vocabulary().path)
    path = str(tmp_path / "joined.json")
    tokenizer.pre_tokenizer = WhitespaceSplit()
    tokenizer.save(path)
    with pytest.raises(ValueError, match="joins marks to words"):
        replace(word_vocabulary(), path=path).share(spark)
