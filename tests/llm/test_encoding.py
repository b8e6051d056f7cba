"""The encoder's optimizations never change a token id. All texts are synthetic."""

import gc
import weakref

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cofilter.llm.corpus import tokenizer_file
from cofilter.llm.encoding import DocumentEncoder
from cofilter.llm.queries import BYTE_TOKENIZER, PACKING_TOKENIZER
from cofilter.llm.texts import MemoizedTransform, TextBatch
from tests.llm.samples import generate_random_texts

TEXT_FRAGMENTS = [
    *"abSt.,.,'!1é×ß日  \n\u00a0",
    "'s",
    "the",
    ". ",
    ", ",
    "<|endoftext|>",
]

# Normalization decomposes these into a letter and a combining mark, which become two words.
SPLITTING_LETTERS = ["\u0130", "\u0958"]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, BYTE_TOKENIZER])
@pytest.mark.parametrize(
    "alphabet", [TEXT_FRAGMENTS, TEXT_FRAGMENTS + SPLITTING_LETTERS, ". ,", "a "]
)
def test_token_ids_match_full_text_tokenization(small_slices, name, alphabet):
    tokenizer_json = tokenizer_file(name).read_text(encoding="utf-8")
    encoder = DocumentEncoder(tokenizer_json, end_id=0)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for batch in TextBatch(
        pa.array(generate_random_texts(1, alphabet, 1500, 30))
    ).slices():
        ids, offsets = encoder(batch)
        for text, start, end in zip(batch.strings().to_pylist(), offsets, offsets[1:]):
            expected = tokenizer.encode(text, add_special_tokens=False).ids
            assert ids[start:end].tolist() == [*expected, 0]


def test_encoder_is_freed_without_garbage_collection():
    tokenizer_json = tokenizer_file(PACKING_TOKENIZER).read_text(encoding="utf-8")
    gc.disable()
    try:
        encoder = DocumentEncoder(tokenizer_json, end_id=0)
        encoder(TextBatch(pa.array(["a few words"])))
        encoder_ref = weakref.ref(encoder)
        del encoder
        assert encoder_ref() is None
    finally:
        gc.enable()


def test_encoder_memory_is_bounded_with_many_distinct_words():
    encoder = DocumentEncoder(
        tokenizer_file(PACKING_TOKENIZER).read_text(encoding="utf-8"), 0
    )
    baseline_bytes = pa.total_allocated_bytes()
    for start in range(0, 32_000, 1000):
        encoder(TextBatch(pa.array([f"{n:0200}" for n in range(start, start + 1000)])))
        assert pa.total_allocated_bytes() - baseline_bytes < 20 * 2**20


def test_full_cache_evicts_rare_values_and_keeps_common_ones(small_slices):
    cache_misses = []

    def identity_spy(values):
        cache_misses.extend(values.to_pylist())
        return values

    memoized = MemoizedTransform(identity_spy)
    for batch_id in [*range(50), 0]:
        values = [
            b"common",
            *(b"rare %d %d" % (batch_id, n) for n in range(40)),
            b"common",
        ]
        assert memoized(pa.array(values, pa.large_binary())).to_pylist() == values
    assert cache_misses.count(b"common") == 1 and cache_misses.count(b"rare 0 0") == 2
