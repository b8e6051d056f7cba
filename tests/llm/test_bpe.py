"""Test that batched BPE encoding and decoding match the `tokenizers` library."""

import random
from hashlib import sha256
from string import ascii_lowercase
from unittest.mock import patch

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from cofilter.llm import bpe
from cofilter.llm.bpe import (
    BpeEncoder,
    BpeModel,
    decode_ids,
    encode_and_decode,
    encode_texts,
)
from cofilter.llm.corpus import tokenizer_file
from cofilter.llm.queries import BYTE_TOKENIZER, PACKING_TOKENIZER, bpe_round_trip
from cofilter.llm.texts import TextBatch
from tests.llm.samples import (
    documents,
    generate_random_texts,
    read_table_rows,
    generate_sample_texts,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def model():
    return BpeModel.from_file(tokenizer_file(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_file(BYTE_TOKENIZER)))


def encode_with_library(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_round_trips_edge_case_and_duplicate_rows(spark, small_slices, model, library):
    texts = generate_sample_texts()
    docs = documents(spark, texts, "ids", "decoded")
    docs = docs.union(docs)
    expected_ids = encode_with_library(library, texts)
    expected = [(n, text, expected_ids[n], text or "") for n, text in enumerate(texts)]
    assert_same_rows(decode_ids(encode_texts(docs, model), model), 2 * expected)
    assert_same_rows(encode_and_decode(docs, model), 2 * expected)


@pytest.mark.parametrize("seed", range(5))
def test_encodes_random_mix_of_whitespace_letters_and_special_tokens(
    model, library, seed
):
    whitespace = "   \n\n\t\r\x1c\x85\xa0    　"
    alphabet = [*whitespace, *"aas'.=01é日🙂\0", "'ll", "the", "<|endoftext|>", "<|"]
    texts = generate_random_texts(seed, alphabet, 2000, 20)
    assert BpeEncoder(model)(
        TextBatch(pa.array(texts))
    ).to_pylist() == encode_with_library(library, texts)


def build_tokenizer_from_merges(directory, merges):
    """Return a library tokenizer with only these merges and the `BpeModel` loaded from its file."""
    tokens = dict.fromkeys([*sorted(ByteLevel.alphabet()), *map("".join, merges)])
    tokenizer = Tokenizer(BPE({token: n for n, token in enumerate(tokens)}, merges))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.save(str(directory / "tokenizer.json"))
    return tokenizer, BpeModel.from_file(directory / "tokenizer.json")


@pytest.mark.parametrize("seed", range(12))
def test_encodes_words_much_longer_than_any_token(tmp_path, seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if len(left + right) <= 3 + seed % 4 and left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    tokenizer, model = build_tokenizer_from_merges(tmp_path, merges)
    texts = generate_random_texts(
        seed, [*tokens, "a" * 23, "b" * 16, "c" * 19, "ab" * 15], 200, 60
    )
    assert model.reach <= 6
    assert BpeEncoder(model)(
        TextBatch(pa.array(texts))
    ).to_pylist() == encode_with_library(tokenizer, texts)


def test_merges_whole_words_when_a_merge_outranks_its_parts(tmp_path):
    tokenizer, model = build_tokenizer_from_merges(
        tmp_path, [("ab", "c"), ("c", "c"), ("a", "b")]
    )
    texts = generate_random_texts(1, list("abc"), 200, 200)
    assert model.reach > 200
    assert BpeEncoder(model)(
        TextBatch(pa.array(texts))
    ).to_pylist() == encode_with_library(tokenizer, texts)


def test_merge_round_count_grows_slowly_with_word_length(model, library):
    def count_merge_rounds(length):
        texts = ["".join(random.Random(1).choices(ascii_lowercase, k=length))]
        with patch.object(bpe, "_without_overlaps", wraps=bpe._without_overlaps) as spy:
            ids = BpeEncoder(model)(TextBatch(pa.array(texts))).to_pylist()
        assert ids == encode_with_library(library, texts)
        return spy.call_count

    assert count_merge_rounds(64_000) < 1.3 * count_merge_rounds(2000)


def test_decoding_arbitrary_ids_matches_library(spark, model, library):
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(n)] for n in range(80)
    ]
    df = spark.createDataFrame(enumerate([*id_lists, None]), "n long, ids array<int>")
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
    ]
    assert_same_rows(decode_ids(df, model).drop("ids"), enumerate(expected))


def test_sample_documents_match_library(spark, small_dir, library):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }

    def digest(text):
        return sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(texts[doc_id]))
        for doc_id, ids in zip(texts, encode_with_library(library, texts.values()))
    ]
    assert_same_rows(bpe_round_trip(spark, small_dir), expected)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_text(spark, model, texts):
    result_df = encode_and_decode(documents(spark, texts), model).select(
        "ids", "decoded"
    )
    assert_same_rows(result_df, [([], "")] * len(texts))


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="byte-level"):
        BpeModel.from_file(tokenizer_file(PACKING_TOKENIZER))
