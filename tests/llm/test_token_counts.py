"""Tests that the count-only Viterbi algorithm matches full unigram tokenizers."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from cofilter.llm.corpus import tokenizer_file
from cofilter.llm.queries import PIECE_TOKENIZER, document_token_counts
from cofilter.llm.texts import TextBatch
from cofilter.llm.token_counts import (
    SPACE_MARKER,
    TokenCounter,
    UnigramVocabulary,
    count_tokens,
)
from tests.llm.samples import (
    documents,
    generate_random_texts,
    generate_prose,
    read_table_rows,
    generate_sample_texts,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(tokenizer_file(PIECE_TOKENIZER))


def count_tokens_with_library(vocabulary, texts):
    """Count tokens with the `tokenizers` library, without pre-splitting the texts into words."""
    min_score = min(vocabulary.scores.values())
    byte_pieces = [
        (f"<0x{byte:02X}>", min_score)
        for byte in range(256)
        if vocabulary.byte_fallback
    ]
    pieces = [("<unk>", min_score), *byte_pieces, *vocabulary.scores.items()]
    tokenizer = Tokenizer(Unigram(pieces, 0, vocabulary.byte_fallback))
    normalized_texts = [
        f" {text}".replace(" ", SPACE_MARKER) if text else "" for text in texts
    ]
    return [len(encoding) for encoding in tokenizer.encode_batch(normalized_texts)]


def test_counts_match_library_for_edge_case_and_duplicate_rows(
    spark, small_slices, vocabulary
):
    texts = generate_sample_texts()
    docs = documents(spark, texts, "n_tokens")
    counts = count_tokens(docs.union(docs), vocabulary).select("doc_id", "n_tokens")
    assert_same_rows(
        counts, 2 * list(enumerate(count_tokens_with_library(vocabulary, texts)))
    )


def test_counts_match_library_for_sample_documents(spark, small_dir, vocabulary):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_dir, "documents")
    }
    expected = zip(texts, count_tokens_with_library(vocabulary, texts.values()))
    assert_same_rows(document_token_counts(spark, small_dir), expected)


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("seed", range(10))
def test_ties_and_unknown_characters_in_random_vocabularies(seed, byte_fallback):
    rng = random.Random(seed)
    pieces = [
        SPACE_MARKER * rng.choice([0, 0, 1, 2]) + p
        for p in generate_random_texts(seed, "abé", 25, 4)
    ]
    pieces.append(SPACE_MARKER)
    vocabulary = UnigramVocabulary(
        {piece: -float(len(piece) + rng.randint(0, 1)) for piece in pieces if piece},
        byte_fallback,
    )
    texts = generate_random_texts(seed, "aaabbéé  x日", 300, 30)
    counts = TokenCounter(vocabulary)(TextBatch(pa.array(texts)))
    assert counts.to_pylist() == count_tokens_with_library(vocabulary, texts)


def test_counts_match_sentencepiece_in_unigram_mode(vocabulary):
    # Appending these bytes to the serialized model overrides its type to unigram.
    unigram_proto = tokenizer_file(PIECE_TOKENIZER).read_bytes() + b"\x12\x02\x18\x01"
    texts = [generate_prose(seed, 50).replace("\n", "") for seed in range(50)]
    model = SentencePieceProcessor(model_proto=unigram_proto)
    model_scores = {
        piece: model.get_score(model.piece_to_id(piece)) for piece in vocabulary.scores
    }
    counts = TokenCounter(UnigramVocabulary(model_scores, True))(
        TextBatch(pa.array(texts))
    )
    assert counts.to_pylist() == list(map(len, model.encode(texts)))


def test_merge_rank_counts_approximate_bpe_counts(vocabulary, small_dir):
    model = SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_TOKENIZER)))
    texts = ["The committee published its annual report on regional water management."]
    texts += [row["text"] for row in read_table_rows(small_dir, "documents")]
    counts = TokenCounter(vocabulary)(TextBatch(pa.array(texts))).to_pylist()
    expected = list(map(len, model.encode(texts)))
    assert counts[0] == expected[0] and sum(counts) == pytest.approx(
        sum(expected), rel=0.02
    )


def test_empty_table(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_rejects_vocabularies_incompatible_with_per_word_tokenization():
    with pytest.raises(ValueError, match="single space"):
        UnigramVocabulary({"the": -1.0}, byte_fallback=False)
    with pytest.raises(ValueError, match="one word into the next"):
        UnigramVocabulary({f"of{SPACE_MARKER}the": -1.0}, byte_fallback=False)
