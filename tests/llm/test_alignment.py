"""Test token alignment against a byte-level reference that tokenizes whole texts with the libraries."""

import base64
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cofilter.llm import alignment, merge_path
from cofilter.llm.alignment import align_tokens, count_id_pairs, score_links
from cofilter.llm.corpus import tokenizer_file
from cofilter.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER, token_alignments
from cofilter.llm.texts import TextBatch
from cofilter.llm.tokenizer_pairs import PairEncoder, TokenizerPair
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_texts,
    read_table_rows,
    generate_sample_texts,
)
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *"    \n\t\r\x1c\x85\xa0 　'.1aéà日🙂�\0",
    "'s",
    "the",
    "<s>",
    "<0x41>",
]


class ReferenceAligner:
    def __init__(self):
        self.a = Tokenizer.from_file(str(tokenizer_file(BYTE_TOKENIZER)))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_TOKENIZER)))
        ranks = map(
            bytes.split,
            tokenizer_file("byte_bpe_50k.tiktoken").read_bytes().splitlines(),
        )
        self.bytes_a = {int(rank): base64.b64decode(token) for token, rank in ranks}
        self.bytes_b = [
            (
                bytes.fromhex(piece[3:5])
                if piece[:3] == "<0x"
                else piece.replace("▁", " ").encode()
            )
            for piece in map(self.b.id_to_piece, range(32_000))
        ]

    def ids(self, text):
        if not text:
            return [], []
        ids_a = self.a.encode(f" {text}", add_special_tokens=False).ids
        ids_b = self.b.encode(text)
        decoded = {
            b"".join(map(self.bytes_a.get, ids_a)),
            b"".join(self.bytes_b[id_] for id_ in ids_b),
        }
        return (ids_a, ids_b) if decoded == {f" {text}".encode()} else ([], [])

    def align(self, text):
        """Return both token id lists, the alignment links, and the serialized groups."""
        ids_a, ids_b = self.ids(text)
        byte_to_token_a = [n for n, id_ in enumerate(ids_a) for _ in self.bytes_a[id_]]
        byte_to_token_b = [n for n, id_ in enumerate(ids_b) for _ in self.bytes_b[id_]]
        links, groups, start = [], [], 0
        for (i, j), overlap in groupby(zip(byte_to_token_a, byte_to_token_b)):
            if not links or (i != links[-1][0] and j != links[-1][1]):
                groups.append(({}, {}))
            groups[-1][0][i], groups[-1][1][j] = str(ids_a[i]), str(ids_b[j])
            end = start + len(list(overlap))
            links.append((i, j, start, end, len(groups) - 1))
            start = end
        return (
            ids_a,
            ids_b,
            links,
            ["|".join(",".join(side.values()) for side in g) for g in groups],
        )

    def report(self, texts):
        aligned = {doc_id: self.align(text) for doc_id, text in texts}
        pairs = {
            n: [(ids_a[i], ids_b[j]) for i, j, *_ in links]
            for n, (ids_a, ids_b, links, _) in aligned.items()
        }
        counts = Counter(
            pair for doc_pairs in pairs.values() for pair in set(doc_pairs)
        )
        max_counts = {
            id_a: count for (id_a, _), count in reversed(counts.most_common())
        }
        for doc_id, (ids_a, ids_b, links, groups) in aligned.items():
            n_best = sum(counts[pair] == max_counts[pair[0]] for pair in pairs[doc_id])
            digest = sha256(";".join(groups).encode()).hexdigest() if groups else ""
            count_sum = sum(map(counts.get, pairs[doc_id]))
            yield doc_id, len(ids_a), len(ids_b), len(groups), len(
                links
            ), n_best, count_sum, digest


@pytest.fixture(scope="module")
def by_hand():
    return ReferenceAligner()


@pytest.fixture(scope="module")
def tokenizers():
    return TokenizerPair.from_files(
        *map(tokenizer_file, (BYTE_TOKENIZER, PIECE_TOKENIZER))
    )


@pytest.mark.parametrize("piece_steps", [1, 2, 3, 7, 500])
def test_find_overlaps_matches_brute_force_for_any_chunk_size(monkeypatch, piece_steps):
    monkeypatch.setattr(merge_path, "PIECE_STEPS", piece_steps)
    rng = np.random.default_rng(piece_steps)
    for split_probs in rng.choice([0, 0.1, 0.5, 1], size=(100, 2)):
        a, b = (
            [0, *np.flatnonzero(rng.random(39) < prob) + 1, 40] for prob in split_probs
        )
        expected = [
            (i, j, sum(boundary <= a[i] for boundary in set(a) & set(b)) - 1)
            for i in range(len(a) - 1)
            for j in range(len(b) - 1)
            if a[i] < b[j + 1] and b[j] < a[i + 1]
        ]
        assert (
            list(zip(*merge_path.find_overlaps(np.array(a[1:]), np.array(b[1:]))))
            == expected
        )


def test_per_word_encoding_matches_whole_text_encoding(by_hand, tokenizers):
    texts = generate_random_texts(
        1, EDGE_CASE_FRAGMENTS, 20_000, 12
    ) + generate_random_texts(2, ["▁", " ", "a"], 200, 6)
    encodings = PairEncoder(tokenizers)(TextBatch(pa.array(texts)))
    for n, text in enumerate(texts):
        actual = tuple(
            enc.ids[enc.offsets[n] : enc.offsets[n + 1]].tolist() for enc in encodings
        )
        assert actual == by_hand.ids(text), repr(text)


def test_aligns_edge_case_and_long_texts(spark, small_slices, by_hand, tokenizers):
    texts = generate_sample_texts()
    rows = sorted(
        align_tokens(documents(spark, texts, "links", "n_a", "a"), tokenizers).collect()
    )
    for row, text in zip(rows, texts, strict=True):
        ids_a, ids_b, links, groups = by_hand.align(text)
        assert (row.ids_a, row.ids_b, row.links, row.groups) == (
            ids_a,
            ids_b,
            links,
            ";".join(groups),
        )
        assert (row.text, row.a, row.n_a, row.n_groups) == (
            text,
            "clash",
            len(ids_a),
            len(groups),
        )


def test_sample_documents_match_reference(spark, by_hand, medium_dir):
    texts = [
        (row["doc_id"], row["text"]) for row in read_table_rows(medium_dir, "documents")
    ]
    assert_same_rows(token_alignments(spark, medium_dir), by_hand.report(texts))


@pytest.mark.parametrize("limit", [0, 300])
def test_pairs_over_broadcast_limit_fall_back_to_join(
    spark, by_hand, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(alignment, "MAX_BROADCAST_PAIRS", limit)
    texts = generate_sample_texts()
    documents(spark, texts, "n_best").write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        token_alignments(spark, str(tmp_path)), by_hand.report(enumerate(texts))
    )


def test_duplicate_rows_without_ids_are_counted_separately(spark, by_hand, tokenizers):
    docs = documents(spark, EDGE_CASE_TEXTS * 2, "row", "n_best", "rare").drop("doc_id")
    aligned_df = align_tokens(docs, tokenizers, ["id_pairs"])
    scored_df = score_links(aligned_df, count_id_pairs(aligned_df))
    expected = [
        (*row[4:7], "clash") for row in by_hand.report(enumerate(EDGE_CASE_TEXTS * 2))
    ]
    assert_same_rows(
        scored_df.select("n_links", "n_best", "count_sum", "row"), expected
    )


@pytest.mark.parametrize("texts", [[], [None, "", "▁"]])
def test_handles_input_without_tokens(spark, tmp_path, texts):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [(n, 0, 0, 0, 0, 0, 0, "") for n in range(len(texts))]
    assert_same_rows(token_alignments(spark, str(tmp_path)), expected)
