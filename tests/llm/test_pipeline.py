"""Each pipeline stage processes the output of the previous stage. All texts are synthetic."""

import struct

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cofilter.llm.corpus import tokenizer_file
from cofilter.llm.queries import PACKING_TOKENIZER
from cofilter.runtime.scratch import materialize
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose, add_conflicting_columns
from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

CLEAN_TEXTS = {n: generate_prose(n, 200) for n in range(60)}
JUNK_TEXTS = {n: generate_prose(n, 200).replace(" ", "### ") for n in range(100, 115)}
ONE_WORD_LINE_TEXTS = {
    n: "\n".join(generate_prose(n, 200).split()) for n in range(200, 215)
}
DUPLICATE_TEXTS = {300: CLEAN_TEXTS[0], 301: CLEAN_TEXTS[1] + " and more"}
LEAKED_SECRET_TEXTS = {400: generate_prose(400, 3000) + " password=Zq8vR2mK"}
ALL_TEXTS = (
    CLEAN_TEXTS
    | JUNK_TEXTS
    | ONE_WORD_LINE_TEXTS
    | DUPLICATE_TEXTS
    | LEAKED_SECRET_TEXTS
    | {500: None, 501: "", 502: "too short"}
)


def write_corpus(spark, output_dir, texts):
    rows = [
        (n, text, None, f"site{n % 2}", len(text or "")) for n, text in texts.items()
    ]
    labels = [(n, int(n in CLEAN_TEXTS)) for n in texts if n < 300 and n % 3]
    make_df(spark, rows + rows[:3], DOCUMENTS_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    make_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), ALL_TEXTS)


def test_each_stage_drops_expected_documents(spark, corpus_dir):
    docs = original = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    remaining_ids = set(ALL_TEXTS)
    dropped_ids_by_stage = [
        {*JUNK_TEXTS, 500, 501, 502},
        set(ONE_WORD_LINE_TEXTS),
        set(DUPLICATE_TEXTS),
        set(),
    ]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs = materialize(stage(spark, docs, corpus_dir))
        remaining_ids -= dropped_ids
        assert (
            docs.schema == original.schema
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )
    assert all(row.n_chars == len(row.text) for row in docs.collect())


def test_output_contains_tokens_of_clean_and_masked_texts(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(PACKING_TOKENIZER)))
    texts = CLEAN_TEXTS | {
        400: LEAKED_SECRET_TEXTS[400].replace("Zq8vR2mK", "[SECRET]")
    }
    token_ids_by_doc = {}
    for row in sorted(corpus_pipeline.run(spark, corpus_dir).collect()):
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            struct.unpack(f"<{row.length}I", row.ids)
        )
    assert token_ids_by_doc == {
        n: [*tokenizer.encode(text).ids, 0] for n, text in texts.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_handle_edge_case_rows_and_preserve_conflicting_columns(
    spark, corpus_dir, name, stage
):
    rows = [
        (1000 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, CLEAN_TEXTS[5], None, None, None),
        (7, CLEAN_TEXTS[7], "en", "site1", 0),
    ]
    conflicting_columns = (
        "kept",
        "quality",
        "listed",
        "row",
        "n_words",
        "component_id",
        "findings",
    )
    docs = add_conflicting_columns(
        make_df(spark, rows * 2, DOCUMENTS_SCHEMA), *conflicting_columns
    )
    result = stage(spark, docs, corpus_dir)
    assert result.columns == docs.columns
    output_rows = result.collect()
    assert {row[5:] for row in output_rows} == {("clash",) * len(conflicting_columns)}
    assert {None, 7} <= {row.doc_id for row in output_rows}


def test_packing_includes_all_edge_case_and_duplicate_rows(spark, corpus_dir):
    rows = [
        (n or None, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = add_conflicting_columns(
        make_df(spark, rows * 2, DOCUMENTS_SCHEMA), "offset", "length", "ids", "row"
    )
    chunks = corpus_pipeline.pack_sequences(spark, docs, corpus_dir).collect()
    assert sum(chunk.piece == 0 for chunk in chunks) == 2 * len(rows)
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == len(chunks)
    assert [chunk.ids for chunk in chunks if chunk.doc_id in (None, 1)] == [
        bytes(4)
    ] * 4


def test_cli_handles_empty_corpus(spark, tmp_path):
    output_path = str(tmp_path / "sequences")
    corpus_pipeline.main([write_corpus(spark, tmp_path, {}), output_path])
    sequences = spark.read.parquet(output_path)
    assert (
        sequences.columns == ["sequence_id", "ids", "doc_ids", "lengths"]
        and sequences.isEmpty()
    )
