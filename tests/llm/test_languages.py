"""Language identification and span detection on unseen texts. The test languages are synthetic."""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from cofilter.llm import languages, switching
from cofilter.llm.languages import fit_language_model, identify_languages
from cofilter.llm.queries import document_languages
from cofilter.llm.scripts import SCRIPTS, build_script_table, split_words_by_script
from cofilter.llm.texts import TextBatch, lengths_to_offsets
from tests.llm.samples import (
    documents,
    read_table_rows,
    generate_sample_texts,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES_BY_LANG = {
    "north": "ska fjo rd en vik an ul tho".split(),
    "south": "ci la ño mi en ra an bue".split(),
    "east": "до ма ни ко ва ль".split(),
    "far east": "ға мы қа ни ко ла".split(),
}


def generate_text(lang, n_words, seed=0):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES_BY_LANG[lang], k=rng.randint(2, 3)))
        for _ in range(n_words)
    )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    langs = [*SYLLABLES_BY_LANG] * 10 + ["south"]
    rows = [
        (n, generate_text(lang, 200, seed=100 + n), lang)
        for n, lang in enumerate(langs)
    ]
    rows += [
        (None, None, "south"),
        (-1, generate_text("north", 5000), None),
        (-2, "", "mute"),
    ]
    return fit_language_model(
        add_conflicting_columns(
            make_df(spark, rows, LABELLED_DOCS_SCHEMA), "label", "language"
        )
    )


def run_language_identification(spark, model, texts, **options):
    docs = documents(spark, texts, "score", "lang_spans", "lang")
    return sorted(identify_languages(docs, model, **options).collect())


def reference_viterbi_labels(scores, penalty):
    paths = [(0, [])] * len(scores)
    for step_scores in scores.T.tolist():
        best_score, best_path = max(paths, key=lambda path: path[0])
        paths = [
            (
                path
                if path[0] >= best_score - penalty
                else (best_score - penalty, best_path)
            )
            for path in paths
        ]
        paths = [
            (total + step_scores[n], [*path, n])
            for n, (total, path) in enumerate(paths)
        ]
    return max(paths, key=lambda path: path[0])[1]


def decode_labels(scores, lengths, penalty):
    runs = switching.viterbi_decode(
        scores, lengths_to_offsets(np.array(lengths)), penalty
    )
    return np.repeat(runs.labels, np.diff(runs.offsets)).tolist()


@pytest.mark.parametrize(
    ("block_steps", "penalty"), list(product([1, 3, 64], [0, 2, 9, 1000]))
)
def test_blockwise_viterbi_matches_single_pass_including_ties(
    monkeypatch, block_steps, penalty
):
    monkeypatch.setattr(switching, "BLOCK_STEPS", block_steps)
    lengths = [0, 1, 64, 300, 0, 0, 65, 2, 128, 0]
    scores = np.random.default_rng(penalty).integers(-3, 1, (3, sum(lengths)), np.int32)
    sequences = np.hsplit(scores, np.cumsum(lengths)[:-1])
    expected = [
        label
        for sequence in sequences
        for label in reference_viterbi_labels(sequence, penalty)
    ]
    assert decode_labels(scores, lengths, penalty) == expected


def test_viterbi_path_is_optimal():
    for scores in np.random.default_rng(1).integers(-9, 1, (20, 3, 7), np.int32):
        paths = np.array([decode_labels(scores, [7], 4), *product(range(3), repeat=7)])
        totals = scores[paths, range(7)].sum(axis=1) - 4 * np.count_nonzero(
            np.diff(paths), axis=1
        )
        assert totals[0] == totals.max()


def test_splits_words_at_script_boundaries():
    texts = ["🙂Café—МИРworld 42 日本語のテキスト。x", "́हिन्दी ᚠᚢ"]
    result = split_words_by_script(TextBatch(pa.array(texts)), build_script_table())
    spans = zip(result.words.owners, result.starts, result.ends)
    words = [texts[n][start:end] for n, start, end in spans]
    assert words == [
        "Café",
        "МИР",
        "world",
        "日本語",
        "のテキスト",
        "x",
        "हिन्दी",
        "ᚠᚢ",
    ]
    expected_scripts = "Latin Cyrillic Latin Han Kana Latin Devanagari Other"
    assert [SCRIPTS[n - 1] for n in result.scripts] == expected_scripts.split()


def test_detects_spans_in_mixed_language_text(spark, model):
    langs = ["north", "south", "east", "far east", "north"]
    segments = [
        generate_text(lang, 150 if lang == "south" else 30, n)
        for n, lang in enumerate(langs)
    ]
    text = "🙂 " + ". ".join(segments).upper()
    (row,) = run_language_identification(spark, model, [text])
    assert [span.lang for span in row.lang_spans] == langs
    for span, segment in zip(row.lang_spans, segments):
        assert (
            abs(span.start - text.index(segment.upper())) < 12
            and span.confidence > 0.99
        )
    assert row.lang_pred == "south" and 0.45 < row.score < 0.65


def test_switch_penalty_smooths_over_loanword_but_not_script_change(spark, model):
    texts = [
        f"{generate_text('north', 9)} {word} {generate_text('north', 9)}"
        for word in ("bueñoci", "дома")
    ]
    loanword_row, mixed_script_row = run_language_identification(spark, model, texts)
    assert [span.lang for span in loanword_row.lang_spans] == ["north"]
    assert [span.lang for span in mixed_script_row.lang_spans] == [
        "north",
        "east",
        "north",
    ]
    low_penalty_row, _ = run_language_identification(
        spark, model, texts, switch_penalty=1
    )
    assert "south" in [span.lang for span in low_penalty_row.lang_spans]


def test_unseen_script_falls_back_to_most_common_language(spark, model):
    (row,) = run_language_identification(spark, model, ["한국어"])
    assert (row.lang_pred, row.score) == ("south", pytest.approx(1 / 5))


def test_edge_case_results_are_independent_of_batching(spark, model, request):
    texts = [
        *generate_sample_texts(),
        "12 + 3 🙂",
        "́",
        "Ⅷ ²",
        generate_text("east", 50),
    ]
    rows = run_language_identification(spark, model, texts)
    for row, text in zip(rows, texts, strict=True):
        assert (row.text, row.lang) == (text, "clash")
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in SYLLABLES_BY_LANG and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.lang_spans) == ("und", 0, [])
    request.getfixturevalue("small_slices")
    assert run_language_identification(spark, model, texts) == rows


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = [
        (d["doc_id"], d["text"], d["lang"])
        for d in read_table_rows(medium_dir, "documents")
    ]
    held_out = {n: lang for n, _, lang in docs if zlib.crc32(str(n).encode()) % 4 == 2}
    result = document_languages(spark, medium_dir).drop("lang_spans")
    predicted = dict(result.filter("held_out").select("doc_id", "lang_pred").collect())
    assert predicted.keys() == held_out.keys()
    assert np.mean([predicted[n] == lang for n, lang in held_out.items()]) > 0.97

    relabelled = [
        (n, text, "other" if n in held_out else lang) for n, text, lang in docs
    ]
    make_df(spark, relabelled, LABELLED_DOCS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        document_languages(spark, str(tmp_path)).drop("lang_spans"), result
    )


def test_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(make_df(spark, [], LABELLED_DOCS_SCHEMA))
    assert [
        row.lang_pred
        for row in run_language_identification(spark, empty_model, ["words", None])
    ] == ["und"] * 2
    assert run_language_identification(spark, model, []) == []
    assert run_language_identification(spark, model, [None])[0].lang_pred == "und"


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(languages, "MAX_MODEL_CELLS", languages.N_BUCKETS)
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(
            make_df(spark, [(1, "a", "x"), (2, "b", "y")], LABELLED_DOCS_SCHEMA)
        )
