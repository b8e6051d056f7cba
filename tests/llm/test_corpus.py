"""Joining documents to more ids than can be broadcast shuffles few texts and drops no rows."""

import pytest

from cofilter.llm import corpus
from tests.llm.samples import add_conflicting_columns
from tests.support import assert_same_rows, make_df


def count_shuffled_text_rows(plan):
    """Count the rows written by shuffles that include the text column in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_text_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_text_rows(plan.plan())
    if plan.nodeName() == "Exchange" and "text" in plan.schema().catalogString():
        return plan.metrics().apply("shuffleRecordsWritten").value()
    return sum(
        count_shuffled_text_rows(plan.children().apply(n))
        for n in range(plan.children().size())
    )


@pytest.mark.parametrize("how", ["semi", "anti", "left"])
def test_bloom_filter_join_matches_broadcast_join(spark, monkeypatch, how):
    rows = [(n or None, f"text {n}") for n in [*range(3000), 0, 20]]
    docs = add_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string"), "word", "bits", "row"
    )
    ids = make_df(spark, [(n or None,) for n in range(0, 4000, 20)], "node int")
    expected = corpus.join_ids(docs, ids, how)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", 30)
    joined = corpus.join_ids(docs, ids, how)
    assert joined.columns == expected.columns
    assert_same_rows(joined.collect(), expected)
    assert (
        150
        <= count_shuffled_text_rows(joined._jdf.queryExecution().executedPlan())
        < 400
    )
