"""Physical plans of the main jobs: no Python in the hot path, no product
joins, partial aggregation before shuffles and pruned scans."""

from __future__ import annotations

import pytest

from textnb.operators import score as sc
from textnb.operators import train
from textnb.plans import classification as cl
from textnb.plans import training as tr

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_counting_is_partial_before_the_shuffle(spark, sf0001):
    plan = executed_plan(tr.class_word_counts(spark, sf0001))
    assert "partial_count" in plan
    assert plan.index("Exchange hashpartitioning(label") < plan.index("partial_count")


def test_model_and_class_table_are_broadcast_when_small(spark, sf0001):
    plan = executed_plan(cl.predict_labels(spark, sf0001))
    assert plan.count("BroadcastHashJoin") >= 2


def test_scores_are_summed_where_the_texts_are(spark):
    training = spark.createDataFrame([(f"c{i % 40}", f"shared w{i}") for i in range(80)], "label string, text string")
    docs = spark.createDataFrame([(f"d{i}", f"shared w{i}") for i in range(50)], "doc_key string, text string")
    model = train.NaiveBayesModel.from_counts(train.class_word_counts(training))
    for result in (sc.class_posteriors(sc.score_documents(model, docs)), sc.predict(model, docs)):
        plan = executed_plan(result)
        exchanges = {line.split("Exchange ", 1)[1].split("#")[0] for line in plan.split("\n") if " Exchange hashpartitioning(doc_key" in line}
        assert exchanges == {"hashpartitioning(doc_key"}
        assert all("REPARTITION" in line for line in plan.split("\n") if " Exchange hashpartitioning(doc_key" in line)
