"""Tests for the end-to-end corpus pipeline and its operators' query plans."""

import re

import pytest

import corpus_pipeline
from mailtrail.llm import queries
from mailtrail.sources.folders import Folder, materialize, new_scratch_path
from tests.builders import override_conf
from tests.compare import get_explain_output, capture_write_plans, rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_document,
    make_documents_df,
    make_df,
    generate_text,
    add_extra_columns,
)

PYTHON_OPERATOR_PATTERN = "EvalPython|InPandas|InArrow|ExistingRDD"


def collect_stage_outputs(docs):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(docs.sparkSession, docs, ""), name)
    return results


def test_each_stage_processes_previous_stage_output(spark):
    # The email addresses are synthetic.
    clean_texts = {n: f"{generate_text(n)} user{n}@example.org" for n in range(200)}
    input_rows = [
        make_document(n, f"Menu\n{text}", source="ab"[n % 10 == 0])
        for n, text in clean_texts.items()
    ]
    input_rows += [
        make_document(300 + n, clean_texts[n], None, None) for n in range(20)
    ] + input_rows[:3]
    input_rows += [
        make_document(400 + n, text)
        for n, text in enumerate([None, "", "short", "a b c " * 9000])
    ]
    docs = add_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, input_rows),
        "kept",
        "fingerprint",
        "spans",
        "topic",
        "piece",
    )
    *intermediate_dfs, packed = collect_stage_outputs(docs).values()
    filtered, deduplicated, masked, sampled = (
        rows(result, "doc_id", "text") for result in intermediate_dfs
    )

    assert all(result.dtypes == docs.dtypes for result in intermediate_dfs)
    assert len(filtered) == 223 and all(
        text == clean_texts[n % 300] for n, text in filtered
    )
    assert deduplicated == list(clean_texts.items())
    assert masked == [(n, f"{generate_text(n)} [EMAIL]") for n in clean_texts]
    assert set(sampled) < set(masked) and 80 < len(sampled) < 120
    assert sum(n % 10 == 0 for n, _ in sampled) >= 18
    assert rows(packed, "doc_id") == [(n,) for n, _ in sampled]


def test_empty_input(spark):
    assert all(
        result.isEmpty()
        for result in collect_stage_outputs(make_documents_df(spark, [])).values()
    )


def test_pipeline_packs_sample_corpus_and_cleans_up_intermediate_tables(
    spark, sample_data
):
    scratch = Folder(spark, new_scratch_path(spark, "any").rpartition("/")[0])
    existing_entries = set(scratch.matching("*"))
    packed = corpus_pipeline.run(spark, str(sample_data / "sf0.001"))
    new_prefixes = {
        name.rpartition("-")[0]
        for name in set(scratch.matching("*")) - existing_entries
    }
    assert new_prefixes - {"library"} == {"packing"}
    sizes = [size for _, size in rows(packed.groupBy("sequence_id").sum("length"))]
    assert max(sizes) <= 2048 and len(sizes) <= sum(sizes) / 2048 + 2


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.url_verdicts,
        queries.mixture_draws,
        queries.license_findings,
    ],
)
def test_native_operators_avoid_python_udfs_and_text_shuffles(
    spark, sample_data, query
):
    with override_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), capture_write_plans() as write_plans:
        final_plan = get_explain_output(query(spark, str(sample_data / "sf0.001")))
    all_plans = "\n".join([final_plan, *(plan for _, plan in write_plans)])
    assert not re.search(
        f"{PYTHON_OPERATOR_PATTERN}|CartesianProduct|NestedLoopJoin", all_plans
    )
    assert not re.search(r"\) Exchange\nInput .*\b(text|html)#", final_plan)
