"""Check that each job's physical plan scales to a large cluster and that jobs handle empty input tables."""

import inspect
import re

import pytest

from citeflow import cli
from citeflow.config import RunConfig
from citeflow.plans import (
    drugs,
    keywords,
    loading,
    networks,
    quality,
    records,
    search,
    trends,
)
from citeflow.streaming import base_table
from tests.support.warehouse import write_delivery_files

WAREHOUSE_JOBS = [
    job
    for job in cli.discover_jobs().values()
    if [
        name
        for name, param in inspect.signature(job).parameters.items()
        if param.default is param.empty
    ]
    == ["spark", "data_dir"]
]
EMPTY_INPUT_ROW_COUNTS = {
    quality.profile_author_rows: 15,
    quality.profile_numeric_columns: 8,
    quality.profile_typed_tables: 87,
}


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "100000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_drug_search_rejects_warehouse_without_terms(spark, empty):
    with pytest.raises(ValueError, match="at least one term"):
        search.drug_search_dataset(spark, empty.dir)


@pytest.mark.parametrize(
    "job", [job for job in WAREHOUSE_JOBS if job is not search.drug_search_dataset]
)
def test_job_handles_empty_tables_and_avoids_cross_joins_and_row_wise_udfs(
    spark, empty, plan_of, stored_plans, job
):
    result_df = job(spark, empty.dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        "".join([plan_of(result_df), *stored_plans]),
    )
    assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(job, 0)


@pytest.mark.parametrize(
    "job",
    [
        records.normalize_citations,
        records.investigator_rows,
        records.heading_qualifier_rows,
        keywords.flatten_keywords,
        keywords.keyword_rows,
        quality.nameless_authors,
    ],
)
def test_flattening_does_not_shuffle(spark, odd, plan_of, job):
    assert "Exchange" not in plan_of(job(spark, odd.dir))


def test_evenly_sized_files_are_parsed_once_without_shuffle(
    spark, odd, plan_of, tmp_path
):
    content = odd.rows("baseline_files")[1]["content"]
    input_dir = write_delivery_files(
        [{"file_name": f"base{i}.xml.gz", "content": content} for i in range(100)],
        tmp_path,
    )
    plan = plan_of(loading.load_author_rows(spark, input_dir))
    assert "Exchange" not in plan
    assert plan.count("from_xml(StructField(PMID") == 1


@pytest.mark.parametrize(
    "job",
    [
        drugs.drug_citations,
        drugs.drug_leading_authors,
        keywords.rising_keywords,
        networks.author_h_index,
        quality.publish_date_profile,
        search.count_search_hits,
        search.search_recent,
        search.term_coverage,
        trends.approx_authors_by_year,
        trends.journal_year_summary,
        trends.team_size_quantiles,
    ],
)
def test_unused_large_fields_are_pruned(spark, odd, plan_of, job):
    read_schemas = " ".join(
        re.findall(r"ReadSchema: (\S+)", plan_of(job(spark, odd.dir)))
    )
    assert read_schemas
    assert not re.search("abstracttext|affiliation|qualifiername", read_schemas)


@pytest.mark.parametrize("job", [drugs.drug_leading_authors, keywords.rising_keywords])
def test_top_n_limit_is_applied_before_shuffle(spark, odd, plan_of, job):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(job(spark, odd.dir)))


@pytest.mark.parametrize("job", [drugs.drug_citations, search.search_any_field])
def test_salted_joins_preserve_column_pruning(spark, odd, plan_of, as_if_large, job):
    read_schemas = " ".join(
        re.findall(r"ReadSchema: (\S+)", plan_of(job(spark, odd.dir)))
    )
    assert not re.search("affiliation|qualifiername|grantlist", read_schemas)


def test_batch_and_streaming_parse_rows_and_rejects_once_without_shuffling_balanced_input(
    spark, odd, stored_plans, tmp_path
):
    content = odd.rows("baseline_files")[1]["content"]
    input_dir = write_delivery_files(
        [{"file_name": f"base{i}.xml", "content": content} for i in range(40)],
        tmp_path / "in",
    )
    for job in (loading.run_base_table, base_table.follow_baseline):
        stored_plans.clear()
        job(spark, RunConfig(input_dir, str(tmp_path / job.__name__)))
        [parse_plan] = (plan for plan in stored_plans if "from_xml" in plan)
        assert not re.search("Exchange|InMemoryRelation", parse_plan)
