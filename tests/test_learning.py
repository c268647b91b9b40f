"""Tests for the machine learning jobs, evaluated on data not used in training."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from citeflow.learning import indexing, topics
from citeflow.plans import common_sql as sql
from tests.support.plain import make_citation, count_same_label_pairs
from tests.support.plain_xml import get_nested_value
from tests.support.warehouse import assert_same_rows, collect_rows


def labels_by_id(warehouse):
    rows = warehouse.query(
        f"SELECT pmid, list_distinct({sql.HEADING_IDS}) AS labels FROM {sql.CURRENT_RECORDS}"
    )
    return {row["pmid"]: set(row["labels"] or ()) for row in rows}


def suggestions_by_id(df):
    suggestions = defaultdict(list)
    for row in collect_rows(df.orderBy("rank")):
        suggestions[row["pmid"]].append(row["heading_id"])
        assert row["rank"] == len(suggestions[row["pmid"]])
    return suggestions


def test_suggestions_outperform_most_frequent_headings_baseline(
    spark, sample, tmp_path
):
    labels = labels_by_id(sample)
    model_dir = str(tmp_path / "model")
    suggestions = suggestions_by_id(
        indexing.suggest_headings(spark, sample.dir, model_dir)
    )
    held_out = [pmid for pmid in labels if labels[pmid] and pmid % 5 == 0]
    label_counts = Counter(
        label for pmid in labels if pmid % 5 for label in labels[pmid]
    )
    top_labels = sorted(label_counts, key=lambda label: (-label_counts[label], label))[
        :5
    ]
    precision = sum(len(labels[pmid] & set(suggestions[pmid])) for pmid in held_out) / (
        5 * len(held_out)
    )
    baseline = sum(len(labels[pmid] & set(top_labels)) for pmid in held_out) / (
        5 * len(held_out)
    )
    assert precision > 1.5 * baseline
    assert_same_rows(
        spark.read.parquet(f"{model_dir}/evaluation.parquet"),
        [(len(held_out), precision, baseline)],
    )
    saved_model_suggestions = suggestions_by_id(
        indexing.apply_heading_model(spark, sample.dir, model_dir)
    )
    assert saved_model_suggestions == {
        pmid: suggestions[pmid] for pmid in labels if not labels[pmid]
    }


def test_held_out_labels_do_not_leak_into_suggestions(spark, odd, make_warehouse):
    labels = labels_by_id(odd)
    suggestions = suggestions_by_id(indexing.suggest_headings(spark, odd.dir))
    assert suggestions.keys() == {
        pmid for pmid in labels if pmid % 5 == 0 or not labels[pmid]
    }
    assert all(len(set(headings)) == 5 for headings in suggestions.values())
    sentinel_headings = {
        "meshheadinglist": {"meshheading": [{"descriptorname": {"_ui": "SECRET"}}]}
    }
    relabelled = [
        row if row["pmid"] % 5 else row | sentinel_headings
        for row in odd.rows("citations")
    ]
    assert (
        suggestions_by_id(
            indexing.suggest_headings(spark, make_warehouse(citations=relabelled).dir)
        )
        == suggestions
    )


def test_suggestion_count_is_capped_by_known_headings(spark, make_warehouse):
    warehouse = make_warehouse(
        citations=[
            make_citation(1, headings=["B", "A"]),
            make_citation(2, headings=["B"]),
            make_citation(3),
        ]
    )
    assert_same_rows(
        indexing.suggest_headings(spark, warehouse.dir), [(3, 1, "B"), (3, 2, "A")]
    )


def test_topic_clusters_correlate_with_unseen_journal_labels(spark, sample, tmp_path):
    report_path = str(tmp_path / "report")
    clusters = dict(
        topics.topic_clusters(spark, sample.dir, report_path=report_path).collect()
    )
    cluster_sizes = Counter(clusters.values())
    assert cluster_sizes.keys() <= set(range(20)) and len(cluster_sizes) >= 10
    assert max(cluster_sizes.values()) <= len(clusters) / 2
    rows = sample.query(
        f"SELECT pmid, journal_id FROM {sql.CURRENT_RECORDS} WHERE journal_id IS NOT NULL"
    )
    assignments = [
        (clusters[row["pmid"]], row["journal_id"])
        for row in rows
        if row["pmid"] in clusters
    ]
    journal_sizes = Counter(journal for _, journal in assignments)
    assignments = [
        (cluster, journal)
        for cluster, journal in assignments
        if journal_sizes[journal] <= len(clusters) / 20
    ]
    within_cluster_rate = count_same_label_pairs(assignments) / count_same_label_pairs(
        cluster for cluster, _ in assignments
    )
    overall_rate = count_same_label_pairs(
        journal for _, journal in assignments
    ) / count_same_label_pairs([0] * len(assignments))
    assert within_cluster_rate > 3 * overall_rate
    assert_same_rows(
        spark.read.parquet(report_path).selectExpr(
            "cluster", "citations", "size(words)"
        ),
        [(cluster, size, 10) for cluster, size in cluster_sizes.items()],
    )


def test_topic_clusters_group_identical_texts_and_skip_texts_without_letters(
    spark, odd
):
    text_expr = f"concat_ws(' ', article.articletitle, array_to_string({sql.ABSTRACT_TEXTS}, ' '))"
    rows = odd.query(
        f"SELECT pmid, lower({text_expr}) AS text FROM {sql.CURRENT_RECORDS} WHERE regexp_matches({text_expr}, '[A-Za-z]')"
    )
    clusters = dict(topics.topic_clusters(spark, odd.dir).collect())
    assert clusters.keys() == {row["pmid"] for row in rows}
    assert len({(row["text"], clusters[row["pmid"]]) for row in rows}) == len(
        {row["text"] for row in rows}
    )


def test_separates_topics_by_rare_words_in_large_vocabulary(spark, make_warehouse):
    rng = random.Random(1)
    common_text = " ".join(f"all{i}" for i in range(33_000))
    topic_words = [
        [f"topic{pmid % 2}word{i}" for i in rng.sample(range(200), 60)]
        for pmid in range(40)
    ]
    corpus = make_warehouse(
        citations=[
            make_citation(pmid, title=" ".join(words), abstract=common_text)
            for pmid, words in enumerate(topic_words)
        ]
    )
    clusters = dict(topics.topic_clusters(spark, corpus.dir, clusters=2).collect())
    assert (
        len({(pmid % 2, cluster) for pmid, cluster in clusters.items()})
        == len(set(clusters.values()))
        == 2
    )


def test_tuning_excludes_held_out_citations(spark, odd, make_warehouse):
    training_warehouse = make_warehouse(
        citations=[row for row in odd.rows("citations") if row["pmid"] % 5]
    )
    expected = collect_rows(indexing.tune_heading_model(spark, training_warehouse.dir))
    assert len(expected) > 1
    assert_same_rows(indexing.tune_heading_model(spark, odd.dir), expected)


def test_assigns_single_topic_when_corpus_is_too_small_for_vocabulary(
    spark, make_warehouse
):
    warehouse = make_warehouse(
        citations=[
            make_citation(1, title="One"),
            make_citation(2, title="two"),
            make_citation(3, title="3"),
        ]
    )
    assert_same_rows(topics.topic_clusters(spark, warehouse.dir), [(1, 0), (2, 0)])
