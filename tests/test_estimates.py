"""Tests comparing sketches, samples and label suggestions with exact pure-Python results."""

import math
from collections import Counter
from functools import cache

import pytest

from fjordtally.analysis.domains import suggest_corrections
from fjordtally.analysis.estimates import POWER_QUANTILES, stratified_sample
from fjordtally.operators.labels import LabelDomains
from fjordtally.plans import labels, models
from fjordtally.schema import FACT_CELL_KEYS, LABELS, Release
from fjordtally.sources.tables import load
from tests.builders import make_report_row, make_reports_df
from tests.comparison import group_rows, filter_positive, collect_records, stored_rows


@cache
def edit_distance(one: str, other: str) -> int:
    costs = list(range(len(other) + 1))
    for i, source_char in enumerate(one, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(other):
            costs.append(
                min(
                    costs[j] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


def test_approx_distinct_cell_count_is_within_five_percent(spark, model_dir):
    fact_rows = stored_rows(model_dir, "emission_facts")
    yearly_groups = group_rows(fact_rows, "municipality_name", "year")
    groups = {("year", *key): group for key, group in yearly_groups.items()}
    groups |= {
        ("all", *key, None): group
        for key, group in group_rows(fact_rows, "municipality_name").items()
    }
    result = models.approx_distinct_cells(spark, model_dir).collect()
    assert Counter(row[:3] for row in result) == Counter(list(groups))
    for row in result:
        n_cells = len(group_rows(groups[row[:3]], *FACT_CELL_KEYS))
        assert row.n_rows == len(groups[row[:3]])
        assert abs(row.approx_cells - n_cells) <= max(0.05 * n_cells, 3)


def test_power_quantile_rank_error_is_within_half_a_percent(spark, model_dir):
    fact_rows = filter_positive(
        stored_rows(model_dir, "emission_facts"), "sum_kwh", "sum_seconds"
    )
    groups = group_rows(fact_rows, "gt_group", "phase")
    result = models.approx_power_quantiles(spark, model_dir).collect()
    assert {row[:2]: row.n_rows for row in result} == {
        key: len(group) for key, group in groups.items()
    }
    for row in result:
        powers = sorted(
            3600 * fact["sum_kwh"] / fact["sum_seconds"] for fact in groups[row[:2]]
        )
        for name, quantile in POWER_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * row.n_rows), 1)
            max_rank = min(math.ceil((quantile + 0.005) * row.n_rows) + 1, row.n_rows)
            assert powers[min_rank - 1] <= row[name] <= powers[max_rank - 1]


def test_sample_draws_twenty_unchanged_rows_uniformly_per_stratum(spark, model_dir):
    strata = group_rows(stored_rows(model_dir, "report_rows"), "vessel_type", "phase")
    samples = group_rows(
        collect_records(models.sample_report_rows(spark, model_dir)),
        "vessel_type",
        "phase",
    )
    assert samples.keys() == strata.keys()
    positions = []
    for key, stratum in strata.items():
        stratum = sorted(stratum, key=lambda row: (row["file_id"], row["row_no"]))
        assert len(samples[key]) == min(len(stratum), 20)
        for row in samples[key]:
            assert row.pop("stratum_rows") == len(stratum)
            assert row.pop("weight") == len(stratum) / len(samples[key])
            positions.append((stratum.index(row) + 0.5) / len(stratum))
    assert sum(positions) / len(positions) == pytest.approx(
        0.5, abs=1.5 / len(positions) ** 0.5
    )


def test_sample_depends_on_the_seed_but_not_on_row_order(spark, sample_dir):
    reports_df = load(spark, sample_dir, "report_rows")
    baseline = set(stratified_sample(reports_df, seed=1).collect())
    assert (
        set(stratified_sample(reports_df.repartition(7), seed=1).collect()) == baseline
    )
    assert set(stratified_sample(reports_df, seed=2).collect()) != baseline


def test_suggests_allowed_label_with_smallest_edit_distance(spark, data_dir):
    domains = group_rows(
        stored_rows(data_dir, "label_domains"), "release_id", "column_name"
    )
    rows = stored_rows(data_dir, "report_rows")
    expected = []
    for column in LABELS:
        ranks = {
            entry["label"]: entry["label_rank"]
            for entry in domains[Release.CURRENT, column]
        }
        for label, n_rows in Counter(row[column] for row in rows).items():
            if label is not None and label not in ranks:
                distance, _, suggestion = min(
                    (edit_distance(label, candidate), ranks[candidate], candidate)
                    for candidate in ranks
                )
                expected.append((column, label, n_rows, suggestion, distance))
    assert Counter(
        labels.suggest_label_corrections(spark, data_dir).collect()
    ) == Counter(expected)


def test_column_without_allowed_labels_gets_no_suggestion(spark, either_size, domains):
    domains_without_phase = LabelDomains(domains.frame.where("column_name != 'phase'"))
    suggestions = suggest_corrections(
        make_reports_df(spark, make_report_row()), domains_without_phase
    ).collect()
    assert suggestions == [("phase", "Cruise", 1, None, None)]
