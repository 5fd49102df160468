"""Tests for building the revision history: shuffle count, edge-case rows and skewed cell keys."""

from datetime import timedelta
from unittest.mock import Mock

import pytest

from fjordtally.jobs.vintages import Vintages
from fjordtally.schema import REPORT_CELL_KEYS
from fjordtally.settings import GROUP_ROWS
from fjordtally.sources.tables import write_parts
from tests.builders import (
    EARLIER,
    LATER,
    RUN_TIME,
    listed_file,
    make_report_row,
    session_settings,
    table,
)
from tests.test_plans import get_plan_operators

ARRIVAL_TIMES = [RUN_TIME + timedelta(days=offset) for offset in range(4)]


@pytest.fixture
def files(spark):
    file_rows = (
        listed_file(file_id, received_at=received_at)
        for file_id, received_at in enumerate([*ARRIVAL_TIMES, None])
    )
    return table(spark, "report_files", file_rows)


@pytest.fixture
def writing(monkeypatch) -> Mock:
    spy = Mock(wraps=write_parts)
    monkeypatch.setattr("fjordtally.jobs.vintages.write_parts", spy)
    return spy


def test_rows_are_shuffled_and_sorted_once(spark, files, domains, output, writing):
    Vintages(spark, output).build(
        table(spark, "report_rows", [make_report_row()]), files, domains
    )
    operators = get_plan_operators(writing.call_args.kwargs["history"])
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)


@pytest.mark.parametrize("is_hot", [False, True])
def test_history_is_unchanged_by_skew_handling(
    spark, files, domains, output, writing, is_hot
):
    rows = [
        make_report_row(
            file_id=file_id,
            row_no=row_no,
            timestamp_utc_generated=generated_at,
            sum_kwh=100.0 * file_id + row_no,
        )
        for file_id, generated_at in enumerate([RUN_TIME, EARLIER, None, LATER])
        for row_no in range(10)
    ]
    null_fields = dict.fromkeys([*REPORT_CELL_KEYS, "timestamp_utc_generated"])
    rows += [
        make_report_row(**null_fields, file_id=file_id, sum_kwh=-float(file_id))
        for file_id in (1, 2, 99)
    ]
    rows += [make_report_row(file_id=4, timestamp_utc_generated=EARLIER, sum_kwh=400.0)]
    vintages = Vintages(spark, output)
    with session_settings(spark, {GROUP_ROWS.key: "1"} if is_hot else {}):
        vintages.build(table(spark, "report_rows", 2 * rows), files, domains)

    arrival_dates = [received_at.date() for received_at in ARRIVAL_TIMES]
    assert sorted(
        vintages.history().select("sum_kwh", "known_on", "replaced_on").collect()
    ) == [
        (-2, arrival_dates[2], None),
        (-1, arrival_dates[1], arrival_dates[2]),
        (9, arrival_dates[0], arrival_dates[3]),
        (109, arrival_dates[1], arrival_dates[1]),
        (209, arrival_dates[2], arrival_dates[2]),
        (309, arrival_dates[3], None),
        (400, None, arrival_dates[0]),
    ]
    if is_hot:
        operators = get_plan_operators(writing.call_args.kwargs["history"])
        assert operators[operators.index("Exchange") - 1].endswith("Aggregate")
