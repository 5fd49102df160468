"""A dry run of queued variable exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordtally.functions.quoting import sql_string_literals
from fjordtally.operators.lookup import join_lookup
from fjordtally.operators.variables import (
    STANDARD_VARIABLES,
    SumVariable,
    get_grouping_keys,
    count_variable_rows,
)
from fjordtally.schema import Release


def request_outcomes(
    requests: DataFrame,
    facts: DataFrame,
    variables: Sequence[SumVariable] = STANDARD_VARIABLES,
) -> DataFrame:
    """Predict each request's status and output row count if the queue were processed in order.

    No iteration is needed: the first request to pass the release and data checks claims its output
    path, even if it then fails, and later valid requests for that path get ``output_exists``.
    """
    row_counts = count_variable_rows(facts, "municipality_name", variables)
    rejection_reason_sql = f"""
        CASE WHEN release_id NOT IN ({sql_string_literals(Release)}) THEN 'bad_release'
             WHEN n_rows IS NULL THEN 'no_data' END"""
    validated = join_lookup(
        requests, row_counts, ["municipality_name"], "left"
    ).withColumn("refusal", F.expr(rejection_reason_sql))
    first_per_path = (
        validated.where("refusal IS NULL")
        .groupBy("out_path")
        .agg(F.min(F.struct("requested_at", "request_id")).alias("first"))
        .selectExpr("first.request_id", "true AS claims_path")
    )
    status_sql = f"""
        CASE WHEN refusal IS NOT NULL THEN refusal
             WHEN claims_path IS NULL THEN 'output_exists'
             WHEN value_column IN ({sql_string_literals(get_grouping_keys(variables))}) THEN 'failed'
             ELSE 'written' END"""
    return (
        validated.join(first_per_path, "request_id", "left")
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            "request_id", "status", "IF(status = 'written', n_rows, NULL) AS n_rows"
        )
    )
