"""Label domains: the allowed values and sort order of each label column."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordtally.functions.municipalities import municipality_name
from fjordtally.functions.quoting import (
    quoted_name,
    sql_string_literals,
    sql_string_array,
)
from fjordtally.schema import LABELS, Release
from fjordtally.session import create_small_dataframe
from fjordtally.settings import INLINE_LABELS
from fjordtally.sources.tables import TABLE_SCHEMAS, load
from fjordtally.vocabulary import MUNICIPALITY_PATTERN, generate_domain_rows

_UNLISTED_RANK = 1 << 32
_MAX_UNHASHED_LIST_SIZE = 10


def _in_list_sql(column: str, labels: Sequence[str]) -> str:
    """Return SQL that tests whether ``column`` is one of ``labels``.

    Spark uses a hash set for a long IN list but unrolls a short one. Ten unrolled lists bring the
    generated method close to the JIT size limit, beyond which a whole load runs many times slower.
    """
    if len(labels) > _MAX_UNHASHED_LIST_SIZE:
        return f"{column} IN ({sql_string_literals(labels)})"
    return f"array_contains({sql_string_array(labels)}, {column})"


class LabelDomains:
    """Label validation and sorting from a ``release_id, column_name, label_rank, label`` table.

    Up to ``spark.fjordtally.inlineLabels`` labels are inlined in the query plan as literals, so
    validation needs no join. A larger table is joined instead. Columns in ``rules`` are validated
    against a regular expression rather than a list.
    """

    def __init__(self, df: DataFrame, rules: Mapping[str, str] | None = None):
        self.frame = df
        self.rules = dict(rules or {})

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "LabelDomains":
        """Load the ``label_domains`` table from ``data_dir``."""
        return cls(load(spark, data_dir, "label_domains"))

    @classmethod
    def standard(
        cls, spark: SparkSession, municipalities: Sequence[str] = ()
    ) -> "LabelDomains":
        """Return the built-in domains, validating municipalities by regex if none are given."""
        df = create_small_dataframe(
            spark, generate_domain_rows(municipalities), TABLE_SCHEMAS["label_domains"]
        )
        return cls(
            df, {} if municipalities else {"municipality_name": MUNICIPALITY_PATTERN}
        )

    def of_release(self, release: str) -> DataFrame:
        """Return ``column_name, label_rank, label`` for one release."""
        return self.frame.where(F.col("release_id") == Release(release).value).drop(
            "release_id"
        )

    @cached_property
    def _entries(self) -> DataFrame:
        """The domain table with ``fact_label``, each label as normalised in the fact table."""
        is_municipality = F.col("column_name") == "municipality_name"
        fact_label = F.when(is_municipality, municipality_name("label")).otherwise(
            F.col("label")
        )
        return self.frame.withColumn("fact_label", fact_label)

    @cached_property
    def _inlined(self) -> dict[tuple[str, str], list] | None:
        """The sorted entries by release and column, or None if they exceed the inline limit."""
        limit = INLINE_LABELS.of(self.frame.sparkSession)
        entries = self._entries.take(limit + 1)
        if len(entries) > limit:
            return None
        domains = defaultdict(list)
        for entry in sorted(
            entries, key=lambda entry: (entry.label_rank, entry.fact_label)
        ):
            domains[entry.release_id, entry.column_name].append(entry)
        return dict(domains)

    def flag_unlisted(
        self,
        df: DataFrame,
        release: str | Column,
        bits: Mapping[str, int],
        output_col: str,
    ) -> DataFrame:
        """Add a bitmask ``output_col`` with a bit set for each column whose label is not listed.

        Labels must match exactly and nulls always pass. ``release`` is either one release for all
        rows or a column holding each row's release.
        """
        list_bits = {
            column: bit for column, bit in bits.items() if column not in self.rules
        }
        df = self._flag_by_lists(df, release, list_bits, output_col)
        for column in sorted(bits.keys() - list_bits.keys()):
            error_bit = F.when(
                ~F.col(column).rlike(self.rules[column]), bits[column]
            ).otherwise(0)
            df = df.withColumn(output_col, F.col(output_col).bitwiseOR(error_bit))
        return df

    def _flag_by_lists(
        self,
        df: DataFrame,
        release: str | Column,
        bits: Mapping[str, int],
        output_col: str,
    ) -> DataFrame:
        if self._inlined is None:
            return self._flag_by_joins(df, release, bits, output_col)
        if not isinstance(release, Column):
            return df.withColumn(output_col, self._flags(Release(release), bits))
        flags = self._flags(None, bits)
        for release_id in sorted({release_id for release_id, _ in self._inlined}):
            flags = F.when(
                release == release_id, self._flags(release_id, bits)
            ).otherwise(flags)
        return df.withColumn(output_col, flags)

    def _flags(self, release: str | None, bits: Mapping[str, int]) -> Column:
        terms = ["0"]
        for column, bit in bits.items():
            labels = [entry.label for entry in self._inlined.get((release, column), ())]
            terms.append(f"IF(NOT {_in_list_sql(column, labels)}, {bit}, 0)")
        return F.expr(" | ".join(terms))

    def _flag_by_joins(
        self,
        df: DataFrame,
        release: str | Column,
        bits: Mapping[str, int],
        output_col: str,
    ) -> DataFrame:
        row_release = release if isinstance(release, Column) else Release(release).value
        df = df.withColumn(output_col, F.lit(0))
        for column, bit in bits.items():
            domain_df = self.frame.where(F.col("column_name") == column)
            allowed_df = domain_df.selectExpr(
                "release_id AS _release", "label AS _label"
            ).distinct()
            join_condition = (F.col("_release") == row_release) & (
                F.col("_label") == F.col(column)
            )
            flags = F.expr(
                f"{output_col} | IF({column} IS NOT NULL AND _label IS NULL, {bit}, 0)"
            )
            df = (
                df.join(allowed_df, join_condition, "left")
                .withColumn(output_col, flags)
                .drop(*allowed_df.columns)
            )
        return df

    def sort(
        self, df: DataFrame, keys: Sequence[str], release: str = Release.CURRENT
    ) -> DataFrame:
        """Sort aggregated facts by ``keys``, with label columns in their domain's order.

        Nulls come first and unlisted labels last. Unlisted labels and ties sort by code point.
        """
        ranked_df, sort_cols = df, []
        for key in keys:
            if key in LABELS:
                # Add the rank as a column so it is looked up once per row, not once per comparison.
                rank_col = f"_rank_{key}"
                rank_sql = (
                    f"IF({key} IS NULL, NULL, coalesce({rank_col}, {_UNLISTED_RANK}))"
                )
                ranked_df = self._with_rank(ranked_df, key, Release(release), rank_col)
                ranked_df = ranked_df.withColumn(rank_col, F.expr(rank_sql))
                sort_cols.append(rank_col)
            sort_cols.append(quoted_name(key))
        return ranked_df.orderBy(*sort_cols).select(*map(quoted_name, df.columns))

    def _with_rank(
        self, df: DataFrame, column: str, release: Release, output_col: str
    ) -> DataFrame:
        """Add the rank of a column's label in its domain; null if it is not listed."""
        if self._inlined is not None:
            entries = self._inlined.get((release, column), ())
            labels_sql = sql_string_array(entry.fact_label for entry in entries)
            return df.withColumn(
                output_col, F.expr(f"nullif(array_position({labels_sql}, {column}), 0)")
            )
        ranks_df = (
            self._entries.where(
                f"release_id = '{release}' AND column_name = '{column}'"
            )
            .groupBy(F.col("fact_label").alias(column))
            .agg(F.min("label_rank").alias(output_col))
        )
        return df.join(ranks_df, column, "left")
