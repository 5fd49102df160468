"""Output variable definitions and their computation from the fact table.

Most variables sum one measure over a set of grouping keys. Regardless of how many are requested,
the facts are scanned and shuffled once, with one grouping set per distinct set of keys. All other
variables are plugins: user-supplied functions that transform the facts into a table.
"""

import enum
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordtally.errors import SchemaMismatch, computing
from fjordtally.functions.measures import total, totals
from fjordtally.functions.quoting import quoted_name, quoted_text
from fjordtally.operators.labels import LabelDomains
from fjordtally.schema import TOTAL_KEYS, FactColumns, Release
from fjordtally.session import checkpoint_with_metrics

MAX_SHEET_NAME_LENGTH = 31

_TOTALS_PER_FILE = 250_000


@dataclass(frozen=True, kw_only=True)
class Variable:
    """Base class for output variables. The sheet name defaults to the variable name."""

    name: str
    sheet_name: str | None = None
    value_column: str | None = None

    def __post_init__(self):
        if self.sheet_name is None:
            object.__setattr__(self, "sheet_name", self.name)
        if len(self.sheet_name) > MAX_SHEET_NAME_LENGTH:
            raise ValueError(
                f"Sheet name {self.sheet_name!r} exceeds {MAX_SHEET_NAME_LENGTH} characters."
            )

    def value_name(self, override: str | None = None) -> str | None:
        """Return the value column name: ``override`` if non-empty, otherwise ``value_column``."""
        return override or self.value_column

    def compute(
        self,
        facts: DataFrame,
        value_column: str | None = None,
        release: str = Release.CURRENT,
    ) -> DataFrame:
        """Return a lazily evaluated DataFrame for this variable only."""
        raise NotImplementedError


@dataclass(frozen=True, kw_only=True)
class SumVariable(Variable):
    """A variable that sums one measure, grouped by its keys."""

    measure: str
    keys: tuple[str, ...]

    def __post_init__(self):
        super().__post_init__()
        if len(set(self.keys)) < len(self.keys):
            raise ValueError(f"Variable {self.name!r} repeats a key.")
        self.value_name()

    def value_name(self, override: str | None = None) -> str:
        name = super().value_name(override) or self.measure
        if name in self.keys:
            raise ValueError(
                f"Value column {name!r} is also a key of variable {self.name!r}."
            )
        return name

    def compute(self, facts, value_column=None, release=Release.CURRENT):
        sum_expr = total(quoted_name(self.measure)).alias(self.value_name(value_column))
        return facts.groupBy(*map(quoted_name, self.keys)).agg(sum_expr)


class TableFunction(Protocol):
    """A user-supplied function that computes a variable from the fact table."""

    def __call__(
        self,
        facts: DataFrame,
        *,
        columns: FactColumns,
        variable_name: str,
        value_column: str | None,
    ) -> DataFrame: ...


@dataclass(frozen=True, kw_only=True)
class PluginVariable(Variable):
    """A variable whose table and row order are defined by a user-supplied function."""

    function: TableFunction

    def compute(self, facts, value_column=None, release=Release.CURRENT):
        return self.function(
            facts,
            columns=FactColumns.of(release),
            variable_name=self.name,
            value_column=self.value_name(value_column),
        )


def register_variables(
    variables: Iterable[Variable], *new_variables: Variable
) -> tuple[Variable, ...]:
    """Return the combined variables in export order. Raise ``ValueError`` on duplicate names."""
    combined = (*variables, *new_variables)
    duplicates = [
        name
        for name, count in Counter(var.name for var in combined).items()
        if count > 1
    ]
    if duplicates:
        raise ValueError(f"Variables are registered twice: {', '.join(duplicates)}")
    return combined


class Gas(enum.StrEnum):
    """The greenhouse gases that have standard variables."""

    CO2 = "co2"
    CH4 = "ch4"
    N2O = "n2o"
    CO2E = "co2e"


def build_breakdowns(prefix: str, measure: str, unit: str) -> tuple[SumVariable, ...]:
    """Build a measure's three standard breakdowns: total, by operating phase and by tonnage group."""
    breakdowns = {"sum": (), "per_fase": ("phase",), "per_gt": ("gt_group",)}
    return tuple(
        SumVariable(
            name=f"{prefix}_{breakdown}_{unit}",
            measure=measure,
            keys=TOTAL_KEYS + extra_keys,
        )
        for breakdown, extra_keys in breakdowns.items()
    )


def build_standard_variables(gases: Iterable[str] = Gas) -> tuple[SumVariable, ...]:
    """Build energy, fuel and gas variables in sheet order. Raise ``ValueError`` on an unknown gas."""
    by_voyage_type = SumVariable(
        name="energibehov_per_voyage_type_kwh",
        sheet_name="energ_per_voyage_type_kwh",
        measure="sum_kwh",
        keys=("municipality_name", "vessel_type", "year", "voyage_type"),
    )
    return (
        *build_breakdowns("energibehov", "sum_kwh", "kwh"),
        by_voyage_type,
        *build_breakdowns("fuel", "sum_fuel", "tonn"),
        *(
            var
            for gas in map(Gas, gases)
            for var in build_breakdowns(gas, f"sum_{gas}", "tonn")
        ),
    )


STANDARD_VARIABLES = build_standard_variables()


def get_standard_variable(name: str) -> SumVariable:
    """Look up a standard variable by name."""
    return {variable.name: variable for variable in STANDARD_VARIABLES}[name]


def get_grouping_keys(variables: Iterable[SumVariable]) -> list[str]:
    """Return the variables' distinct grouping keys in order of first use."""
    return list(dict.fromkeys(key for variable in variables for key in variable.keys))


def _grouping_id(variable: SumVariable, keys: Sequence[str]) -> int:
    """Return a variable's ``grouping_id``: one bit per key, set if it does not group by that key."""
    return sum(
        1 << bit for bit, key in enumerate(reversed(keys)) if key not in variable.keys
    )


def _aggregate_grouping_sets(
    facts: DataFrame, variables: Sequence[SumVariable]
) -> DataFrame:
    """Sum the variables' measures for each grouping set, with the grouping ID in ``key_set``."""
    keys = get_grouping_keys(variables)
    measures = dict.fromkeys(variable.measure for variable in variables)
    sum_exprs = [total(quoted_name(measure)).alias(measure) for measure in measures]
    if not keys:
        return facts.agg(F.lit(0).alias("key_set"), *sum_exprs)
    grouping_sets = dict.fromkeys(
        tuple(quoted_name(key) for key in keys if key in variable.keys)
        for variable in variables
    )
    grouped = facts.groupingSets(
        [list(cols) for cols in grouping_sets], *map(quoted_name, keys)
    )
    return grouped.agg(F.grouping_id().alias("key_set"), *sum_exprs)


def compute_long_form(
    facts: DataFrame, variables: Sequence[SumVariable] = STANDARD_VARIABLES
) -> DataFrame:
    """Return all variables as one lazily evaluated, long-format DataFrame.

    The columns are ``variable``, every grouping key (null where unused) and ``value``.
    """
    keys = get_grouping_keys(variables)
    stack_args = ", ".join(
        f"{_grouping_id(variable, keys)}L, {quoted_text(variable.name)}, {quoted_name(variable.measure)}"
        for variable in variables
    )
    return (
        _aggregate_grouping_sets(facts, variables)
        .selectExpr(
            "*",
            f"stack({len(variables)}, {stack_args}) AS (own_key_set, variable, value)",
        )
        .where("key_set = own_key_set")
        .select("variable", *map(quoted_name, keys), "value")
    )


def count_variable_rows(
    facts: DataFrame, key: str, variables: Sequence[SumVariable] = STANDARD_VARIABLES
) -> DataFrame:
    """Count output rows across all variables as ``n_rows``, grouped by a key they must all share."""
    variable_counts = Counter(
        _grouping_id(variable, get_grouping_keys(variables)) for variable in variables
    )
    cases = " ".join(
        f"WHEN {grouping_id} THEN {count}"
        for grouping_id, count in variable_counts.items()
    )
    n_rows = F.expr(f"sum(CASE key_set {cases} END)").alias("n_rows")
    return _aggregate_grouping_sets(facts, variables).groupBy(key).agg(n_rows)


class VariableTables:
    """Output tables for multiple variables, with all sums computed in a single pass over the facts.

    If ``domains`` is given, each ``SumVariable`` table is sorted by its keys in domain order.
    """

    def __init__(
        self,
        facts: DataFrame,
        variables: Sequence[Variable],
        *,
        release: str = Release.CURRENT,
        value_column: str | None = None,
        domains: LabelDomains | None = None,
    ):
        self._facts = facts
        self._release = Release(release)
        self._value_names = {
            variable.name: variable.value_name(value_column)
            for variable in register_variables(variables)
        }
        self._domains = domains
        self._by_keys: dict[tuple[str, ...], DataFrame] = {}
        sum_variables = [
            variable for variable in variables if isinstance(variable, SumVariable)
        ]
        self._keys = get_grouping_keys(sum_variables)
        for variable in sum_variables:
            if missing := sorted(
                {*variable.keys, variable.measure}.difference(facts.columns)
            ):
                raise SchemaMismatch(
                    f"Variable {variable.name!r} lacks {', '.join(missing)}."
                )
        if sum_variables:
            with computing(*(variable.name for variable in sum_variables)):
                agg_df = self._sorted(
                    _aggregate_grouping_sets(facts, sum_variables),
                    ["key_set", *self._keys],
                )
                self._totals, metrics = checkpoint_with_metrics(
                    agg_df, n_rows=F.count("*")
                )
            self._files_per_table = metrics["n_rows"] // _TOTALS_PER_FILE + 1

    def _sorted(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return self._domains.sort(df, keys, self._release) if self._domains else df

    def _totals_by(self, variable: SumVariable) -> DataFrame:
        df = self._totals.where(f"key_set = {_grouping_id(variable, self._keys)}")
        if not variable.keys:
            # A global aggregate must return one row even if the fact table is empty.
            return df.agg(*totals(df.drop("key_set", *self._keys).columns))
        key_order_matches = list(variable.keys) == [
            key for key in self._keys if key in variable.keys
        ]
        return df if key_order_matches else self._sorted(df, variable.keys)

    def source(self, variable: Variable) -> tuple[DataFrame, dict[str, str]]:
        """Return a variable's source DataFrame and a mapping from output to source column names.

        Sum variables with the same keys share one DataFrame instance, so a writer can read it once.
        """
        value_name = self._value_names[variable.name]
        if not isinstance(variable, SumVariable):
            df = variable.compute(self._facts, value_name, self._release)
            return df, {column: column for column in df.columns}
        keys = tuple(variable.keys)
        if keys not in self._by_keys:
            self._by_keys[keys] = self._totals_by(variable)
        return self._by_keys[keys], {key: key for key in keys} | {
            value_name: variable.measure
        }

    def table(self, variable: Variable) -> DataFrame:
        """Return a DataFrame with the variable's output columns, ready to be written."""
        source_df, column_mapping = self.source(variable)
        if not isinstance(variable, SumVariable):
            return source_df
        output_df = source_df.selectExpr(
            *map(quoted_name, column_mapping.values())
        ).toDF(*column_mapping)
        # On a cluster, coalesce merges partitions by locality, which would break the sort order.
        return output_df if self._domains else output_df.coalesce(self._files_per_table)
