"""Exception types that callers may want to handle separately."""

from collections.abc import Iterator
from contextlib import contextmanager


class SchemaMismatch(ValueError):
    """A declared column is missing from the input or has the wrong type."""


class DeliveryRejected(ValueError):
    """A delivery failed validation, so none of its rows was published."""


class VariableExportFailed(RuntimeError):
    """An export failed on the named variable, or in a pass shared by several variables."""

    def __init__(self, variable: str, *other_variables: str):
        suffix = (
            f", which is computed with {', '.join(map(repr, other_variables))}"
            if other_variables
            else ""
        )
        super().__init__(f"The export stopped at variable {variable!r}{suffix}.")
        self.variable = variable
        self.variables = (variable, *other_variables)


@contextmanager
def computing(*variables: str) -> Iterator[None]:
    """Wrap any exception from the block in a :class:`VariableExportFailed` for these variables."""
    try:
        yield
    except Exception as error:
        raise VariableExportFailed(*variables) from error
