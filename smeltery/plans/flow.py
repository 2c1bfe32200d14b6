"""Declare tables as functions of other tables, and validate the definitions without reading data.

A view function receives a `read` callback and uses it to load its inputs by name. Dependencies are
inferred solely from those calls:

    @materialized_view(comment="Events with obvious junk removed")
    def clean_events(read):
        return clean(read("raw_events"))
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from smeltery.storage import Database
from smeltery.storage.catalog import validate_name

TableReader = Callable[[str], DataFrame]
ViewDefinition = Callable[[TableReader], DataFrame]


@dataclass(frozen=True)
class View:
    """A materialized view: a named query whose stored result changes only on refresh."""

    name: str
    define: ViewDefinition
    comment: str | None = None


def materialized_view(comment: str | None = None) -> Callable[[ViewDefinition], View]:
    """Return a decorator that turns a function into a `View` with the same name."""
    return lambda func: View(func.__name__, func, comment)


@dataclass(frozen=True)
class Flow:
    """Views that are refreshed together, and the external `sources` they may read.

    Views can be listed in any order. Names must be lowercase. A name that is neither a view nor a
    source resolves to a table in the run's database.
    """

    views: Sequence[View]
    sources: Mapping[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        names = [*(view.name for view in self.views), *self.sources]
        for name in names:
            if name != validate_name(name) or names.count(name) > 1:
                raise ValueError(
                    f"{name!r} must be in lower case and declared only once"
                )

    def with_view(self, view: View) -> Flow:
        """Return a copy of this flow with `view` added, replacing any view with the same name."""
        return replace(
            self, views=[*(v for v in self.views if v.name != view.name), view]
        )


@dataclass(frozen=True)
class Step:
    """A view that passed the dry run, with its input names and output schema."""

    view: View
    inputs: tuple[str, ...]
    schema: StructType


class InvalidFlowError(ValueError):
    """Raised when a view can't be built. `unresolved` is the offending table or column, if any."""

    def __init__(self, view: str, unresolved: str | None, reason: str):
        super().__init__(f"view {view} is invalid: {reason}")
        self.view = view
        self.unresolved = unresolved


def dry_run(flow: Flow, database: Database) -> list[Step]:
    """Validate every view with Spark's analyzer and return the views in topological order.

    No rows are read or written. Each view is checked against the new definitions of its inputs,
    since their stored tables may be missing or stale. Data-dependent errors are not detected.
    """
    views_by_name = {view.name: view for view in flow.views}
    analyzed_dfs = dict(flow.sources)
    validated_views = []

    def analyze(name: str, dependency_path: tuple[str, ...]) -> DataFrame:
        if name in analyzed_dfs:
            return analyzed_dfs[name]
        if name not in views_by_name:
            return database.read(name)
        if name in dependency_path:
            cycle = " reads ".join(
                [*dependency_path[dependency_path.index(name) :], name]
            )
            raise InvalidFlowError(dependency_path[-1], name, cycle)
        inputs = []

        def read(table_name: str) -> DataFrame:
            inputs.append(table_name.lower())
            return analyze(table_name.lower(), (*dependency_path, name))

        try:
            analyzed_dfs[name] = views_by_name[name].define(read)
            validated_views.append(
                Step(
                    views_by_name[name],
                    tuple(dict.fromkeys(inputs)),
                    analyzed_dfs[name].schema,
                )
            )
        except AnalysisException as error:
            raise InvalidFlowError(
                name, _get_unresolved_name(error), error.getMessage()
            ) from error
        return analyzed_dfs[name]

    for name in views_by_name:
        analyze(name, ())
    return validated_views


def _get_unresolved_name(error: AnalysisException) -> str | None:
    """Return the unqualified name of the table or column that Spark couldn't resolve."""
    message_params = error.getMessageParameters() or {}
    quoted_name = message_params.get("relationName") or message_params.get("objectName")
    return quoted_name and quoted_name.rpartition("`.`")[2].strip("`")
