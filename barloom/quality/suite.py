"""Declarative suites of data quality checks, run together and evaluated by severity and failure thresholds."""

from __future__ import annotations

import logging
import operator
import re
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from importlib import resources
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barloom.functions.text import slugify_name
from barloom.operators.generate import literal_table
from barloom.plans.audits import close_jumps
from barloom.quality import checks, rules
from barloom.session import run_concurrently
from barloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Registries of the check kinds available to suites.
ROW_RULES: dict[str, Callable[..., Column]] = {
    "not_null": rules.is_null,
    "accepted_range": rules.out_of_range,
    "not_empty_string": rules.is_empty_string,
    "expression_is_true": rules.is_false,
    "columns_equal": rules.differs,
}
TABLE_CHECKS: dict[str, Callable[..., DataFrame]] = {
    "unique": checks.unique,
    "unique_combination": checks.unique_combination,
    "accepted_values": checks.accepted_values,
    "not_accepted_values": checks.not_accepted_values,
    "not_null_proportion": checks.not_null_proportion,
    "at_least_one": checks.at_least_one,
    "not_constant": checks.not_constant,
    "relationships": checks.relationships,
    "cardinality_equality": checks.cardinality_equality,
    "equality": checks.equality,
    "equal_rowcount": checks.equal_rowcount,
    "fewer_rows_than": checks.fewer_rows_than,
    "recency": checks.recency,
    "sequential_values": checks.sequential_values,
    "exclusive_ranges": checks.exclusive_ranges,
    "column_set": checks.column_set,
    "close_jump": close_jumps,
}

# Failure count expressions for the check kinds that don't use count(*).
FAILURE_COUNTS = {
    "equality": "count(*) + abs(count_if(which_diff = 'a_minus_b') - count_if(which_diff = 'b_minus_a'))",
    "equal_rowcount": "sum(diff_count)",
    "fewer_rows_than": "sum(row_count_delta)",
}

COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}

# Warehouse layer that stores failing rows, one table per check.
FAILURES_LAYER = "failures"

BUNDLED_SUITES = ("models", "raw")

REPORT_SCHEMA = "name string, relation string, kind string, column string, n_failures bigint, status string, error string"


def _meets_threshold(count: int, threshold: str) -> bool:
    parsed = re.fullmatch(r"\s*(!=|<=|>=|[=<>])\s*(\d+)\s*", threshold)
    if not parsed:
        raise ValueError(f"{threshold!r} is no threshold like '> 10'")
    return COMPARISONS[parsed[1]](count, int(parsed[2]))


@dataclass(frozen=True)
class Check:
    """Configuration for a single data quality check.

    Attributes:
        relation: Name of the table to check.
        kind: A key of ``ROW_RULES`` or ``TABLE_CHECKS``.
        arguments: Keyword arguments for the check function. ``other`` is the name of a second table.
        name: Check name. By default, derived from the relation, kind and column.
        where: SQL filter applied before the check.
        severity: 'error' or 'warn'. With 'warn', the failure count never produces an error status.
        warn_if: Failure count threshold that triggers a warning.
        error_if: Failure count threshold that triggers an error.
        failure_count: SQL aggregate over the check's output that overrides the default failure count.
    """

    relation: str
    kind: str
    arguments: Mapping[str, Any] = field(default_factory=dict)
    name: str = ""
    where: str = "true"
    severity: str = "error"
    warn_if: str = "!= 0"
    error_if: str = "!= 0"
    failure_count: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in ROW_RULES | TABLE_CHECKS:
            raise ValueError(f"unknown kind of check {self.kind!r}")
        if self.severity not in ("error", "warn"):
            raise ValueError(
                f"severity must be 'error' or 'warn', not {self.severity!r}"
            )
        for threshold in (self.warn_if, self.error_if):
            _meets_threshold(0, threshold)
        if not self.name:
            parts = filter(None, (*self.relation.split("."), self.kind, self.column))
            object.__setattr__(self, "name", slugify_name("_".join(parts)))

    @property
    def relations(self) -> list[str]:
        """The names of the tables that the check reads."""
        return [name for name in (self.relation, self.arguments.get("other")) if name]

    @property
    def column(self) -> str | None:
        """The checked column, if there is exactly one."""
        column = self.arguments.get("column")
        return column if isinstance(column, str) else None

    def status(self, n_failures: int) -> str:
        """Return 'error', 'warn' or 'pass' for the given failure count."""
        if self.severity == "error" and _meets_threshold(n_failures, self.error_if):
            return "error"
        return "warn" if _meets_threshold(n_failures, self.warn_if) else "pass"

    def rule(self) -> Column:
        """Return the predicate that matches failing rows. Only valid for row-level rules."""
        return F.expr(self.where) & ROW_RULES[self.kind](**self.arguments)

    def findings(self, relations: Mapping[str, DataFrame]) -> DataFrame:
        """Apply the check and return its output rows."""
        df = relations[self.relation]
        if self.kind in ROW_RULES:
            return df.filter(self.rule())
        arguments = {
            key: relations[value] if key == "other" else value
            for key, value in self.arguments.items()
        }
        return TABLE_CHECKS[self.kind](df.filter(self.where), **arguments)


@dataclass(frozen=True)
class CheckResult:
    """A check's failure count, or the exception raised while running it."""

    check: Check
    n_failures: int | None
    error: Exception | None = None

    @property
    def status(self) -> str:
        """'pass', 'warn' or 'error'. A check that raised an exception is an error regardless of severity."""
        return "error" if self.error else self.check.status(self.n_failures)


@dataclass(frozen=True)
class SuiteReport:
    """The results of a suite, in the order its checks were declared."""

    results: Sequence[CheckResult]

    @property
    def errors(self) -> list[str]:
        """The names of the checks with status 'error'."""
        return [
            result.check.name for result in self.results if result.status == "error"
        ]

    @property
    def failed(self) -> bool:
        """Whether any check has status 'error'. Warnings don't fail the suite."""
        return bool(self.errors)

    def records(self) -> list[dict[str, Any]]:
        """Return one dict per check result."""
        return [
            {
                **{
                    key: getattr(result.check, key)
                    for key in ("name", "relation", "kind", "column")
                },
                "n_failures": result.n_failures,
                "status": result.status,
                "error": result.error and repr(result.error),
            }
            for result in self.results
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return :meth:`records` as a DataFrame."""
        return literal_table(spark, self.records(), REPORT_SCHEMA)


def parse_suite(toml_text: str) -> list[Check]:
    """Parse a TOML document whose ``checks`` array holds tables with the fields of :class:`Check`."""
    return [Check(**entry) for entry in tomllib.loads(toml_text)["checks"]]


def load_bundled_suite(name: str) -> list[Check]:
    """Load one of the ``BUNDLED_SUITES`` shipped with the package."""
    return parse_suite(
        resources.files(__package__)
        .joinpath(f"{name}.toml")
        .read_text(encoding="utf-8")
    )


def run_checks(
    relations: Mapping[str, DataFrame],
    suite: Sequence[Check],
    keep_failures_in: Warehouse | None = None,
) -> SuiteReport:
    """Run all checks concurrently. A check that fails or raises does not stop the others.

    Row-level rules on the same table share one scan. With ``keep_failures_in``, each check instead writes
    its output to the table ``failures.<name>``, and its failures are counted during the write.
    """
    if not suite:
        return SuiteReport([])
    names = [check.name for check in suite]
    if duplicate_names := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(
            f"several checks are called {duplicate_names}; give them names of their own"
        )

    groups: dict[tuple[str, str], list[Check]] = {}
    for check in suite:
        shares_scan = (
            check.kind in ROW_RULES and not check.failure_count and not keep_failures_in
        )
        groups.setdefault(
            (check.relation, "" if shares_scan else check.name), []
        ).append(check)
    spark = next(iter(relations.values())).sparkSession
    group_results = run_concurrently(
        spark,
        *(
            partial(_run_check_group, relations, group, keep_failures_in)
            for group in groups.values()
        ),
    )

    results_by_name = {
        result.check.name: result for results in group_results for result in results
    }
    for name in names:
        result = results_by_name[name]
        level = logging.INFO if result.status == "pass" else logging.WARNING
        log.log(
            level,
            "check %s: %s (%s)",
            name,
            result.status,
            result.error or f"{result.n_failures} failures",
        )
    return SuiteReport([results_by_name[name] for name in names])


def _run_check_group(
    relations: Mapping[str, DataFrame],
    group: Sequence[Check],
    warehouse: Warehouse | None,
) -> list[CheckResult]:
    try:
        if len(group) == 1:
            counts = [_count_failures(relations, group[0], warehouse)]
        else:
            counts = (
                relations[group[0].relation]
                .agg(*(F.count_if(check.rule()) for check in group))
                .first()
            )
    except Exception as error:
        if len(group) == 1:
            return [CheckResult(group[0], None, error)]
        # Retry each check individually so that only the one that raised reports the error.
        return [
            result
            for check in group
            for result in _run_check_group(relations, [check], warehouse)
        ]
    return [CheckResult(check, int(count or 0)) for check, count in zip(group, counts)]


def _count_failures(
    relations: Mapping[str, DataFrame], check: Check, warehouse: Warehouse | None
) -> int | None:
    findings_df = check.findings(relations)
    count_expr = F.expr(
        check.failure_count or FAILURE_COUNTS.get(check.kind, "count(*)")
    ).alias("n_failures")
    if warehouse is None:
        return findings_df.agg(count_expr).first()[0]
    observation = Observation()
    warehouse.table(f"{FAILURES_LAYER}.{check.name}").replace(
        findings_df.observe(observation, count_expr)
    )
    return observation.get["n_failures"]
