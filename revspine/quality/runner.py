"""Run a suite of data quality checks and handle failures.

A suite runs as a few concurrent scans, with each relation read in one of them. That scan counts
total rows, invalid rows and the values of every key column, for both the relation and the relations
it references. As a result, adding a check rarely adds a read, and no check needs a row-level join.
"""

import logging
import operator
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspine.concurrency import map_concurrently
from revspine.models.model import Relations
from revspine.operators.frames import from_rows, union_all
from revspine.quality.checks import (
    AcceptedValues,
    Check,
    KeyCheck,
    MonthlyGrain,
    RowCheck,
)
from revspine.quality.suites import Suite
from revspine.sinks.tables import SnapshotTable

logger = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "model string, check_name string, column_name string, failures long, passed boolean"
)


class DataQualityError(Exception):
    """Raised when checks fail in strict mode."""


class CheckResult(NamedTuple):
    """The result of one check."""

    model: str
    check_name: str
    column_name: str | None
    failures: int
    passed: bool


class SuiteResult(NamedTuple):
    """A suite's check results in declaration order, and the row count of each checked relation."""

    outcomes: list[CheckResult]
    row_counts: dict[str, int]


class _CheckEntry(NamedTuple):
    number: int
    model: str
    check: Check


# The result of a scan: failure counts keyed by check number, and row counts keyed by relation name.
_Counts = Counter[int | str]

# A partial result for one of those counts: either a count to sum or a value to count distinctly.
_FINDING_SCHEMA = "struct<key: string, count: long, value: string>"


def run_checks(relations: Relations, suite: Suite) -> SuiteResult:
    """Run all checks in a suite."""
    model_checks = (
        (model, check) for model, checks in suite.items() for check in checks
    )
    entries = [_CheckEntry(number, *pair) for number, pair in enumerate(model_checks)]
    if not entries:
        return SuiteResult([], {})
    spark = relations[entries[0].model].sparkSession
    counts = reduce(
        operator.or_,
        map_concurrently(
            spark, lambda scan: scan(), _plan_scans(relations, entries)
        ).values(),
    )
    results = [
        CheckResult(model, check.name, check.column, counts[n], counts[n] == 0)
        for n, model, check in entries
    ]
    return SuiteResult(results, {entry.model: counts[entry.model] for entry in entries})


def get_check_results(relations: Relations, suite: Suite) -> list[CheckResult]:
    """Call :func:`run_checks` and return only the check results."""
    return run_checks(relations, suite).outcomes


def enforce_checks(results: Sequence[CheckResult], strict: bool = False) -> None:
    """Log a warning for each failed check and, if ``strict``, raise :class:`DataQualityError`."""
    failure_messages = [
        f"{result.model}: {result.check_name}({result.column_name or ''}) has {result.failures} failure(s)"
        for result in results
        if not result.passed
    ]
    for message in failure_messages:
        logger.warning(message)
    if strict and failure_messages:
        raise DataQualityError("; ".join(failure_messages))


def run_suite(
    relations: Relations,
    suite: Suite,
    report_table: SnapshotTable,
    strict: bool = False,
) -> DataFrame:
    """Run a suite and write its report before warning or raising, so failures are always recorded."""
    results = get_check_results(relations, suite)
    report = report_table.replace(
        from_rows(report_table.spark, results, REPORT_SCHEMA).hint("rebalance")
    )
    enforce_checks(results, strict)
    return report


def _plan_scans(
    relations: Relations, entries: Sequence[_CheckEntry]
) -> Iterator[Callable[[], _Counts]]:
    grain_entries = {
        entry.model: entry for entry in entries if isinstance(entry.check, MonthlyGrain)
    }
    for model, grain in grain_entries.items():
        row_entries = [
            entry
            for entry in entries
            if entry.model == model and isinstance(entry.check, RowCheck)
        ]
        yield partial(_count_by_year, relations[model], grain, row_entries)
        entries = [entry for entry in entries if entry not in (grain, *row_entries)]

    # Relations linked by foreign keys, directly or transitively, form a connected component and share a scan.
    components: dict[str, frozenset[str]] = {}
    for entry in entries:
        names = (
            entry.model,
            *(entry.check.parents if isinstance(entry.check, KeyCheck) else ()),
        )
        component = frozenset(names).union(
            *(components.get(name, ()) for name in names)
        )
        components |= dict.fromkeys(component, component)
        if not isinstance(entry.check, KeyCheck | RowCheck):
            yield partial(_count_violations, relations, entry)
    for component in set(components.values()):
        members = {name: relations[name] for name in sorted(component)}
        yield partial(
            _count_in_shared_scan,
            members,
            [entry for entry in entries if entry.model in component],
        )


def _count_violations(relations: Relations, entry: _CheckEntry) -> _Counts:
    return Counter(
        {
            entry.number: entry.check.violations(
                relations[entry.model], relations
            ).count()
        }
    )


def _count_by_year(
    rows: DataFrame, grain: _CheckEntry, riders: Sequence[_CheckEntry]
) -> _Counts:
    """Run the grain check and row checks (``riders``) in one scan, as account-month rows are expensive to compute."""
    aggs = {grain.model: F.count("*")} | {
        entry.number: F.count_if(entry.check.is_broken()) for entry in riders
    }
    yearly_counts = grain.check.by_year(
        rows, *(agg.alias(f"tally_{index}") for index, agg in enumerate(aggs.values()))
    )
    totals = yearly_counts.agg(
        F.sum("repeats"), *(F.sum(f"tally_{index}") for index in range(len(aggs)))
    ).first()
    counts = Counter(
        {key: total or 0 for key, total in zip((grain.number, *aggs), totals)}
    )
    for number, _, check in riders:
        if counts[number] and isinstance(check, AcceptedValues):
            counts[number] = check.violations(rows).count()
    return counts


def _count_in_shared_scan(
    relations: dict[str, DataFrame], entries: Sequence[_CheckEntry]
) -> _Counts:
    """Count each relation's rows by every key column and by failed row checks, using grouping sets in one scan."""
    key_entries = [entry for entry in entries if isinstance(entry.check, KeyCheck)]
    dfs = []
    for index, (name, df) in enumerate(relations.items()):
        key_columns = {
            check.column
            for _, model, check in key_entries
            if name in (model, *check.parents)
        }
        findings = _row_findings(
            [
                entry
                for entry in entries
                if entry.model == name and isinstance(entry.check, RowCheck)
            ]
        )
        dfs.append(
            df.select(
                *sorted(key_columns),
                findings.alias("_faults"),
                F.lit(index).alias("_relation"),
            )
        )
    combined = union_all(dfs)
    columns = combined.drop("_relation").columns
    grouped = combined.groupingSets([[column] for column in columns], *columns).agg(
        *(
            F.count_if(F.col("_relation") == index).alias(name)
            for index, name in enumerate(relations)
        ),
        (F.grouping("_faults") == 0).alias("_by_faults"),
    )

    # A key column is null outside its own grouping set, and a null key never fails a key check.
    failures = {number: check.failures(model) for number, model, check in key_entries}
    row_counts = {name: F.when(F.col("_by_faults"), F.col(name)) for name in relations}
    count_findings = (
        _build_finding(key, count) for key, count in (failures | row_counts).items()
    )
    group_size = reduce(operator.add, map(F.col, relations))
    row_findings = F.transform(
        "_faults",
        lambda finding: finding.withField("count", finding["count"] * group_size),
    )
    totals = (
        grouped.filter(
            reduce(
                operator.or_,
                (count > 0 for count in failures.values()),
                F.col("_by_faults"),
            )
        )
        .select(
            F.inline(
                F.concat(F.array(*count_findings), F.coalesce(row_findings, F.array()))
            )
        )
        .filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.zeroifnull(F.sum("count")) + F.count_distinct("value"))
    )
    return Counter(
        {
            key if key in relations else int(key): total
            for key, total in totals.collect()
        }
    )


def _row_findings(entries: Sequence[_CheckEntry]) -> Column:
    """Return a finding for each check a row fails, or null for a valid row so that all valid rows form one group."""
    findings = [F.lit(None).cast(_FINDING_SCHEMA)]
    for number, _, check in entries:
        by_value = isinstance(check, AcceptedValues)
        finding = (
            _build_finding(number, F.lit(0), F.col(check.column))
            if by_value
            else _build_finding(number, F.lit(1))
        )
        findings.append(F.when(check.is_broken(), finding))
    is_invalid = reduce(
        operator.or_, (entry.check.is_broken() for entry in entries), F.lit(False)
    )
    return F.when(is_invalid, F.array(*findings))


def _build_finding(
    key: int | str, count: Column, value: Column | None = None
) -> Column:
    return F.struct(F.lit(str(key)), count, F.lit(value)).cast(_FINDING_SCHEMA)
