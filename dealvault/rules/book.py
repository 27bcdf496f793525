"""Compile a rule workbook into expressions that evaluate every deal against a row in one pass.

Tagging requires no join or shuffle, and supports both batch and streaming DataFrames.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from dealvault.operators.columns import with_columns_no_codegen
from dealvault.operators.joins import collect_bounded
from dealvault.rules.conditions import OPERATORS, clean_conditions
from dealvault.rules.predicates import (
    SHARED_EXPRESSIONS,
    Condition,
    Dialect,
    build_predicate,
    text_literal,
)
from dealvault.sources.workbook import read_rules

log = logging.getLogger(__name__)

# Workbooks are maintained by hand and do not grow with the data, so they are safe to collect.
MAX_CONDITIONS = 50_000


@dataclass(frozen=True)
class RuleBook:
    """Conditions grouped by deal. Deals are sorted by name and conditions are in sheet order."""

    deals: dict[str, tuple[Condition, ...]]

    @classmethod
    def of(cls, rules_df: DataFrame) -> "RuleBook":
        """Build a rule book from a DataFrame with the ``schemas.RULE_TYPES`` schema."""
        rows = collect_bounded(
            clean_conditions(rules_df), MAX_CONDITIONS, "conditions in the workbook"
        )
        deals: dict[str, list[Condition]] = {}
        for row in sorted(rows, key=lambda row: (row.deal_name, row.seq)):
            deals.setdefault(row.deal_name, []).append(
                Condition(
                    seq=row.seq,
                    column=row.rule_column,
                    operator=row.rule_operator,
                    value=row.rule_value,
                    operands=tuple(row.operands or ()),
                    connector=row.logical_operator,
                    fault=row.fault,
                )
            )
        return cls({name: tuple(conditions) for name, conditions in deals.items()})

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, table: str = "deal_rules"
    ) -> "RuleBook":
        return cls.of(read_rules(spark, data_dir, table))

    def only(self, names: Iterable[str]) -> "RuleBook":
        """Return a rule book restricted to the given deals, ignoring unknown names."""
        selected_names = set(names)
        return RuleBook(
            {
                name: conditions
                for name, conditions in self.deals.items()
                if name in selected_names
            }
        )

    def changed_in(self, other: "RuleBook") -> list[str]:
        """Return the deals whose conditions differ in ``other``, ignoring order, duplicates and connectors."""

        def get_condition_set(book: RuleBook, name: str) -> set:
            return {
                (cond.column, cond.operator, cond.value)
                for cond in book.deals.get(name, ())
            }

        return sorted(
            name
            for name in self.deals | other.deals
            if get_condition_set(self, name) != get_condition_set(other, name)
        )

    def report_faults(self) -> None:
        for name, conditions in self.deals.items():
            for condition in conditions:
                if condition.fault:
                    log.warning(
                        "deal %r, row %d: %s", name, condition.seq, condition.fault
                    )

    def tag(self, rows: DataFrame, dialect: Dialect) -> DataFrame:
        """Return one row per input row and matching deal, with a ``deal_name`` column added."""
        tagged_df = with_rule_columns(rows, _deals=self.matching_deals(dialect))
        return tagged_df.withColumn("deal_name", explode("_deals")).drop("_deals")

    def extract(self, rows: DataFrame, deal: str, dialect: Dialect) -> DataFrame:
        """Tag rows for a single deal, using a filter that Spark can push down to the scan."""
        predicate = build_conjunction(self.deals.get(deal, ()), dialect)
        matched_df = (
            _with_shared_expressions(rows).filter(predicate).drop(*SHARED_EXPRESSIONS)
        )
        return matched_df.withColumn("deal_name", lit(deal))

    def names(self) -> Column:
        """Return the deal names as an array column."""
        return typed_array(map(text_literal, self.deals), "string")

    def matching_deals(self, dialect: Dialect) -> Column:
        """Return an ordered array of the deal names that a row matches. Use with ``with_rule_columns``."""
        # Concatenating and splitting the few matching names is faster than filtering an array of all deals.
        delimiter = next(
            char
            for char in map(chr, count(0xE000))
            if not any(char in name for name in self.deals)
        )
        name_exprs = [
            f"if({build_conjunction(conditions, dialect)}, {text_literal(name)}, NULL)"
            for name, conditions in self.deals.items()
        ]
        concat_sql = f"concat_ws({', '.join([text_literal(delimiter), text_literal(''), *name_exprs])})"
        return F.expr(
            f"slice(split({concat_sql}, {text_literal(delimiter)}), 2, {len(name_exprs)})"
        )

    def failures(self, dialect: Dialect) -> Column:
        """Return an array of ``failures_of`` results in ``names`` order. Use with ``with_rule_columns``."""
        return typed_array(
            (
                _failed_seqs_sql(conditions, dialect)
                for conditions in self.deals.values()
            ),
            "string",
        )

    def failures_of(self, deal_column: str, dialect: Dialect) -> Column:
        """Return the sequence numbers of the failed conditions of the row's deal, e.g. '1,3'.

        Empty if the row matches the deal and null if the deal is unknown. Use with ``with_rule_columns``.
        """
        when_clauses = " ".join(
            f"WHEN {text_literal(name)} THEN {_failed_seqs_sql(conditions, dialect)}"
            for name, conditions in self.deals.items()
        )
        return F.expr(
            f"CASE {deal_column} {when_clauses} END" if when_clauses else "string(NULL)"
        )


def with_rule_columns(rows: DataFrame, **rule_columns: Column) -> DataFrame:
    """Add columns built from rule predicates, which may reference ``SHARED_EXPRESSIONS``."""
    return with_columns_no_codegen(_with_shared_expressions(rows), **rule_columns).drop(
        *SHARED_EXPRESSIONS
    )


def build_conjunction(conditions: Iterable[Condition], dialect: Dialect) -> str:
    """Combine the conditions with AND into a SQL predicate, which is ``false`` if there are none."""
    conditions_by_cost = sorted(
        _applicable_conditions(conditions, dialect),
        key=lambda condition: (
            -1 if condition.fault else OPERATORS.index(condition.operator)
        ),
    )
    return (
        " AND ".join(
            dict.fromkeys(build_predicate(cond, dialect) for cond in conditions_by_cost)
        )
        or "false"
    )


def typed_array(exprs: Iterable[str], element_type: str) -> Column:
    """Build an array column from SQL expressions, using ``element_type`` if there are none."""
    elements_sql = ", ".join(exprs)
    return F.expr(
        f"array({elements_sql})"
        if elements_sql
        else f"cast(array() AS array<{element_type}>)"
    )


def _applicable_conditions(
    conditions: Iterable[Condition], dialect: Dialect
) -> list[Condition]:
    """Drop the conditions that the dialect skips. If none would remain, keep them all so they fail."""
    conditions = list(conditions)
    supported = [
        condition for condition in conditions if condition.fault != "unknown_operator"
    ]
    return supported if dialect is Dialect.BATCH and supported else conditions


def _failed_seqs_sql(conditions: Iterable[Condition], dialect: Dialect) -> str:
    seq_exprs = (
        f"if({build_predicate(cond, dialect)}, NULL, '{cond.seq}')"
        for cond in _applicable_conditions(conditions, dialect)
    )
    return f"concat_ws(',', {', '.join(seq_exprs)})"


def _with_shared_expressions(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in SHARED_EXPRESSIONS.items())
    )
