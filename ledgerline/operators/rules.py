"""Field rules: which fields to keep, hash, drop or require.

A rule set maps ``$.fieldName`` selectors to one of four actions.  Rule sets
are validated when a plan is built, before any data is read: an unknown
action or a selector that is not a single top-level name raises
``RuleError``.  Field names are matched case-sensitively.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The four actions a rule may name.
VALID_ACTIONS = ("keep", "hash", "drop", "partition-key")
# A selector is "$." followed by one top-level field name.
SELECTOR_PATTERN = r"^\$\.[A-Za-z0-9_]+$"


class RuleError(ValueError):
    """A rule set names an unknown action or an unsupported selector."""


@dataclass(frozen=True)
class FieldRule:
    position: int
    selector: str
    action: str

    @property
    def field(self) -> str:
        return self.selector[2:]


@dataclass(frozen=True)
class RuleSet:
    name: str
    rules: tuple[FieldRule, ...]

    def _final_actions(self) -> dict[str, str]:
        # hash and drop rewrite the output; the last of them for a field wins.
        final: dict[str, str] = {}
        for rule in self.rules:
            if rule.action in ("hash", "drop"):
                final[rule.field] = rule.action
        return final

    @property
    def hashed_fields(self) -> list[str]:
        return [f for f, a in self._final_actions().items() if a == "hash"]

    @property
    def dropped_fields(self) -> list[str]:
        return [f for f, a in self._final_actions().items() if a == "drop"]

    @property
    def required_fields(self) -> list[str]:
        seen: list[str] = []
        for rule in self.rules:
            if rule.action == "partition-key" and rule.field not in seen:
                seen.append(rule.field)
        return seen

    def action_of(self, field: str) -> str:
        return self._final_actions().get(field, "keep")


def _check(name: str, rules: list[FieldRule]) -> RuleSet:
    for rule in rules:
        if rule.action not in VALID_ACTIONS:
            raise RuleError(
                f"rule {rule.position} of {name!r} ({rule.selector}) asks for {rule.action!r}; "
                f"change it to one of: {', '.join(VALID_ACTIONS)}"
            )
    for rule in rules:
        if not isinstance(rule.selector, str) or not re.match(SELECTOR_PATTERN, rule.selector):
            raise RuleError(
                f"rule {rule.position} of {name!r} selects {rule.selector!r}; name one top-level field, as in $.accountId"
            )
    return RuleSet(name, tuple(sorted(rules, key=lambda r: r.position)))


def parse_rules_json(text: str, name: str = "rules") -> RuleSet:
    """Parse a JSON object of selector to action, in the object's order."""
    try:
        parsed = json.loads(text)
    except json.JSONDecodeError as exc:
        raise RuleError(f"rule set {name!r} is not valid JSON: {exc}") from exc
    if not isinstance(parsed, dict):
        raise RuleError(f"rule set {name!r} must be a JSON object")
    rules = [FieldRule(i + 1, sel, act) for i, (sel, act) in enumerate(parsed.items())]
    return _check(name, rules)


def load_rule_set(field_rules: DataFrame, name: str) -> RuleSet:
    """Read one named rule set from a rules table and validate it.

    A rule set is configuration, with a rule per field at most, so it is read whole.
    """
    rows = (
        field_rules.where(F.col("rule_set") == name)
        .select("position", "selector", "action")
        .distinct()
        .collect()
    )
    if not rows:
        raise RuleError(f"rule set {name!r} not found")
    return _check(name, [FieldRule(int(r.position), r.selector, r.action) for r in rows])


def rule_set_validity(field_rules: DataFrame) -> DataFrame:
    """One row per rule set: ``valid``, ``error`` (unknown_action or
    bad_selector) and ``rules``, the number of rules in the set."""
    rules = field_rules.select("rule_set", "position", "selector", "action").distinct()
    bad_action = ~F.coalesce(F.col("action").isin(*VALID_ACTIONS), F.lit(False))
    bad_selector = ~F.coalesce(F.col("selector").rlike(SELECTOR_PATTERN), F.lit(False))
    agg = rules.groupBy("rule_set").agg(
        F.max(bad_action.cast("int")).alias("_bad_action"),
        F.max(bad_selector.cast("int")).alias("_bad_selector"),
        F.count_distinct("position").alias("rules"),
    )
    error = F.when(F.col("_bad_action") == 1, F.lit("unknown_action")).when(
        F.col("_bad_selector") == 1, F.lit("bad_selector")
    )
    return agg.select(
        "rule_set",
        error.isNull().alias("valid"),
        error.alias("error"),
        F.col("rules").cast("bigint").alias("rules"),
    )
