"""Pseudonymization: apply a rule set to typed rows or to open JSON objects.

``hash`` replaces a value with the keyed HMAC-SHA256 of its text form,
``drop`` removes the field, ``keep`` passes it through, and
``partition-key`` keeps it but fails the record when it is null or absent.
Typed rows have a fixed schema and stay inside generated code; open JSON
objects (``map<string,variant>``) keep unknown and nested fields with their
JSON types and tell a JSON null apart from an absent key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.hmac import hmac_sha256_hex
from ledgerline.functions.jsontext import is_json_null, variant_text_form
from ledgerline.operators.rules import RuleSet


def pseudonymize_typed(df: DataFrame, rules: RuleSet, key: str, failed_col: str = "failed_field") -> DataFrame:
    """Apply ``rules`` to the columns of ``df`` and add ``failed_col``.

    Columns keep their order; dropped ones disappear.  A selector that names
    no column (names compare case-sensitively) does nothing.  Hashed columns
    become lowercase hex strings; nulls stay null.  ``failed_col`` names the
    first partition-key field, in rule order, whose value is null.
    """
    present = set(df.columns)
    out: list[Column] = []
    for name in df.columns:
        action = rules.action_of(name)
        if action == "drop":
            continue
        if action == "hash":
            out.append(hmac_sha256_hex(F.col(name).cast("string"), key).alias(name))
        else:
            out.append(F.col(name))
    checks = [F.when(F.col(f).isNull(), F.lit(f)) for f in rules.required_fields if f in present]
    failed = F.coalesce(*checks) if checks else F.lit(None).cast("string")
    return df.select(*out, failed.alias(failed_col))


def failed_required_field(obj: Column, rules: RuleSet) -> Column:
    """First partition-key field, in rule order, absent from or null in ``obj``."""
    checks = []
    for f in rules.required_fields:
        value = F.try_element_at(obj, F.lit(f))
        checks.append(F.when(value.isNull() | is_json_null(value), F.lit(f)))
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def pseudonymize_object(obj: Column, rules: RuleSet, key: str) -> Column:
    """Apply ``rules`` to a ``map<string,variant>`` JSON object.

    Hashed fields that are null or absent lose their key; dropped fields are
    removed; everything else keeps its JSON value and type.
    """
    removed = set(rules.hashed_fields) | set(rules.dropped_fields)
    kept = obj
    if removed:
        names = F.array(*[F.lit(n) for n in sorted(removed)])
        kept = F.map_filter(obj, lambda k, v: ~F.array_contains(names, k))
    hashed = rules.hashed_fields
    if not hashed:
        return kept
    digests = []
    for f in hashed:
        value = F.try_element_at(obj, F.lit(f))
        digest = F.when(value.isNotNull() & ~is_json_null(value), hmac_sha256_hex(variant_text_form(value), key))
        digests.append(digest.cast("variant"))
    pairs = F.map_from_arrays(F.array(*[F.lit(f) for f in hashed]), F.array(*digests))
    return F.map_concat(kept, F.map_filter(pairs, lambda k, v: v.isNotNull()))
