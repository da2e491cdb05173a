"""Validate rate documents against the in-network rate disclosure format.

The format is declared as nested rules that compile to one SQL expression per fragment type, so
each fragment is parsed once and validated in the JVM. Unknown keys are allowed, and numbers may
be quoted or unquoted.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, isnotnull, isnull, lit, udf

from ratebook.frames import union_by_name, with_column_evaluated_once
from ratebook.functions.amounts import NUMBER_PATTERN
from ratebook.functions.dates import iso_date_sql
from ratebook.functions.json_text import as_variant
from ratebook.scratch import materialize
from ratebook.sources.catalog import quoted
from ratebook.sources.documents import Documents
from ratebook.sources.json_pieces import CHILD_ARRAYS, without_repeated_keys

# Allowed values for the disclosure format's enum fields.
ARRANGEMENTS = ("ffs", "bundle", "capitation")
BILLING_CLASSES = ("professional", "institutional", "both")
NEGOTIATED_TYPES = ("negotiated", "derived", "fee schedule", "percentage", "per diem")
TIN_TYPES = ("ein", "npi")
PLAN_ID_TYPES = ("ein", "hios", "EIN", "HIOS")
PLAN_MARKET_TYPES = ("group", "individual")
CODE_TYPES = tuple(
    "AP-DRG APC APR-DRG APS-DRG CDT CPT CSTM-ALL EAPG HCPCS HIPPS ICD LOCAL MS-DRG NDC R-DRG RC S-DRG".split()
)

# Internal markers, not violations. They record where group ids occur for document-level checks.
_USES_GROUP = "uses_group"
_DEFINES_GROUP = "defines_group"


@dataclass(frozen=True)
class Scalar:
    """Rule for a string, number or boolean. Reports `violation` unless the value's `text` satisfies `condition`."""

    condition: str = "true"
    violation: str = ""

    def findings_sql(self, value: str, path: str) -> str:
        """Build SQL that returns an array of findings for the variant `value` at the JSON path `path`."""
        is_nested = f"ascii(text) IN (ascii('['), ascii('{{')) AND schema_of_variant({value}) <> 'STRING'"
        checks = f"""CASE WHEN text IS NULL OR {is_nested} THEN {_wrong_type_sql(value, path)}
                          WHEN {self.condition} THEN array() ELSE {_violation_sql(path, self.violation, "text")} END"""
        return _let_sql("text", f"try_variant_get({value}, '$', 'string')", checks)


@dataclass(frozen=True)
class ArrayRule:
    """Rule for an array whose elements must all satisfy the `element` rule."""

    element: "Scalar | Object"
    may_be_empty: bool = True

    def findings_sql(self, value: str, path: str, index_offset: str = "0") -> str:
        """See `Scalar.findings_sql`. For a chunk, `index_offset` is its start index in the full array."""
        item = f"item_{path.count('[')}"
        index = f"index_{path.count('[')}"
        element_sql = self.element.findings_sql(
            item, f"{path} || '[' || ({index_offset} + {index}) || ']'"
        )
        empty_sql = (
            "array()" if self.may_be_empty else _violation_sql(path, "empty_list")
        )
        checks = f"""CASE WHEN items IS NULL THEN {_wrong_type_sql(value, path)} WHEN size(items) = 0 THEN {empty_sql}
                          ELSE flatten(transform(items, ({item}, {index}) -> {element_sql})) END"""
        return _let_sql(
            "items", f"try_variant_get({value}, '$', 'array<variant>')", checks
        )


@dataclass(frozen=True)
class ObjectRule:
    """Rule for an object. `conditions` maps violations to SQL constraints that reference fields as `{name}`."""

    required: Mapping[str, "Scalar | Array | Object"]
    optional: Mapping[str, "Scalar | Array | Object"] = field(default_factory=dict)
    conditions: Mapping[str, str] = field(default_factory=dict)

    def findings_sql(self, value: str, path: str) -> str:
        """See `Scalar.findings_sql`. Null fields are treated as missing."""
        struct_alias = f"object_{path.count('.')}"
        rules = {**self.required, **self.optional}
        field_refs = {name: f"{struct_alias}.{name}" for name in rules}
        findings = [
            f"if({condition.format_map(field_refs)}, array(), {_violation_sql(path, violation)})"
            for violation, condition in self.conditions.items()
        ]
        for name, field_ref in field_refs.items():
            field_path = f"{path} || '.{name}'"
            missing_sql = (
                _violation_sql(field_path, "missing_field")
                if name in self.required
                else "array()"
            )
            present_sql = rules[name].findings_sql(field_ref, field_path)
            findings.append(
                f"if({field_ref} IS NULL OR is_variant_null({field_ref}), {missing_sql}, {present_sql})"
            )
        checks = f"if({struct_alias} IS NULL, {_wrong_type_sql(value, path)}, concat({', '.join(findings)}))"
        fields_ddl = ", ".join(f"{name}: variant" for name in rules)
        return _let_sql(
            struct_alias,
            f"try_variant_get({value}, '$', 'struct<{fields_ddl}>')",
            checks,
        )


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _violation_sql(path: str, violation: str, found: str = "string(NULL)") -> str:
    return f"array(named_struct('json_path', {path}, 'violation', '{violation}', 'found', {found}))"


def _wrong_type_sql(value: str, path: str) -> str:
    return _violation_sql(path, "wrong_type", f"to_json({value})")


def _enum_rule(allowed_values: tuple[str, ...]) -> Scalar:
    return Scalar(
        f"text IN ({', '.join(map(quoted, allowed_values))})", "value_not_allowed"
    )


def _non_empty_array_sql(name: str) -> str:
    return f"try_variant_get({{{name}}}, '$[0]') IS NOT NULL"


_TEXT_RULE = Scalar("trim(text) <> ''", "blank_text")
_DATE_RULE = Scalar(f"{iso_date_sql('text')} IS NOT NULL", "bad_date")
_AMOUNT_RULE = Scalar(
    f"text RLIKE r'{NUMBER_PATTERN}' AND try_cast(text AS DOUBLE) > 0", "bad_amount"
)
_SERVICE_CODE_RULE = Scalar(
    r"text RLIKE r'^(?:[0-9]{2}|CSTM-00)\z'", "bad_service_code"
)
_URL_RULE = Scalar(r"text RLIKE r'^https?://\S+\z'", "bad_url")
# The disclosure format uses 0 as the placeholder for a group without NPIs.
_NPI_RULE = Scalar(r"text RLIKE r'^(?:[0-9]{10}|0)\z'", "bad_npi")

_TIN_RULE = ObjectRule({"type": _enum_rule(TIN_TYPES), "value": _TEXT_RULE})
_PROVIDER_GROUPS_RULE = ArrayRule(
    ObjectRule({"npi": ArrayRule(_NPI_RULE, may_be_empty=False), "tin": _TIN_RULE})
)
_CONTAINED_CODES_RULE = ArrayRule(
    ObjectRule(
        {"billing_code_type": _enum_rule(CODE_TYPES), "billing_code": _TEXT_RULE}
    )
)
_IS_PROFESSIONAL_SQL = (
    "try_variant_get({billing_class}, '$', 'string') <=> 'professional'"
)
_PRICE_RULE = ObjectRule(
    required={
        "negotiated_type": _enum_rule(NEGOTIATED_TYPES),
        "negotiated_rate": _AMOUNT_RULE,
        "expiration_date": _DATE_RULE,
        "billing_class": _enum_rule(BILLING_CLASSES),
    },
    optional={
        "service_code": ArrayRule(_SERVICE_CODE_RULE),
        "billing_code_modifier": ArrayRule(_TEXT_RULE),
        "additional_information": Scalar(),
    },
    conditions={
        "no_place_of_service": f"NOT {_IS_PROFESSIONAL_SQL} OR {_non_empty_array_sql('service_code')}"
    },
)
_RATE_RECORD_RULE = ObjectRule(
    required={"negotiated_prices": ArrayRule(_PRICE_RULE, may_be_empty=False)},
    optional={
        "provider_groups": _PROVIDER_GROUPS_RULE,
        "provider_references": ArrayRule(Scalar("false", _USES_GROUP)),
    },
    conditions={
        "no_providers": f"{_non_empty_array_sql('provider_groups')} OR {_non_empty_array_sql('provider_references')}"
    },
)
SEGMENT_RULE = ObjectRule(
    required={
        "negotiation_arrangement": _enum_rule(ARRANGEMENTS),
        "name": _TEXT_RULE,
        "billing_code_type": _enum_rule(CODE_TYPES),
        "billing_code_type_version": _TEXT_RULE,
        "billing_code": _TEXT_RULE,
        "description": _TEXT_RULE,
        "negotiated_rates": ArrayRule(_RATE_RECORD_RULE),
    },
    optional={
        "bundled_codes": _CONTAINED_CODES_RULE,
        "covered_services": _CONTAINED_CODES_RULE,
    },
)
PROVIDER_REFERENCE_RULE = ObjectRule(
    required={"provider_group_id": Scalar("false", _DEFINES_GROUP)},
    optional={"provider_groups": _PROVIDER_GROUPS_RULE, "location": _URL_RULE},
    conditions={
        "no_providers": _non_empty_array_sql("provider_groups")
        + " OR string({location}) IS NOT NULL"
    },
)
# Elements of the two top-level arrays are separate fragments, validated by the two rules above.
TOP_LEVEL_RULE = ObjectRule(
    required={
        "reporting_entity_name": _TEXT_RULE,
        "reporting_entity_type": _TEXT_RULE,
        "last_updated_on": _DATE_RULE,
        "version": _TEXT_RULE,
    },
    optional={
        "plan_name": _TEXT_RULE,
        "plan_id": _TEXT_RULE,
        "plan_id_type": _enum_rule(PLAN_ID_TYPES),
        "plan_market_type": _enum_rule(PLAN_MARKET_TYPES),
        "provider_references": ArrayRule(Scalar()),
    },
)


def validate_documents(documents: Documents) -> DataFrame:
    """Return one row per violation: data_file, json_path, violation and found (the invalid value, if any).

    Structure: unreadable_document, missing_field, wrong_type, empty_list.
    Values: blank_text, value_not_allowed, bad_date, bad_amount, bad_npi, bad_service_code, bad_url.
    Consistency: no_providers, no_place_of_service, unknown_group_id, repeated_group_id.

    A chunk or reference larger than 128 MiB is reported as too_large_to_check. For chunks, try a smaller
    `chunk_size`.
    """
    segment_path = "'$.in_network[' || segment_idx || ']'"
    field_rules = {**SEGMENT_RULE.required, **SEGMENT_RULE.optional}
    chunk_cases = " ".join(
        f"WHEN '{name}' THEN "
        + field_rules[name].findings_sql(
            "piece",
            f"{segment_path} || '.{name}'",
            f"chunk_no * {documents.chunk_size}",
        )
        for name in CHILD_ARRAYS
    )
    reference_path = "'$.provider_references[' || seq_no || ']'"
    findings = materialize(
        union_by_name(
            _validate_fragments(
                documents.chunks,
                "elements",
                segment_path,
                f"CASE segment_type {chunk_cases} END",
            ),
            _validate_fragments(
                documents.segments,
                "outline",
                segment_path,
                SEGMENT_RULE.findings_sql("piece", segment_path),
            ),
            _validate_fragments(
                documents.references,
                "provider_reference",
                reference_path,
                PROVIDER_REFERENCE_RULE.findings_sql("piece", reference_path),
            ),
            _validate_fragments(
                documents.readable,
                "outline",
                "'$'",
                TOP_LEVEL_RULE.findings_sql("piece", "'$'"),
            ),
        )
    )
    unreadable = documents.files.select(
        "data_file", lit("$"), lit("unreadable_document"), "error"
    ).dropna()
    fragment_violations = findings.filter(
        ~col("violation").isin(_USES_GROUP, _DEFINES_GROUP)
    )
    return union_by_name(
        fragment_violations,
        _find_group_id_violations(findings),
        unreadable.toDF(*findings.columns),
    )


def _validate_fragments(
    fragments: DataFrame, json_column: str, path: str, findings_sql: str
) -> DataFrame:
    """Parse each fragment as a variant and return its findings.

    Fragments are valid JSON, so a parse failure means duplicate keys or, if it persists after
    deduplicating them, an oversized fragment.
    """
    parsed = with_column_evaluated_once(fragments, "piece", as_variant(json_column))
    deduplicated = parsed.filter(isnull("piece")).withColumn(
        json_column, udf(without_repeated_keys, useArrow=True)(json_column)
    )
    combined = parsed.filter(isnotnull("piece")).union(
        with_column_evaluated_once(deduplicated, "piece", as_variant(json_column))
    )
    findings = f"if(piece IS NULL, {_violation_sql(path, 'too_large_to_check')}, {findings_sql})"
    return combined.select("data_file", inline(expr(findings)))


def _find_group_id_violations(findings: DataFrame) -> DataFrame:
    """Find group ids that a document references without defining, or defines more than once."""
    references, definitions = (
        findings.filter(col("violation") == marker)
        for marker in (_USES_GROUP, _DEFINES_GROUP)
    )
    join_keys = ["data_file", "found"]
    duplicates = definitions.groupBy(*join_keys).count().filter(col("count") > 1)
    return union_by_name(
        references.join(definitions, join_keys, "left_anti").withColumn(
            "violation", lit("unknown_group_id")
        ),
        definitions.join(duplicates, join_keys, "left_semi").withColumn(
            "violation", lit("repeated_group_id")
        ),
    )
