"""Tests for rate document validation. The documents and their violations are synthetic."""

import copy
import json
import re
from functools import reduce
from operator import getitem

from ratebook.operators.document_rules import validate_documents
from ratebook.queries.documents import validate_document_schema
from ratebook.sources.documents import read_document_bodies
from tests.compare import sort_rows, collect_sorted_rows, run_sql
from tests.samples import document, make_input_df, group, npi, price, record, segment

VALID_DOCUMENT = json.loads(
    document(
        segment(
            records=5,
            bundled_codes=[{"billing_code_type": "RC", "billing_code": "0450"}],
            unknown={"name": 1},
        ),
        segment(
            name="[looks nested]",
            negotiated_rates=[
                record(
                    price("12.50"), provider_groups=None, provider_references=["1.1"]
                )
            ],
        ),
        provider_references=[
            {"provider_group_id": 1.1, "provider_groups": [group(9000000001, 0)]},
            {"provider_group_id": "1.10", "location": "https://files.example/group"},
        ],
    )
)
RECORD_PATH = "$.in_network[0].negotiated_rates[3]"
PRICE_PATH = f"{RECORD_PATH}.negotiated_prices[0]"

# (JSON path, value to inject, expected violations). A violation's path defaults to the injection path.
VIOLATION_CASES = [
    ("$.version", None, [("missing_field", None)]),
    ("$.last_updated_on", "2025-02-30", [("bad_date", "2025-02-30")]),
    ("$.plan_market_type", "retail", [("value_not_allowed", "retail")]),
    ("$.in_network[0]", None, [("wrong_type", "null")]),
    ("$.in_network[0].name", " ", [("blank_text", " ")]),
    ("$.in_network[0].name", ["x"], [("wrong_type", '["x"]')]),
    ("$.in_network[0].negotiated_rates", {}, [("wrong_type", "{}")]),
    (
        "$.in_network[0].bundled_codes[0].billing_code_type",
        "cpt",
        [("value_not_allowed", "cpt")],
    ),
    (f"{RECORD_PATH}.negotiated_prices", [], [("empty_list", None)]),
    (f"{RECORD_PATH}.provider_groups", [], [("no_providers", None, RECORD_PATH)]),
    (
        f"{RECORD_PATH}.provider_groups[0].npi[0]",
        npi(1)[:-1],
        [("bad_npi", npi(1)[:-1])],
    ),
    (f"{RECORD_PATH}.provider_groups[0].tin.type", None, [("missing_field", None)]),
    (f"{PRICE_PATH}.negotiated_rate", -1.5, [("bad_amount", "-1.5")]),
    (f"{PRICE_PATH}.negotiated_rate", "NaN", [("bad_amount", "NaN")]),
    (f"{PRICE_PATH}.service_code", None, [("no_place_of_service", None, PRICE_PATH)]),
    (f"{PRICE_PATH}.service_code[0]", "2", [("bad_service_code", "2")]),
    (
        "$.in_network[1].negotiated_rates[0].provider_references[0]",
        "1.100",
        [("unknown_group_id", "1.100")],
    ),
    ("$.provider_references[1].location", "nowhere", [("bad_url", "nowhere")]),
    (
        "$.provider_references[1].provider_group_id",
        "1.1",
        [
            ("repeated_group_id", "1.1"),
            ("repeated_group_id", "1.1", "$.provider_references[0].provider_group_id"),
        ],
    ),
]


def parse_json_path(path: str) -> list[str | int]:
    return [key or int(index) for key, index in re.findall(r"\.(\w+)|\[(\d+)\]", path)]


def test_each_violation_is_reported_once_at_its_json_path(spark):
    bodies = {"valid": json.dumps(VALID_DOCUMENT)}
    expected = []
    for i, (path, value, violations) in enumerate(VIOLATION_CASES):
        invalid_document = copy.deepcopy(VALID_DOCUMENT)
        *parent_keys, leaf_key = parse_json_path(path)
        reduce(getitem, parent_keys, invalid_document)[leaf_key] = value
        bodies[str(i)] = json.dumps(invalid_document)
        expected += [
            (str(i), [*override, path][0], violation, found)
            for violation, found, *override in violations
        ]
    files_df = make_input_df(
        spark,
        "rate_files",
        [{"data_file": name, "body": body} for name, body in bodies.items()],
    )
    assert collect_sorted_rows(
        validate_documents(read_document_bodies(files_df, chunk_size=2))
    ) == sort_rows(expected)


def test_reported_json_paths_resolve_to_reported_values(spark, tables):
    bodies = dict(
        zip(
            *run_sql(tables, "SELECT data_file, body FROM rate_files")
            .to_pydict()
            .values()
        )
    )
    parsed, unreadable = {}, set()
    for name, body in bodies.items():
        try:
            parsed[name] = json.loads(body, parse_int=str, parse_float=str)
            iter(parsed[name]["in_network"])
        except (ValueError, KeyError, TypeError):
            unreadable.add(name)

    violations = validate_document_schema(spark, tables).collect()
    assert {
        row.data_file for row in violations if row.violation == "unreadable_document"
    } == unreadable
    for row in violations:
        if row.data_file not in unreadable:
            *parent_keys, leaf_key = parse_json_path(row.json_path)
            parent = reduce(getitem, parent_keys, parsed[row.data_file])
            if row.violation == "missing_field":
                assert parent.get(leaf_key) is None
            elif row.found is not None:
                is_json = row.violation == "wrong_type" or isinstance(
                    parent[leaf_key], bool
                )
                assert parent[leaf_key] == (
                    json.loads(row.found) if is_json else row.found
                )


def test_duplicate_json_key_is_validated_using_last_value(spark):
    body = document(segment()).replace(
        '"negotiated_rate": 1.0', '"negotiated_rate": 1.0, "negotiated_rate": -2.50'
    )
    violations_df = validate_documents(
        read_document_bodies(
            make_input_df(spark, "rate_files", [{"data_file": "a.json", "body": body}])
        )
    )
    assert collect_sorted_rows(violations_df, "violation", "found") == [
        ("bad_amount", "-2.50")
    ]
