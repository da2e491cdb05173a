"""Factories for small input tables, plus an edge-case dataset.

All payers, providers, IDs and prices are synthetic, and the malformed inputs are intentional.
"""

import gzip
import json
from datetime import datetime
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ratebook.schemas import INPUT_TABLES

JANUARY, FEBRUARY, MARCH, JUNE = (datetime(2025, month, 1) for month in (1, 2, 3, 6))


def as_arrow(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table]))


def make_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(as_arrow(table, rows), INPUT_TABLES[table])


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for table in INPUT_TABLES:
        pq.write_table(
            as_arrow(table, tables.get(table, [])), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def write_files(output_dir: Path, files: dict[str, str | bytes]) -> str:
    """Write files under `output_dir`. Text is gzipped if the name ends in `.gz`; bytes are written unchanged."""
    for name, content in files.items():
        if isinstance(content, str):
            content = (
                gzip.compress(content.encode())
                if name.endswith(".gz")
                else content.encode()
            )
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(content)
    return str(output_dir)


def npi(number: int) -> str:
    return str(9_000_000_000 + number)


def rate(
    amount: str | None = "100",
    groups: list | None = ("1.1",),
    code: str | None = "35606",
    **overrides,
) -> dict:
    return {
        "reporting_entity_type": "HEALTH_INSURANCE_PAYER",
        "reporting_entity_name": "NORTH",
        "name": "Visit",
        "description": "Office visit",
        "negotiated_type": "negotiated",
        "negotiated_rate": amount,
        "negotiation_arrangement": "ffs",
        "billing_code": code,
        "billing_code_type": "CPT",
        "billing_class": "professional",
        "service_code": '["11"]',
        "expiration_date": "9999-12-31",
        "provider_references": groups,
        "feed_file": "north/rates/2025-01/a.csv",
        "delivered_at": JANUARY,
    } | overrides


def provider_row(group_id: str | None, npis: list | None, **overrides) -> dict:
    return {
        "provider_group_id": group_id,
        "tin_type": "ein",
        "npi": npis,
        "tin_value": "00-0000001",
        "feed_file": "north/providers/2025-01/a.csv",
        "delivered_at": JANUARY,
    } | overrides


def price(amount=10.0, **overrides) -> dict:
    return {
        "negotiated_type": "negotiated",
        "negotiated_rate": amount,
        "expiration_date": "2026-12-31",
        "billing_class": "professional",
        "service_code": ["11"],
    } | overrides


def group(*npis, tin: str | None = "00-0000001") -> dict:
    return {"npi": list(npis), "tin": tin and {"type": "ein", "value": tin}}


def record(*prices, **overrides) -> dict:
    return {
        "provider_groups": [group(npi(5))],
        "negotiated_prices": list(prices or [price()]),
    } | overrides


def segment(code: str | None = "36905", records: int = 1, **overrides) -> dict:
    return {
        "negotiation_arrangement": "ffs",
        "name": "Visit",
        "description": "Office visit",
        "billing_code_type": "CPT",
        "billing_code_type_version": "2025",
        "billing_code": code,
        "negotiated_rates": [record(price(1.0 + i)) for i in range(records)],
    } | overrides


def document(*segments, **overrides) -> str:
    header = {
        "reporting_entity_name": "NORTH",
        "reporting_entity_type": "HEALTH_INSURANCE_PAYER",
        "last_updated_on": "2025-07-01",
        "version": "1.0.0",
    }
    return json.dumps(header | {"in_network": list(segments)} | overrides)


def chunk(
    basename: str = "a",
    code: str = "36905",
    segment_type: str = "negotiated_rates",
    **overrides,
) -> dict:
    path = f"raw_parsed/{basename}/{code}/CPT_2025/ffs/{segment_type}/data.parquet"
    return {
        "file_path": path,
        "seq_no": 0,
        "name": "Visit",
        "description": "Office visit",
        "chunk_no": 0,
    } | overrides


def bundle(code: str, *components: str | None) -> dict:
    bundled_codes = [
        {"billing_code_type": "CPT", "billing_code": component}
        for component in components
    ]
    return chunk(code=code, segment_type="bundled_codes", bundled_codes=bundled_codes)


def control_row(data_file: str = "a.json", **overrides) -> dict:
    return {"data_file": data_file, "inserted_at": JANUARY} | overrides


def step(
    name: str | None,
    start: int,
    end: int | None,
    status: str | None = None,
    data_file: str = "a.json",
) -> dict:
    """Build a task log row. `start` and `end` are offsets in seconds from 10:00 on 2025-01-01."""
    start_time, end_time = (
        s if s is None else datetime(2025, 1, 1, 10, s // 60, s % 60)
        for s in (start, end)
    )
    return control_row(
        data_file,
        task_name=name,
        start_time=start_time,
        end_time=end_time,
        task_ret_status=status,
    )


def rate_line(
    amount: str = "10",
    groups: str = "[1.1]",
    labels: str = '"",""',
    description: str = "visit",
) -> str:
    return f'{labels},Visit,{description},negotiated,{amount},ffs,35606,CPT,professional,"[""11""]",2026-12-31,{groups}'


def feed_records(files: dict[str, list[str]]) -> list[dict]:
    return [
        {
            "feed_file": name,
            "record_no": record_no,
            "delivered_at": JUNE,
            "record_text": text,
        }
        for name, record_texts in files.items()
        for record_no, text in enumerate(record_texts, 1)
    ]


_AMOUNTS = [
    None,
    "",
    "NaN",
    "1,250.00",
    " 88.50 ",
    "1.25E2",
    "-1.005",
    "0",
    "99999999.995",
    "99999999.994",
    ".5",
    "5.",
]
_SERVICE_CODES = [
    None,
    "",
    " ",
    "[]",
    "null",
    '"11"',
    "22",
    "1.50",
    "[11, 22]",
    '[ "02" ,null, "02" ]',
]
_SERVICE_CODES += [
    '["11",',
    "true",
    '["11"] x',
    '{"a":1}',
    '["a,b","é\\"q"]',
    '["11","22"]',
]
_DATES = [
    None,
    "",
    "2026",
    "2026-02-30",
    "2028-02-29",
    "2026-1-5",
    "0000-01-01",
    "2026-01-05 ",
    "0001-01-01",
]
_GROUP_LISTS = [
    ["305.77", "305.770"],
    ["305.770", "305.770", None],
    ["unknown", "305.77"],
    ["1.1"],
    [""],
]
_CODES = ["35606", "L6584", "35601", "4004F", "l6584", None, ""]

_EDGE_CASE_RATES = [
    *(
        rate(
            amount,
            groups,
            code,
            service_code=service_codes,
            expiration_date=date,
            reporting_entity_name=payer,
        )
        for _, amount, groups, code, service_codes, date, payer in zip(
            range(400),
            cycle([*_AMOUNTS, "10.5", "10.50", "10.505", "40", "7"]),
            cycle(_GROUP_LISTS),
            cycle(_CODES),
            cycle(_SERVICE_CODES),
            cycle(_DATES),
            cycle(
                [
                    "NORTH",
                    "SOUTH",
                    "",
                    None,
                    "SOUTH",
                    "north",
                    "ÉST",
                    " ",
                    "NORTH",
                    "WEST",
                    "ÉST",
                ]
            ),
        )
    ),
    rate(groups=None),
    rate(groups=[]),
    rate(groups=[], code="only_without_groups"),
    rate("N/A", ["all_junk"]),
    rate(
        billing_class=None,
        negotiated_type=None,
        billing_code_type=None,
        name=None,
        description=None,
    ),
    rate(
        reporting_entity_type="",
        reporting_entity_name="",
        feed_file="inbox/rates/2025-01/a.csv",
    ),
    rate(reporting_entity_type="", feed_file="no_slash.csv", billing_code_type=""),
    *(
        rate(
            amount,
            code="history",
            billing_class=None,
            delivered_at=ts,
            feed_file=f"north/rates/{ts:%m}/h.csv",
        )
        for amount, ts in [
            ("30", JUNE),
            ("0", JANUARY),
            ("20", FEBRUARY),
            ("25", FEBRUARY),
            ("20.00", MARCH),
        ]
    ),
    rate(
        "55",
        ["late", "305.77"],
        "new_in_june",
        delivered_at=JUNE,
        feed_file="south/rates/06/n.csv",
    ),
    rate("56", ["late"], "X-1", billing_code_type="LOCAL"),
]

_SOUTH_OVERRIDES = {"feed_file": "south/providers/2025-01/a.csv"}
_EDGE_CASE_PROVIDERS = [
    provider_row("305.77", [npi(1), npi(2), npi(2), None, "0", npi(3)]),
    provider_row("305.77", [npi(1), npi(2), npi(2), None, "0", npi(3)]),
    provider_row("305.77", [npi(4)], tin_value="000000002"),
    provider_row("305.77", None, delivered_at=FEBRUARY, tin_value=""),
    provider_row("305.77", [npi(1), npi(5)], delivered_at=MARCH, tin_value=None),
    provider_row("305.770", [npi(1), npi(2), npi(3), npi(4)], **_SOUTH_OVERRIDES),
    provider_row("1.1", [npi(6), "123", npi(7) + "\n"], **_SOUTH_OVERRIDES),
    provider_row("1.10", [npi(6)], feed_file="inbox/providers/2025-01/a.csv"),
    provider_row("late", [npi(8)], delivered_at=JUNE),
    provider_row("", ["0"]),
    provider_row("all_junk", []),
    provider_row(None, [npi(6), npi(8)]),
]

EDGE_CASE_FEED_FILES = {
    "north/rates/2025-07/a b+é[1].csv": [
        "type,payer,name,description,kind,rate,arrangement,code,code type,class,services,expires,groups",
        rate_line("1.005", '"[305.770, ""305.77"",null,305.770]"'),
        rate_line("N/A", "", labels=","),
        rate_line(
            " 7 ",
            "[]",
            labels='SELF,"NAMED"',
            description='"two\nlines, ""quoted"" \\ here\n"',
        ),
        rate_line(groups='""'),
        rate_line(groups='"[1.1,"'),
        rate_line(groups="null"),
        rate_line(groups="[1.1] x"),
        rate_line() + ",",
        "#,not a comment",
        " ",
        rate_line(description="\\N"),
        rate_line(description="\\N"),
    ],
    "north/rates/2025-01/a.csv": [rate_line()],
    "inbox/rates/2025-07/a.csv": [rate_line("20", "[1.10]")],
    "south/rates/2025-07/all_bad.csv": ["a,b"],
    "north/providers/2025-07/a.csv": [
        '305.770,ein,"[9000000001,""9000000001"",null,0]",00-1',
        ',"",,',
        "1.1,ein,[9000000002]",
        "1.10,ein,[9000000003], 00-2 ",
    ],
    "north/notes/readme.csv": ["ignored"],
}

EDGE_CASE_DOCUMENTS = {
    "a.json": document(
        segment("0450", records=3),
        segment("A/B +1", negotiation_arrangement=None),
        extra=True,
    ),
    "a.v2.json.gz": document(segment()),
    "b c-é+'(1).json.gz": """ { "in_network" : [
        {"negotiated_rates": [null, 7, {"negotiated_prices": "none", "provider_groups": {"npi": [1]}},
            {"provider_references": [305.770], "negotiated_prices": [{"negotiated_rate": "N/A"}]},
            {"provider_groups": [null, {"npi": [9000000001, "9000000001", null]}, {"npi": "x", "tin": []}],
             "negotiated_prices": [null,
                {"negotiated_rate": " 1.25E2 ", "expiration_date": "2026", "service_code": 11}]}],
         "notes": {"name": "nested", "negotiated_rates": [{}]}, "bundled_codes": null,
         "covered_services": [{"billing_code": 450}],
         "billing_code": 4.50, "Name": "other case", "description": "\\u00e9 \\"in_network\\": [ 1, \\\\"},
        null, {}, [1] ],
      "provider_references": [{"provider_group_id": 305.770, "provider_groups": [{"npi": [1, null]}, {}]},
                              {"provider_group_id": "305.770", "location": "https://files.example/a"}, null],
      "version": 1.10, "gone": null, "plan": {"version": "nested"}, "reporting_\\u0065ntity_name": "N\\u00d6RTH" } """,
    "b_c.json": document(),
    "b-c.json": "<html>Link expired</html>",
    "many.json": document(
        *(segment(str(i), records=1001 * (i == 500)) for i in range(501))
    ),
    "cut.json.gz": document(segment())[:-20],
    "empty.json": "",
    "trailing.json": document(segment()) + "{}",
    "list.json": f"[{document(segment())}]",
    "other_network.json": '{"out_of_network": [], "in_network": null}',
}

_EDGE_CASE_RECORDS = [
    record(
        price(10.0),
        None,
        price(None, expiration_date="2026", service_code=None),
        provider_references=["305.770"],
    ),
    record(
        provider_groups=None,
        provider_references=["305.770", "305.770", "305.77", None, "broken"],
    ),
    record(
        price(service_code=["02", None]),
        provider_groups=[None, group(npi(5), npi(5), None, tin=None), group()],
    ),
    record(negotiated_prices=None),
    None,
]
_REFERENCE = '{"provider_groups": [{"npi": [9000000005, "9000000006"], "tin": {"type": "ein", "value": "00-0000001"}}]}'

EDGE_CASE_TABLES = {
    "payers": [
        {"feed_folder": name, "reporting_entity_name": name.upper()}
        for name in ("north", "south", "éa", "éb")
    ],
    "raw_rates": _EDGE_CASE_RATES,
    "raw_providers": _EDGE_CASE_PROVIDERS,
    "feed_records": feed_records(EDGE_CASE_FEED_FILES),
    "rate_files": [
        {"data_file": name, "uploaded_at": JUNE, "body": body}
        for name, body in EDGE_CASE_DOCUMENTS.items()
    ],
    "staged_chunks": [
        chunk(negotiated_rates=_EDGE_CASE_RECORDS),
        chunk(negotiated_rates=_EDGE_CASE_RECORDS),
        chunk(code="0450", seq_no=1, negotiated_rates=[]),
        chunk(seq_no=None, chunk_no=None, name=None),
        chunk("no header é+%41", negotiated_rates=[record()]),
        chunk("twice", "B", negotiated_rates=[record(price(2.5))]),
        chunk("cut", negotiated_rates=[record(price(None))]),
        chunk("0450"),
        chunk(
            file_path="short",
            negotiated_rates=[record()],
            bundled_codes=[{"billing_code": "B"}],
        ),
        bundle("A", "B", "B", None, "36905"),
        bundle("B", "C", "unpriced"),
        bundle("C", "A"),
        bundle("self", "self"),
    ],
    "file_headers": [
        control_row(
            "a.json",
            data_file_basename="a",
            header='{"reporting_entity_name": "NORTH"}',
        ),
        control_row(
            "a.old.json",
            data_file_basename="a",
            header='{"reporting_entity_name": "NORTH"',
            inserted_at=JUNE,
        ),
        control_row(
            "twice.json",
            data_file_basename="twice",
            header='{"reporting_entity_name": 1.50}',
        ),
        control_row("twice.json", data_file_basename="twice", inserted_at=JUNE),
        control_row("cut.json.gz", data_file_basename="cut", inserted_at=JUNE),
        control_row("no chunks.json", data_file_basename="no_chunks"),
        control_row("o'null.json"),
    ],
    "segment_headers": [
        control_row(segment_id="ffs::CPT::36905::2025::0", negotiated_rates_count=5),
        control_row(segment_id="ffs::CPT::36905::2025::00", negotiated_rates_count=10),
        control_row(segment_id="::::0450::::1::extra::more"),
        control_row(segment_id="ffs::CPT::1::2025::2", negotiated_rates_count=1),
        control_row(
            "twice.json", segment_id="a:::b::c::d::0", negotiated_rates_count=0
        ),
        control_row("A.json", segment_id="ffs::CPT::1::2025::" + "9" * 19),
        control_row(segment_id="ffs::CPT"),
        control_row(segment_id=None),
    ],
    "provider_refs": [
        control_row(segment_id="305.770", provider_reference=_REFERENCE),
        control_row(segment_id="305.770", provider_reference=_REFERENCE),
        control_row(
            segment_id="305.77",
            provider_reference='{"provider_groups": [{"npi": [9000000007, null]}]}',
        ),
        control_row(segment_id="broken", provider_reference=_REFERENCE[:-1]),
        control_row(segment_id=None, provider_reference=_REFERENCE),
        control_row("cut.json.gz", segment_id="305.770"),
    ],
    "task_ranges": [
        *(
            control_row(
                bucket="0",
                assigned_task_name=name,
                from_idx=i,
                to_idx=i,
                segments_record_count=1,
            )
            for i, name in enumerate(
                ["t_é_1", "t_é_10", "T_2", "t%3", "t_4", "t_5", "t_6", None]
            )
        ),
        control_row(
            bucket="0",
            assigned_task_name="t_é_1",
            from_idx=0,
            to_idx=0,
            segments_record_count=1,
        ),
        control_row("twice.json", assigned_task_name=""),
    ],
    "task_log": [
        step("RUN.T_É_10", 0, None),
        step("RUN.T_É_10", 0, None),
        step(
            "RUN.T_2",
            59,
            61,
            '{"EOF_Reached": true, "start_rec_num": "3", "end_rec_num": 4.5, "last_seg_no": 5}',
        ),
        step(
            "RUN.T_2",
            59,
            61,
            '{"EOF_Reached": true, "start_rec_num": 3, "last_seg_no": "5"}',
        ),
        step("RUN.T_3", 5, None),
        step("RUN.T_4", 0, 9, '{"Parsing_error": "", "EOF_Reached": "True"}'),
        step(
            "RUN.T_4",
            20,
            29,
            '{"Parsing_error": "bad \\"byte\\"\\n", "EOF_Reached": "TRUE"}',
        ),
        step("RUN.T_5", 0, 9, '{"Parsing_error": "cut off", "EOF_Reached": "True"'),
        step("RUN.T_6", 0, None),
        step(
            "RUN.T_6",
            0,
            9,
            '{"parsing_error": "other case", "Parsing_error": null, "eof_reached": true}',
        ),
        step(None, 0, None),
        step("RUN.ANY", 125, 10, "[]", data_file="backwards.json"),
        step("RUN.ANY", 0, None, data_file="twice.json"),
    ],
}
