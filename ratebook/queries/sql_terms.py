"""Shared DuckDB SQL expressions and CTEs for the `<NAME>_SQL` statements.

These favour readability over performance and share no code with the Spark implementation.
"""

import re


def is_number_sql(text: str) -> str:
    """Return SQL that checks whether a string is numeric."""
    return rf"regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"


def rate(text: str) -> str:
    """Return SQL that casts a string to decimal(10,2), or null if it is invalid or out of range."""
    rounded = f"round(TRY_CAST(trim({text}) AS DECIMAL(38, 12)), 2)"
    return f"CASE WHEN {is_number_sql(text)} AND abs({rounded}) < 100000000 THEN {rounded}::DECIMAL(10, 2) END"


def parse_date_sql(text: str) -> str:
    """Return SQL that parses a YYYY-MM-DD string as a date, or null if it is invalid."""
    is_iso_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"CASE WHEN {is_iso_format} THEN TRY_CAST({text} AS DATE) END"


def parse_json_sql(text: str) -> str:
    """Return SQL that parses JSON, quoting numbers to preserve their source text. Invalid JSON yields null."""
    tokens = rf"""regexp_extract_all({text}, '"(?:[^"\\]|\\.)*"|-?[0-9][0-9.eE+-]*|[^"0-9-]+')"""
    quoted_tokens = f"""[if(regexp_matches(token, '^-?[0-9]'), '"' || token || '"', token) FOR token IN {tokens}]"""
    return f"(CASE WHEN json_valid({text}) THEN array_to_string({quoted_tokens}, '') END)::JSON"


def elements(json_expr: str) -> str:
    """Return SQL that converts a JSON array to a list of JSON values, or null for non-arrays."""
    return f"CASE WHEN json_type({json_expr}) = 'ARRAY' THEN json_extract({json_expr}, '$[*]') END"


def json_string_array_sql(json_expr: str) -> str:
    """Return SQL that converts a JSON array to a list of strings, or null for non-arrays."""
    return f"CASE WHEN json_type({json_expr}) = 'ARRAY' THEN json_extract_string({json_expr}, '$[*]') END"


def json_length_sql(json_expr: str) -> str:
    """Return SQL for the length of a JSON array, or 0 for non-arrays."""
    return f"coalesce(json_array_length({json_expr}), 0)::BIGINT"


def base_name(data_file: str) -> str:
    """Return SQL that strips a file name's extensions and replaces hyphens and spaces with underscores."""
    return f"regexp_replace(split_part({data_file}, '.', 1), '[- ]', '_', 'g')"


def minutes_between_sql(start: str, end: str) -> str:
    """Return SQL that counts the minute boundaries crossed between two timestamps."""
    return f"date_sub('minute', date_trunc('minute', {start}), date_trunc('minute', {end}))"


TYPED_RATE_COLUMNS = """reporting_entity_type, reporting_entity_name, name, description, negotiated_type,
    rate AS negotiated_rate, negotiation_arrangement, billing_code, billing_code_type, billing_class"""

# CTEs in dependency order: each references only the input tables and earlier CTEs.
_SHARED_CTES = {
    "service_texts": f"""
        SELECT service_code, parsed, CASE json_type(parsed) WHEN 'VARCHAR' THEN [parsed ->> '$']
                                     ELSE {json_string_array_sql("parsed")} END AS service_list
        FROM (SELECT DISTINCT service_code, {parse_json_sql("service_code")} AS parsed FROM raw_rates)""",
    "landed": f"""
        SELECT *, row_number() OVER () AS row_id, split_part(feed_file, '/', 1) AS feed_folder,
               {rate("negotiated_rate")} AS rate, {parse_date_sql("expiration_date")} AS expires
        FROM raw_rates""",
    "by_group": "SELECT *, unnest(provider_references) AS provider_group_id FROM landed",
    "by_service": """
        SELECT by_group.*, service_list, unnest(service_list) AS place
        FROM by_group JOIN service_texts USING (service_code)""",
    "observed": """
        SELECT *, ln(rate::DOUBLE) AS log_rate, [billing_code, billing_class, negotiated_type] AS item
        FROM by_group WHERE billing_code IS NOT NULL AND provider_group_id IS NOT NULL AND rate > 0""",
    "by_npi": "SELECT * EXCLUDE (npi), unnest(npi) AS npi FROM raw_providers",
    "membership": """
        SELECT DISTINCT provider_group_id, npi FROM by_npi
        WHERE provider_group_id IS NOT NULL AND regexp_full_match(npi, '[0-9]{10}')""",
    "reached": """
        SELECT DISTINCT row_id, npi, reporting_entity_name, billing_code, billing_class, rate, delivered_at
        FROM by_group JOIN membership USING (provider_group_id)""",
    "flat_rows": """
        SELECT name, description, billing_class, billing_code, billing_code_type, negotiated_rate,
               provider_group_id, npi, rate
        FROM by_group JOIN by_npi USING (provider_group_id)""",
    "keyed_chunks": """
        SELECT *, split_part(file_path, '/', 2) AS base_name, split_part(file_path, '/', 3) AS billing_code,
               split_part(file_path, '/', 4) AS billing_code_type_version_and_version,
               split_part(file_path, '/', 5) AS negotiation_arrangement, split_part(file_path, '/', 6) AS segment_type
        FROM staged_chunks""",
    "headed_chunks": """
        SELECT keyed_chunks.*, data_file, header, len(negotiated_rates) AS chunk_size
        FROM keyed_chunks JOIN file_headers ON base_name = data_file_basename
        WHERE segment_type = 'negotiated_rates'""",
    "staged_records": """
        SELECT *, row_number() OVER () AS record_id
        FROM (SELECT * EXCLUDE (negotiated_rates), unnest(negotiated_rates) AS record,
                     generate_subscripts(negotiated_rates, 1) - 1 AS negotiated_rates_record_index
              FROM headed_chunks)""",
    "staged_prices": f"""
        SELECT *, price.billing_class AS billing_class, {parse_date_sql("price.expiration_date")} AS expiration_date,
               price.negotiated_rate AS negotiated_rate, price.negotiated_type AS negotiated_type
        FROM (SELECT *, unnest(record.negotiated_prices) AS price,
                     generate_subscripts(record.negotiated_prices, 1) - 1 AS negotiated_prices_record_index
              FROM staged_records)""",
    "logged": f"SELECT *, {parse_json_sql('task_ret_status')} AS status FROM task_log",
    "csv_fields": """
        SELECT *, split_part(feed_file, '/', 1) AS feed_folder, split_part(feed_file, '/', 2) AS feed,
               [CASE WHEN field = ',' THEN NULL WHEN field[2] = '"' THEN replace(field[3:-2], '""', '"')
                     ELSE field[2:] END
                FOR field IN regexp_extract_all(',' || record_text, ',(?:"(?:[^"]|"")*"|[^,]*)')] AS fields,
               if(feed = 'rates', 13, 4) AS width, fields[if(feed = 'rates', 13, 3)] AS list_text
        FROM feed_records WHERE feed IN ('rates', 'providers')""",
    "csv_records": f"""
        SELECT *, {json_string_array_sql("parsed")} AS ids,
               CASE WHEN len(fields) < width THEN 'too_few_fields' WHEN len(fields) > width THEN 'too_many_fields'
                    WHEN list_text IS NOT NULL AND ids IS NULL THEN 'bad_list' END AS reason
        FROM (SELECT *, {parse_json_sql("list_text")} AS parsed FROM csv_fields)""",
    "readable": f"""
        SELECT data_file, document, {base_name("data_file")} AS base_name,
               data_file = min(data_file) OVER (PARTITION BY base_name) AS owns_base_name
        FROM (SELECT data_file, {parse_json_sql("body")} AS document FROM rate_files)
        WHERE json_type(document, '$.in_network') = 'ARRAY'""",
    "document_segments": f"""
        SELECT data_file, base_name, owns_base_name, unnest(listed) AS segment,
               generate_subscripts(listed, 1) - 1 AS segment_idx
        FROM (SELECT * EXCLUDE (document), {elements("document -> 'in_network'")} AS listed FROM readable)""",
    "document_records": f"""
        SELECT * EXCLUDE (segment), segment ->> 'negotiation_arrangement' AS negotiation_arrangement,
               segment ->> 'billing_code' AS billing_code, segment ->> 'name' AS name,
               segment ->> 'description' AS description, segment ->> 'billing_code_type' AS billing_code_type,
               concat(segment ->> 'billing_code_type', '_', segment ->> 'billing_code_type_version') AS code_system,
               unnest({elements("segment -> 'negotiated_rates'")}) AS record
        FROM document_segments""",
    "document_prices": f"""
        SELECT *, price ->> 'negotiated_rate' AS amount,
               CASE WHEN {is_number_sql("amount")} THEN amount::DOUBLE END AS negotiated_rate
        FROM (SELECT *, unnest({elements("record -> 'negotiated_prices'")}) AS price FROM document_records)""",
}


def statement(select: str, **extra_ctes: str) -> str:
    """Build a SQL statement from the shared CTEs it depends on, `extra_ctes` and the final `select`."""
    required_ctes = dict(extra_ctes)
    for name, definition in reversed(_SHARED_CTES.items()):
        if any(
            re.search(rf"(FROM|JOIN)\s+{name}\b", sql)
            for sql in (select, *required_ctes.values())
        ):
            required_ctes = {name: definition} | required_ctes
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED ({definition})"
        for name, definition in required_ctes.items()
    )
    return f"WITH {cte_sql}\n{select}" if required_ctes else select
