"""DuckDB SQL reference implementation of line and file validation, used for comparison in tests.

DuckDB keeps the first occurrence of a duplicate JSON key and accepts some non-standard JSON, so
those cases are tested against Python's JSON parser instead.
"""

_LINES = "(SELECT * FROM source_files JOIN source_lines USING (file_id) WHERE trim(line_text, ' ') <> '')"
_HEADER = "'pay_date,total,user_id,value_prop'"
_ISO_DATE = r"'\d{4}-\d\d-\d\d'"
_FOUR_FIELDS_PATTERN = "'^" + ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * 4) + "$'"


def _unquote_sql(field: str) -> str:
    return f"""nullif(if(starts_with({field}, '"'), replace({field}[2:-2], '""', '"'), {field}), '')"""


VALIDATED_CSV_LINES = rf"""
    WITH headed AS (
        SELECT file_id, line_no, line_text, row_number() OVER file AS place, first(line_text) OVER file AS header,
            regexp_extract(line_text, {_FOUR_FIELDS_PATTERN}, ['d', 't', 'u', 'v']) AS f
        FROM {_LINES} WHERE source_name = 'pays'
        WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
    ), texts AS (
        SELECT *, {_unquote_sql("f.d")} AS d, {_unquote_sql("f.t")} AS t, {_unquote_sql("f.u")} AS u, {_unquote_sql("f.v")} AS v
        FROM headed WHERE place > 1
    ), judged AS (
        SELECT *, CASE
            WHEN header <> {_HEADER} THEN 'bad_header'
            WHEN regexp_matches(line_text, {_FOUR_FIELDS_PATTERN})
                AND (d IS NULL OR regexp_full_match(d, {_ISO_DATE}) AND try_cast(d AS DATE) IS NOT NULL)
                AND (t IS NULL OR regexp_full_match(t, '[+-]?[\d.]+') AND try_cast(t AS DECIMAL(18, 2)) IS NOT NULL)
                AND (u IS NULL OR regexp_full_match(u, '[+-]?\d+') AND try_cast(u AS BIGINT) IS NOT NULL) THEN 'ok'
            ELSE 'bad_line' END AS status
        FROM texts
    )
    SELECT file_id, line_no, status,
        if(status = 'ok', d, NULL)::DATE AS pay_date, if(status = 'ok', t, NULL)::DECIMAL(18, 2) AS total,
        if(status = 'ok', u, NULL)::BIGINT AS user_id, if(status = 'ok', v, NULL) AS value_prop
    FROM judged"""


def _null_or_condition_sql(path: str, condition: str) -> str:
    type_sql = f"coalesce(json_type(doc, '{path}'), 'NULL')"
    return f"({type_sql} = 'NULL' OR {condition.format(kind=type_sql, text=f'json_extract_string(doc, {path!r})')})"


_IS_INTEGER = (
    "{kind} IN ('BIGINT', 'UBIGINT') AND try_cast({text} AS BIGINT) IS NOT NULL"
)
_IS_DATE = "{kind} = 'VARCHAR' AND try_cast({text} AS DATE)::VARCHAR = {text} AND length({text}) = 10"
_JSON_DOCUMENTS = f"""(
    SELECT * REPLACE (if(
        json_type(doc) = 'OBJECT'
            AND {_null_or_condition_sql("$.day", _IS_DATE)}
            AND {_null_or_condition_sql("$.user_id", _IS_INTEGER)}
            AND {_null_or_condition_sql("$.event_data", "{kind} = 'OBJECT'")}
            AND {_null_or_condition_sql("$.event_data.position", _IS_INTEGER)}
            AND {_null_or_condition_sql("$.event_data.value_prop", "{kind} = 'VARCHAR'")},
        doc, NULL) AS doc)
    FROM (SELECT *, try_cast(line_text AS JSON) AS doc FROM {_LINES} WHERE source_name IN ('prints', 'taps'))
)"""

VALIDATED_JSON_LINES = f"""
    SELECT file_id, line_no, source_name AS source, if(doc IS NULL, 'bad_line', 'ok') AS status,
        (doc ->> '$.user_id')::BIGINT AS user_id, (doc ->> '$.event_data.value_prop') AS value_prop,
        (doc ->> '$.event_data.position')::BIGINT AS position, (doc ->> '$.day')::DATE AS day
    FROM {_JSON_DOCUMENTS}"""

VALIDATED_LINES = f"""(
    SELECT * FROM ({VALIDATED_JSON_LINES})
    UNION ALL BY NAME SELECT * EXCLUDE (pay_date), 'pays' AS source, pay_date AS day FROM ({VALIDATED_CSV_LINES})
)"""

FILE_VALIDATION_RESULTS = f"""
    WITH counts AS (
        SELECT file_id, count(*) FILTER (status = 'ok') AS n_ok, count(*) FILTER (status <> 'ok') AS n_bad,
            min(line_no) FILTER (status <> 'ok') AS first_bad_line
        FROM source_files LEFT JOIN {VALIDATED_LINES} USING (file_id) GROUP BY file_id
    ), headers AS (
        SELECT file_id, arg_min(line_text, line_no) AS header FROM {_LINES} WHERE source_name = 'pays' GROUP BY file_id
    )
    SELECT f.file_id, (SELECT count(*) FROM source_lines l WHERE l.file_id = f.file_id) AS n_lines,
        n_ok, n_bad, first_bad_line,
        CASE WHEN header <> {_HEADER} THEN 'bad_header' WHEN n_bad > 0 THEN 'bad_lines'
            WHEN n_ok = 0 THEN 'empty' ELSE 'ok' END AS verdict,
        row_number() OVER (PARTITION BY environment, file_path ORDER BY delivered_at DESC, f.file_id DESC) = 1
            AS is_latest
    FROM source_files f JOIN counts USING (file_id) LEFT JOIN headers USING (file_id)
    WHERE source_name IN ('prints', 'taps', 'pays')"""

ACCEPTED_FILES = f"""(
    SELECT file_id, environment
    FROM source_files JOIN ({FILE_VALIDATION_RESULTS}) USING (file_id) WHERE is_latest AND verdict = 'ok'
)"""

ROWS_LOST_BY_DAY = f"""
    SELECT source, day, count(*) FILTER (verdict = 'ok') AS n_loaded, count(*) FILTER (verdict <> 'ok') AS n_lost,
        count(DISTINCT file_id) FILTER (verdict <> 'ok') AS n_refused_files, n_lost / count(*) AS lost_share
    FROM {VALIDATED_LINES} JOIN ({FILE_VALIDATION_RESULTS}) USING (file_id) JOIN source_files USING (file_id)
    WHERE status = 'ok' AND is_latest AND environment = 'prd'
    GROUP BY source, day"""

SCHEMA_DRIFT = f"""
    WITH fields AS (
        SELECT *, unnest(list_distinct(
            [name FOR name IN json_keys(doc) IF name NOT IN ('day', 'event_data', 'user_id')] ||
            ['event_data.' || name FOR name IN coalesce(json_keys(doc, '$.event_data'), [])
                IF name NOT IN ('position', 'value_prop')]
        )) AS field_name
        FROM {_JSON_DOCUMENTS}
    )
    SELECT environment, source_name AS source, field_name, count(*) AS n_lines, count(DISTINCT file_id) AS n_files,
        min(delivered_at)::DATE AS first_seen, max(delivered_at)::DATE AS last_seen
    FROM fields GROUP BY ALL"""

DELIVERED_DAYS = f"""
    SELECT file_id, line_no, if(json_type(doc, '$.day') = 'VARCHAR', doc ->> '$.day', NULL) AS day_text,
        if(regexp_full_match(day_text, {_ISO_DATE}), try_cast(day_text AS DATE), NULL) AS day
    FROM (SELECT *, try_cast(line_text AS JSON) AS doc FROM {_LINES} WHERE source_name IN ('prints', 'taps'))"""
