"""Shared SQL fragments for the ``*_SQL`` constants defined alongside the queries.

Those constants are DuckDB reference implementations, written for clarity rather than scale.
The tests compare the Spark results against them. Most fragments here are CTE definitions.
"""

from ledgerlens.queries.period import AUDIT_TIME

AUDIT_TIME_SQL = f"TIMESTAMP '{AUDIT_TIME}'"
TRANSACTION_FIELDS = "txn_id, txn_ts, amount, description"
FINDING_FIELDS = f"finding_type, {TRANSACTION_FIELDS}, severity, notes"

BOTH_BOOKS = """
    SELECT 'ledger' AS side, * FROM ledger_entries UNION ALL SELECT 'bank', * FROM bank_entries"""

# ``scope_id`` is the group within which rows are compared: an account, an audit, or all rows.
BOOKS = f"books AS (SELECT *, 0 AS scope_id FROM ({BOTH_BOOKS}))"
BOOKS_BY_ACCOUNT = f"books AS (SELECT *, account_id AS scope_id FROM ({BOTH_BOOKS}))"

WITHOUT_ID = "(SELECT * FROM books WHERE txn_id IS NULL)"

OPEN_ROWS = """open_rows AS (
    SELECT * FROM books a WHERE NOT EXISTS (
        SELECT 1 FROM books b
        WHERE b.scope_id = a.scope_id AND b.side <> a.side AND b.txn_id = a.txn_id))"""

REPORT = f"""report AS (
    SELECT * FROM prior_findings
    QUALIFY finding_id = min(finding_id) OVER (PARTITION BY finding_type, {TRANSACTION_FIELDS}))"""

VIOLATIONS = f"""violations AS (
    SELECT side, row_id, column_name, rule, {TRANSACTION_FIELDS}
    FROM ({BOTH_BOOKS}), (VALUES
        ('txn_ts', 'missing_value', txn_ts IS NULL),
        ('amount', 'missing_value', amount IS NULL),
        ('description', 'missing_value', description IS NULL),
        ('txn_ts', 'future_date', txn_ts > {AUDIT_TIME_SQL}),
        ('amount', 'not_positive', side = 'ledger' AND amount <= 0),
        ('txn_id', 'id_format', NOT regexp_full_match(txn_id, 'TX[0-9]{{10}}'))
    ) rules(column_name, rule, broken)
    WHERE broken)"""

WITHIN_WINDOW = (
    "l.txn_ts >= b.txn_ts - INTERVAL 48 HOUR AND l.txn_ts < b.txn_ts + INTERVAL 72 HOUR"
)
SAME_ACCOUNT_WITHIN_WINDOW = f"l.account_id = b.account_id AND {WITHIN_WINDOW}"

DIGIT_RULES = {
    "significant": "try_cast(regexp_extract(amount::VARCHAR, '[1-9]') AS INT)",
    "integer_part": "regexp_extract(amount::VARCHAR, '[0-9]')::INT",
}


def money_total_sql(expression: str) -> str:
    return f"coalesce({expression}, 0)::DECIMAL(28, 4)"


def similar_pairs_sql(
    relation: str, condition: str = WITHIN_WINDOW, min_score: int = 80
) -> str:
    """Build the ``pairs`` CTE: ledger rows ``l`` and bank rows ``b`` scoring above ``min_score``.

    The score is based on the longest common subsequence. For each subsequence length, the
    reduction tracks the shortest prefix of the bank text that achieves it. Levenshtein distance,
    which DuckDB computes on bytes, is only a prefilter for pairs that cannot reach the threshold.
    """
    return f"""worded AS (
    SELECT *, array_to_string(list_sort(
        regexp_extract_all(lower(description), '[\\p{{L}}\\p{{N}}]+')), ' ') AS text
    FROM {relation}),
compared AS MATERIALIZED (
    SELECT l, b FROM worded l JOIN worded b ON l.scope_id = b.scope_id AND {condition}
    WHERE l.side = 'ledger' AND b.side = 'bank' AND l.text <> '' AND b.text <> ''),
plausible AS MATERIALIZED (
    SELECT x, y FROM (SELECT DISTINCT l.text AS x, b.text AS y FROM compared)
    WHERE 100 * levenshtein(regexp_replace(x, '[^ -~]', '?', 'g'),
                            regexp_replace(y, '[^ -~]', '?', 'g'))
          <= {100 - min_score} * (length(x) + length(y))),
scored AS MATERIALIZED (
    SELECT x, y, CASE WHEN x = y THEN 100 ELSE round_even(200 * (len(list_reduce(
        list_transform(string_split(x, ''), lambda letter: [unicode(letter)::BIGINT]),
        lambda ends, letter: list_filter(
            list_transform(range(1, len(ends) + 2), lambda k: least(ends[k], ends[k - 1]
                + nullif(instr(substr(y, ends[k - 1] + 1), chr(letter[1]::INT)), 0))),
            lambda found: found IS NOT NULL),
        [0::BIGINT])) - 1) / (length(x) + length(y)), 0) END::INT AS score
    FROM plausible),
pairs AS MATERIALIZED (
    SELECT l.row_id AS ledger_row_id, b.row_id AS bank_row_id, score, l, b
    FROM compared JOIN scored ON x = l.text AND y = b.text WHERE score > {min_score})"""


def digit_test_sql(
    relation: str, rule: str = "significant", basis: str = "counts"
) -> str:
    """Build a subquery that runs the Benford chi-square test per ``scope_id`` in ``relation``."""
    weight = "n" if basis == "counts" else "1"
    return f"""(
    SELECT scope_id, n, statistic, CASE WHEN tail < 1e-200 THEN 0 ELSE tail END AS p_value,
           mean_deviation, excess_digit, coalesce(tail < 0.05, false) AS anomalous
    FROM (
        SELECT scope_id, n, {weight} * sum(gap * gap / expected) AS statistic,
               exp(-statistic / 2)
                   * (1 + statistic / 2 + statistic ** 2 / 8 + statistic ** 3 / 48) AS tail,
               avg(abs(gap)) AS mean_deviation, arg_max(d, gap)::INT AS excess_digit
        FROM (
            SELECT scope_id, d, count(digit) AS n, log10(1 + 1 / d) AS expected,
                   CASE WHEN n >= 30 THEN count(*) FILTER (digit = d) / n - expected END AS gap
            FROM (SELECT scope_id, {DIGIT_RULES[rule]} AS digit FROM {relation}), range(1, 10) t(d)
            GROUP BY scope_id, d)
        GROUP BY scope_id, n))"""


def benford_anomalies_sql(rule: str = "significant", basis: str = "counts") -> str:
    return f"""benford_anomalies AS (
    SELECT scope_id, 'Benford Anomaly' AS finding_type, 'N/A' AS txn_id, NULL::TIMESTAMP AS txn_ts,
           NULL::DECIMAL(18, 4) AS amount, 'First-digit distribution deviates' AS description,
           'High' AS severity,
           printf('Possible data manipulation or error in ledger amounts (p=%.4f)', p_value)
               AS notes
    FROM {digit_test_sql("books WHERE side = 'ledger'", rule, basis)} WHERE anomalous)"""


ONE_SIDED_LABELS = """
    CASE side WHEN 'ledger' THEN 'Ledger Only' ELSE 'Bank Only' END AS finding_type,
    'High' AS severity,
    CASE side WHEN 'ledger' THEN 'Transaction in ledger but not in bank statement'
              ELSE 'Transaction in bank but not in ledger' END AS notes"""

ONE_SIDED = f"""one_sided AS (
    SELECT *, {ONE_SIDED_LABELS} FROM books a WHERE NOT EXISTS (
        SELECT 1 FROM books b WHERE b.scope_id = a.scope_id AND b.side <> a.side
        AND b.txn_id IS NOT DISTINCT FROM a.txn_id))"""

UNRECONCILED = f"""{OPEN_ROWS}, {similar_pairs_sql(WITHOUT_ID)},
unreconciled AS (
    SELECT *, {ONE_SIDED_LABELS} FROM open_rows
    WHERE txn_id IS NOT NULL OR (side = 'bank' AND row_id NOT IN (SELECT bank_row_id FROM pairs))
    UNION ALL
    SELECT *, 'Ledger Unmatched', 'Medium', 'No matching bank transaction found within date window'
    FROM {WITHOUT_ID} WHERE side = 'ledger' AND row_id NOT IN (SELECT ledger_row_id FROM pairs))"""

RANKED_DUPLICATES = """copies AS (
    SELECT *, min(row_id) OVER alike AS first_row_id,
           row_number() OVER (alike ORDER BY row_id) AS copy_no, count(*) OVER alike AS copies
    FROM books WINDOW alike AS (PARTITION BY scope_id, side, txn_ts, amount, description)
    QUALIFY copies > 1)"""

DUPLICATES = f"""{RANKED_DUPLICATES},
duplicates AS (
    SELECT *, CASE side WHEN 'ledger' THEN 'Duplicate in Ledger' ELSE 'Duplicate in Bank' END
               AS finding_type,
           'Medium' AS severity, 'Potential duplicate transaction in ' || side AS notes
    FROM copies WHERE copy_no = 1)"""

ZERO_AMOUNTS = """zero_amounts AS (
    SELECT *, 'Zero Bank Amount' AS finding_type, 'Low' AS severity,
           'Bank transaction with zero amount' AS notes
    FROM books WHERE side = 'bank' AND amount = 0)"""


def rule_findings_sql(
    reconciliation: str, rule: str = "significant", basis: str = "counts"
) -> str:
    """Build the CTEs that union ``reconciliation`` with the other rule checks.

    ``raw_findings`` holds every finding, and ``rule_findings`` deduplicates them.
    """
    checks = (reconciliation, "duplicates", "zero_amounts", "benford_anomalies")
    union_sql = " UNION ALL ".join(
        f"SELECT scope_id, {FINDING_FIELDS} FROM {check}" for check in checks
    )
    anomalies_sql = benford_anomalies_sql(rule, basis)
    return f"""{DUPLICATES}, {ZERO_AMOUNTS}, {anomalies_sql},
raw_findings AS ({union_sql}), rule_findings AS (SELECT DISTINCT * FROM raw_findings)"""


# Requires ``WITH RECURSIVE`` and ``edges(a, b)``. Labels each node with its lowest reachable node.
CONNECTED_COMPONENTS = """both_ways AS MATERIALIZED (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reached(node, origin) AS (
    SELECT a, a FROM both_ways GROUP BY a HAVING a < min(b)
    UNION SELECT b, origin FROM reached JOIN both_ways ON a = node),
components AS (SELECT node, min(origin) AS component FROM reached GROUP BY node)"""

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",\\r\\n]*)'

CSV_RECORDS = f"""split_lines AS (
    SELECT file_id, line_no, text, CASE WHEN regexp_full_match(text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*')
        THEN list_transform(regexp_extract_all(text || ',', '({_CSV_FIELD_PATTERN}),', 1), lambda f:
            CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) END AS fields
    FROM (SELECT DISTINCT file_id, line_no,
                 CASE WHEN line_no = 1 AND starts_with(line_text, chr(65279)) THEN line_text[2:]
                      ELSE line_text END AS text
          FROM export_lines)),
headers AS (
    SELECT f.*, coalesce(fields, []) AS header
    FROM export_files f LEFT JOIN split_lines s ON s.file_id = f.file_id AND line_no = 1),
raw_records AS MATERIALIZED (
    SELECT file_id, line_no, audit_id, side,
           coalesce(len(fields) > len(header), true) AS malformed,
           CASE WHEN NOT malformed THEN list_transform(
               list_transform(['Date', 'Amount', 'Description', 'Transaction_ID'],
                              lambda name: fields[list_position(header, name)]),
               lambda f: CASE WHEN f NOT IN
                   ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None') THEN f END)
           END AS raw
    FROM split_lines JOIN headers USING (file_id) WHERE line_no > 1 AND text <> ''),
records AS MATERIALIZED (
    SELECT *, raw[4] AS txn_id, raw[3] AS description,
           CASE WHEN raw[1] NOT LIKE '0000%' AND regexp_full_match(raw[1],
               '\\d{{4}}-\\d\\d-\\d\\d([ T]([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d(\\.\\d{{1,6}})?)?')
               THEN try_cast(raw[1] AS TIMESTAMP) END AS txn_ts,
           CASE WHEN regexp_full_match(raw[2], ' *[+-]?(\\d+\\.?\\d*|\\.\\d+) *')
               THEN try_cast(trim(raw[2]) AS DECIMAL(18, 4)) END AS amount
    FROM raw_records)"""

FILE_VERSIONS = """versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY audit_id, side ORDER BY received_ts DESC, file_id DESC) AS age
    FROM export_files)"""

CSV_VIOLATIONS = f"""{CSV_RECORDS},
missing_columns AS (
    SELECT file_id, 1::BIGINT AS line_no, column_name, 'missing_column' AS rule,
           NULL::VARCHAR AS raw_value
    FROM headers, unnest(['Date', 'Amount', 'Description', 'Transaction_ID']) t(column_name)
    WHERE NOT list_contains(header, column_name)),
file_violations AS (
    SELECT * FROM missing_columns
    UNION ALL
    SELECT file_id, line_no, column_name, rule, raw_value
    FROM records, (VALUES
        ('*', 'malformed_record', NULL, malformed),
        ('Date', 'missing_value', NULL, NOT malformed AND raw[1] IS NULL),
        ('Amount', 'missing_value', NULL, NOT malformed AND raw[2] IS NULL),
        ('Description', 'missing_value', NULL, NOT malformed AND raw[3] IS NULL),
        ('Date', 'bad_type', raw[1], raw[1] IS NOT NULL AND txn_ts IS NULL),
        ('Amount', 'bad_type', raw[2], raw[2] IS NOT NULL AND amount IS NULL),
        ('Date', 'future_date', raw[1], txn_ts > {AUDIT_TIME_SQL}),
        ('Amount', 'not_positive', raw[2], side = 'ledger' AND amount <= 0),
        ('Transaction_ID', 'id_format', txn_id, NOT regexp_full_match(txn_id, 'TX[0-9]{{10}}'))
    ) rules(column_name, rule, raw_value, broken)
    WHERE broken AND file_id NOT IN (SELECT file_id FROM missing_columns))"""

INPUT_VALIDATION = f"""{CSV_VIOLATIONS}, {FILE_VERSIONS},
gate AS (
    SELECT audit_id,
           max(file_id) FILTER (side = 'ledger') AS ledger_file_id,
           max(file_id) FILTER (side = 'bank') AS bank_file_id,
           count(*) FILTER (side = 'ledger' AND rule <> 'id_format') AS ledger_errors,
           count(*) FILTER (side = 'bank' AND rule <> 'id_format') AS bank_errors,
           count(*) FILTER (side IN ('ledger', 'bank') AND rule = 'id_format') AS id_warnings,
           CASE WHEN ledger_file_id IS NULL THEN 'ledger_missing'
                WHEN ledger_errors > 0 THEN 'ledger_rejected'
                WHEN bank_file_id IS NULL THEN 'bank_missing'
                WHEN bank_errors > 0 THEN 'bank_rejected' ELSE 'accepted' END AS verdict
    FROM versions LEFT JOIN file_violations USING (file_id) WHERE age = 1 GROUP BY audit_id)"""
