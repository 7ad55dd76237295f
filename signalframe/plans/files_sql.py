"""DuckDB reference queries for the CSV file plans."""


def _csv_lines_ctes(table: str) -> str:
    """Build the ``files`` CTE (each file with its header) and the ``lines`` CTE (all lines after the header)."""
    return rf"""
files AS (
    SELECT file_name, csv_text, regexp_split_to_array(csv_text, '\r?\n') AS texts,
           string_split(regexp_replace(texts[1], '^' || chr(65279), ''), ',') AS header
    FROM {table}
),
lines AS (
    SELECT *, string_split(text, ',') AS fields
    FROM (SELECT file_name, header, unnest(texts) AS text, generate_subscripts(texts, 1) AS line_no FROM files)
    WHERE line_no > 1
)"""


def _parse_date(field: str) -> str:
    matches_format = (
        rf"regexp_full_match({field}, '\d{{4}}-\d\d-\d\d') AND {field} >= '0001'"
    )
    return f"if(len(fields) = len(header) AND {matches_format}, try_cast({field} AS DATE), NULL)"


def _parse_number(field: str) -> str:
    matches_format = (
        rf"regexp_full_match({field}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"if({matches_format} AND isfinite(try_cast({field} AS DOUBLE)), try_cast({field} AS DOUBLE), NULL)"


def _field_by_name(column: str) -> str:
    return f"fields[list_position(header, '{column}')]"


QUOTE_LINES = f"""{_csv_lines_ctes("quote_files")},
quote_lines AS (
    SELECT file_name, line_no, split_part(file_name, '_', 1) AS symbol, {_parse_date(_field_by_name("Date"))} AS quote_date,
           {_parse_number(_field_by_name("High"))} AS high_price, {_parse_number(_field_by_name("Low"))} AS low_price,
           {_parse_number(_field_by_name("Open"))} AS open_price, {_parse_number(_field_by_name("Close"))} AS close_price,
           {_parse_number(_field_by_name("Volume"))} AS volume, {_parse_number(_field_by_name("Adj Close"))} AS adj_close, text
    FROM lines WHERE ends_with(file_name, '_data.csv') AND list_has_all(header, ['Date', 'Close'])
)"""

DEDUPLICATED_CLOSES = f"""{QUOTE_LINES},
closes AS (
    SELECT symbol, quote_date, close_price, file_name FROM quote_lines WHERE quote_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, quote_date ORDER BY length(file_name), file_name, line_no DESC) = 1
)"""

SCAN_SYMBOL_FILES = f"""
WITH {QUOTE_LINES}
SELECT * EXCLUDE (text) REPLACE (if(volume = floor(volume), try_cast(volume AS BIGINT), NULL) AS volume)
FROM quote_lines WHERE quote_date IS NOT NULL
"""

VALIDATE_QUOTE_FILES = f"""
WITH {QUOTE_LINES},
statuses AS (
    SELECT file_name,
           CASE WHEN NOT ends_with(file_name, '_data.csv') THEN 'ignored' WHEN coalesce(csv_text, '') = '' THEN 'empty'
                WHEN list_has_all(header, ['Date', 'Close']) THEN 'ok' ELSE 'bad_header' END AS status
    FROM files
),
counts AS (
    SELECT file_name, count(text) AS n_lines, count(text) - count(quote_date) AS n_malformed,
           count(DISTINCT quote_date) AS n_dates, count(quote_date) - count(DISTINCT quote_date) AS n_repeats,
           count(quote_date) FILTER (close_price IS NULL OR close_price <= 0) AS n_bad_close
    FROM statuses LEFT JOIN (FROM quote_lines WHERE text <> '') USING (file_name) WHERE status = 'ok' GROUP BY file_name
)
FROM statuses LEFT JOIN counts USING (file_name)
"""

BUILD_CLOSE_MATRIX = f"""
WITH {DEDUPLICATED_CLOSES},
cells AS (
    SELECT quote_date, unnest((SELECT list(DISTINCT symbol) FROM closes)) AS symbol
    FROM (SELECT DISTINCT quote_date FROM closes)
)
SELECT quote_date, symbol, close_price FROM cells LEFT JOIN closes USING (quote_date, symbol)
"""

READ_WIDE_PRICES = f"""
WITH {_csv_lines_ctes("price_sheets")},
dated AS (
    SELECT file_name, fields, {_parse_date("fields[1]")} AS price_date FROM lines WHERE price_date IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_name, price_date)
),
instruments AS (
    SELECT file_name, instrument, min(column_no) AS column_no
    FROM (SELECT file_name, unnest(header) AS instrument, generate_subscripts(header, 1) AS column_no FROM files)
    WHERE column_no > 1 AND instrument <> '' GROUP BY ALL
)
SELECT file_name, instrument, price_date, {_parse_number("fields[column_no]")} AS price
FROM dated JOIN instruments USING (file_name)
"""
