"""DuckDB SQL fragments for the cleaning rules, used to build the reference queries that validate the jobs."""

_TIME_PATTERN = r"([01]?\d|2[0-3]):[0-5]\d"

_PARSED_DATE = rf"""CASE
    WHEN regexp_full_match(t, '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{{1,6}})?)?(Z|[+-]\d\d:\d\d)?)?')
        THEN TRY_CAST(regexp_replace(t, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
             - CASE WHEN regexp_matches(t, '[+-]\d\d:\d\d$')
                    THEN to_minutes((t[-6] || '1')::INT * (t[-5:-4]::INT * 60 + t[-2:]::INT))
                    ELSE INTERVAL 0 MINUTE END
    WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{{4}}( {_TIME_PATTERN}(:[0-5]\d)?)?')
        THEN try_strptime(t, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y'])
    WHEN regexp_full_match(t, '((Mon|Tue|Wed|Thu|Fri|Sat|Sun), )?\d\d? [A-Z][a-z]{{2}} \d{{4}} [\d:]{{8}} [+-]\d{{4}}')
        THEN try_strptime(regexp_extract(t, '\d.*:\d\d'), '%d %b %Y %H:%M:%S')
             - to_minutes((t[-5] || '1')::INT * (t[-4:-3]::INT * 60 + t[-2:]::INT))
    END"""

_DATE_VALIDATION_TEMPLATE = f"""(
    SELECT * EXCLUDE (t), CASE WHEN date IS NOT NULL THEN 'ok' WHEN t <> '' THEN 'bad' ELSE 'missing' END AS status
    FROM (SELECT * EXCLUDE (date), {_PARSED_DATE} AS date FROM (SELECT *, trim(date, ' ') AS t FROM @table)))"""

RECEIPTS_WITH_DATE_STATUS = _DATE_VALIDATION_TEMPLATE.replace("@table", "raw_receipts")
OPENS_WITH_DATE_STATUS = _DATE_VALIDATION_TEMPLATE.replace("@table", "raw_opens")

VERSION_ORDER = "date DESC NULLS LAST, source_file, index"
_ROW_NUM = (
    f"row_number() OVER (PARTITION BY id ORDER BY {VERSION_ORDER}) - 1 AS row_num"
)
RANKED_RECEIPTS = (
    f"(SELECT *, {_ROW_NUM} FROM {RECEIPTS_WITH_DATE_STATUS} WHERE status <> 'bad')"
)
RANKED_OPENS = (
    f"(SELECT *, {_ROW_NUM} FROM {OPENS_WITH_DATE_STATUS} WHERE status <> 'bad')"
)

AMOUNT = r"TRY_CAST(regexp_extract(trans_amt, '[0-9]+\.[0-9]+') AS DOUBLE)"

_STRIPPED_AMOUNT = "regexp_replace(trans_amt, '[ $€]|USD|EUR', '', 'g')"
_NUMBER_PATTERN = r"((\d+|\d{1,3}(,\d{3})+)(\.\d{1,4})?|\.\d{1,4})"
SIGNED_AMOUNT = rf"""CASE WHEN regexp_full_match({_STRIPPED_AMOUNT}, '[+-]?{_NUMBER_PATTERN}|\({_NUMBER_PATTERN}\)')
    THEN TRY_CAST(translate({_STRIPPED_AMOUNT}, '(),', '-') AS DECIMAL(18,4)) END"""

# DuckDB regexes do not support lookahead, so this grammar differs from the job's when a control character follows an atom.
_LINEAR_WHITESPACE = r"(?:(?:\r\n)?[ \t])*"
_ATOM = r'[^()<>@,;:\\".\[\] \x00-\x19]+'
_WORD = rf'(?:{_ATOM}|"(?:[^"\\\r]|\\.|\r\n[ \t])*"){_LINEAR_WHITESPACE}'
_LABEL = rf"(?:{_ATOM}|\[(?:[^\[\]\\\r]|\\.)*\]){_LINEAR_WHITESPACE}"
_DOMAIN = rf"{_LABEL}(?:\.{_LINEAR_WHITESPACE}{_LABEL})*"
_AT_DOMAIN = rf"@{_LINEAR_WHITESPACE}{_DOMAIN}"
_ADDR_SPEC = rf"{_WORD}(?:\.{_LINEAR_WHITESPACE}{_WORD})*{_AT_DOMAIN}"
_ROUTE = rf"@{_DOMAIN}(?:,{_AT_DOMAIN})*:{_LINEAR_WHITESPACE}"
_MAILBOX = rf"(?:{_ADDR_SPEC}|(?:{_WORD})*<{_LINEAR_WHITESPACE}(?:{_ROUTE})?{_ADDR_SPEC}>{_LINEAR_WHITESPACE})"
_UNICODE_WHITESPACE = r"[\t-\r\x1c-\x1f\x85\pZ]*"
_GROUP = rf"(?:{_WORD})*:{_LINEAR_WHITESPACE}(?:{_MAILBOX}(?:,{_UNICODE_WHITESPACE}{_MAILBOX})*)?;{_UNICODE_WHITESPACE}"
ADDRESS = f"nullif(regexp_extract(email_address, '{_LINEAR_WHITESPACE}(?:{_MAILBOX}|{_GROUP})'), '')"

EMAIL_DOMAIN = """CASE
    WHEN strpos(email_address, '>') = 0 THEN email_address[strpos(email_address, '@') + 1:]
    WHEN strpos(email_address, '>') > strpos(email_address, '@')
        THEN email_address[strpos(email_address, '@') + 1:strpos(email_address, '>') - 1]
    END"""

_UNBRACKETED_ADDRESS = """trim(CASE WHEN regexp_matches(email_address, '<[^>]*>') THEN regexp_extract(email_address, '<([^>]*)>', 1)
    ELSE email_address END, ' ')"""
RECIPIENT = f"""CASE WHEN contains({_UNBRACKETED_ADDRESS}, '@')
    THEN translate({_UNBRACKETED_ADDRESS}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END"""

# One row per stored receipt, with its recipient, domain and aggregated open metrics.
ACTIVITY = f"""(
    SELECT *, regexp_extract(recipient, '[^@]*$') AS domain, opens > 0 AS is_opened,
           coalesce(responded_at <= date + INTERVAL 72 HOUR, false) AS is_timely
    FROM (SELECT r.id, r.date, r.brand_id, r.trans_amt, r.email_address, {RECIPIENT} AS recipient,
                 count(o.receipt_id) AS opens, count(DISTINCT o.id) AS open_count,
                 min(o.date) AS first_opened_at, max(o.date) AS last_opened_at,
                 min(o.date) FILTER (o.date >= r.date) AS responded_at
          FROM receipt_events r LEFT JOIN open_events o ON o.receipt_id = r.id
          GROUP BY r.id, r.date, r.brand_id, r.trans_amt, r.email_address))"""
