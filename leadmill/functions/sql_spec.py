"""DuckDB versions of the cleaning rules, used by the `sql_spec` reference queries in tests.

The reference queries favour readability over scalability. They reimplement the business rules
instead of importing them, so that a bug in either implementation causes a mismatch.
"""


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses the first eight characters as a yyyyMMdd date."""
    return f"""CASE WHEN regexp_matches({expr}, '^[0-9]{{8}}') AND NOT starts_with({expr}, '0000')
               THEN try_strptime({expr}[1:8], '%Y%m%d')::DATE END"""


def clean_email_sql(expr: str) -> str:
    """Return SQL that lowercases a valid email and yields null otherwise."""
    pattern = r"[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+\.[A-Za-z0-9.-]+"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN lower({expr}) END"


def clean_phone_sql(expr: str) -> str:
    """Return SQL that extracts the digits of a valid phone number and yields null otherwise."""
    pattern = r"(\+[0-9]{1,2}[\s\v])?\(?[0-9]{3}\)?[\s\v.-]?[0-9]{3}[\s\v.-]?[0-9]{4}"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
               THEN regexp_replace({expr}, '[^0-9]', '', 'g') END"""


def contains_pattern_sql(expr: str, pattern: str) -> str:
    """Return SQL that tests for a regex match anywhere in a string, yielding false for null."""
    return f"coalesce(regexp_matches({expr}, '{pattern}'), false)"


def title(expr: str) -> str:
    """Return SQL that title-cases each sequence of letters."""
    return rf"""CASE WHEN {expr} = '' THEN '' ELSE array_to_string(list_transform(
                regexp_extract_all({expr}, '\p{{L}}+|\P{{L}}+'),
                lambda run: upper(run[1]) || lower(run[2:])), '') END"""


def strip_whitespace_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    whitespace = r"[\s\v\x{85}\p{Z}]"
    return f"regexp_replace({expr}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def truncate_decimal_sql(expr: str) -> str:
    """Return SQL that truncates a plain decimal string to a bigint."""
    return rf"""CASE WHEN regexp_full_match({expr}, '-?[0-9]+(\.[0-9]+)?')
                THEN try_cast(split_part({expr}, '.', 1) AS BIGINT) END"""


def tag(expr: str) -> str:
    """Return SQL that lowercases a tracking tag, yielding '' if it is missing or numeric."""
    return f"""CASE WHEN {expr} IS NULL OR regexp_full_match({expr}, '[0-9]*') THEN ''
               ELSE lower({expr}) END"""


def with_names_sql(query: str, name_col: str) -> str:
    """Return SQL that adds full_name, first_name and last_name columns to `query`."""
    clean_name_prefix = rf"regexp_replace(regexp_replace({strip_whitespace_sql(name_col)}, '\(.*\)', '', 'g')"
    greeting_expr = """CASE len(words) WHEN 1 THEN words[1] WHEN 4 THEN 'there !'
                ELSE words[1] || ' ' || words[-1] END"""
    return f"""
    SELECT * EXCLUDE (words, chosen), string_split(full_name, ' ')[1] AS first_name,
           string_split(full_name, ' ')[2] AS last_name
    FROM (SELECT *, CASE WHEN coalesce({name_col}, '') = '' THEN 'there'
                         ELSE {title("chosen")} END AS full_name
          FROM (SELECT *, string_split({clean_name_prefix}, '[^A-Za-z0-9 -]', '', 'g'), ' ') AS words,
                       {greeting_expr} AS chosen
                FROM ({query})))"""
