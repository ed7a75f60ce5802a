"""SQL expressions for parsing CSV lines whose schema is not known in advance.

``from_csv`` requires a single schema and cannot distinguish a short record from one with trailing
empty fields. Incoming files vary in schema, and validating them requires the actual field count.
"""

from tillbook.functions.values import quoted

# Matches one field and its trailing comma. Possessive quantifiers avoid backtracking on long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_fields_sql(col_name: str) -> str:
    """Return SQL that splits a CSV line into fields, unquoting them and unescaping doubled quotes.

    A stray or unclosed quote is treated as a literal character.
    """
    line = quoted(col_name)
    unquoted = """IF(startswith(field, '"') AND endswith(field, '"') AND field <> '"',
                     replace(substring(field, 2, length(field) - 2), '""', '"'),
                     field)"""
    return f"""IF(contains({line}, '"'),
                  transform(regexp_extract_all({line} || ',', r'{_FIELD_PATTERN}'),
                            field -> {unquoted}),
                  split({line}, ','))"""


def count_fields_sql(col_name: str) -> str:
    """Return SQL that counts the fields in a CSV line. Cheaper than splitting the line."""
    line = quoted(col_name)
    return f"""IF(contains({line}, '"'),
                  regexp_count({line} || ',', r'{_FIELD_PATTERN}'),
                  octet_length({line}) - octet_length(replace({line}, ',', '')) + 1)"""


def has_unbalanced_quotes_sql(col_name: str) -> str:
    """Return SQL that checks whether a CSV line contains an odd number of double quotes."""
    line = quoted(col_name)
    return (
        f"""(octet_length({line}) - octet_length(replace({line}, '"', ''))) % 2 = 1"""
    )
