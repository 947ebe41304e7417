"""Strict parsers for timestamp and numeric strings. Malformed input parses as null.

A plain cast is too permissive: it accepts ``nan``, ``1d`` or a bare year. These functions take and
return SQL strings because they are applied to dozens of columns or inside array lambdas.
"""

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_PROVIDER_TIME_PATTERN = rf"\A{_DATE}T\d{{2}}:\d{{2}}\z"
_CSV_TIME_PATTERN = (
    rf"\A *({_DATE}[ T]\d{{2}}:\d{{2}}(?::\d{{2}})?)(?:Z|[+-]\d{{2}}:\d{{2}})? *\z"
)
_CSV_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

# Reject values of this magnitude or more to avoid overflowing the integer measure columns.
_NUMBER_LIMIT = 1e18


def parse_provider_time_sql(text: str) -> str:
    """Parse a timestamp that exactly matches ``yyyy-MM-ddTHH:mm``."""
    return f"if({text} rlike r'{_PROVIDER_TIME_PATTERN}', try_cast({text} as timestamp_ntz), null)"


def parse_csv_time_sql(cell: str) -> str:
    """Parse a CSV cell as ``timestamp_ntz``. Seconds are optional and any UTC offset is ignored."""
    return (
        f"try_cast(regexp_extract({cell}, r'{_CSV_TIME_PATTERN}', 1) as timestamp_ntz)"
    )


def parse_csv_utc_offset_sql(cell: str) -> str:
    """Parse the UTC offset in minutes from a valid CSV timestamp, or null if it has no offset."""
    suffix = f"right(trim({cell}), 6)"
    hours, minutes = (
        f"try_cast(substr({suffix}, {start}, 2) as int)" for start in (2, 5)
    )
    return rf"""case when endswith({suffix}, 'Z') then 0
        when {suffix} rlike r'[+-]\d\d:\d\d'
        then if(startswith({suffix}, '-'), -1, 1) * (60 * {hours} + {minutes}) end"""


def parse_csv_number_sql(cell: str) -> str:
    """Parse a CSV cell containing an ASCII decimal number as a double."""
    number = f"try_cast({cell} as double)"
    return f"if({cell} rlike r'{_CSV_NUMBER_PATTERN}' and abs({number}) < {_NUMBER_LIMIT}, {number}, null)"
