"""SQL expression builders for dates, independent of the session time zone and time parser policy."""

_SLASH_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def parse_date(text: str, day_first: bool = True) -> str:
    """Strictly parse ``d/m/yyyy`` (or ``m/d/yyyy``) with optional leading zeros. Invalid dates yield null."""
    first_part = f"substring_index({text}, '/', 1)"
    second_part = f"substring_index(substring_index({text}, '/', 2), '/', -1)"
    year = f"substring_index({text}, '/', -1)"
    day, month = (first_part, second_part) if day_first else (second_part, first_part)
    iso_date = f"concat({year}, '-', {month}, '-', {day})"
    return (
        f"try_cast(IF({text} RLIKE r'{_SLASH_DATE_PATTERN}', {iso_date}, NULL) AS DATE)"
    )


def calendar_columns(date: str) -> list[str]:
    """Return year, month, full English month name and quarter expressions, aliased as in the date dimension."""
    return [
        f"year({date}) AS order_year",
        f"month({date}) AS order_month",
        f"date_format({date}, 'MMMM') AS order_month_name",
        f"quarter({date}) AS order_quarter",
    ]


def utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date. A plain cast would use the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def month_start(date: str) -> str:
    return f"trunc({date}, 'MONTH')"


def calendar_month_diff(end_date: str, start_date: str) -> str:
    """Compute the signed number of calendar months from ``start_date`` to ``end_date``, ignoring the day of month."""
    return f"((year({end_date}) - year({start_date})) * 12 + month({end_date}) - month({start_date}))"
