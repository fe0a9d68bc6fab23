"""SQL expressions for missing values, label and header normalization, case and accent folding, and CSV parsing."""

import sys
import unicodedata
from collections.abc import Iterable
from functools import cache

# Placeholder strings that export tools write for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Matches Latin-1 text that is already trimmed and title-cased: capitalized words separated by ASCII non-letters.
_CLEAN_LABEL_PATTERN = r"^(?! )(?:[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]*+(?![A-ZÀ-Þ])|[ -@])*+(?<! )\z"

# Matches a CSV field and its trailing comma. Possessive quantifiers prevent a stack overflow on long fields.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def to_sql_literals(values: Iterable[str]) -> str:
    """Format ``values`` as a comma-separated list of SQL string literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )


def is_missing(text: str) -> str:
    """Check whether ``text`` is null, empty or an exact match for a missing-value marker, without trimming."""
    return f"({text} IS NULL OR {text} IN ({to_sql_literals(MISSING_MARKERS)}))"


def missing_to_null(text: str) -> str:
    return f"IF({text} IN ({to_sql_literals(MISSING_MARKERS)}), NULL, {text})"


def strip_text(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return rf"regexp_replace({text}, r'(?U)^\s++|(?<!\s)\s++\z', '')"


def title_case(text: str) -> str:
    """Capitalize every sequence of letters, as in ``Next-Day`` and ``2Nd Day``.

    ``initcap`` alone treats only spaces as word boundaries. The lambda also makes Spark compile a
    label-cleaning projection into many small methods instead of one that is too large for the JIT.
    """
    tokens = rf"regexp_extract_all({text}, r'\p{{L}}+|\P{{L}}+', 0)"
    return f"array_join(transform({tokens}, run -> initcap(run)), '')"


def normalize_label(text: str) -> str:
    """Trim and title-case a raw label, or return null if missing. Already normalized labels take a fast path."""
    return (
        f"CASE WHEN {is_missing(text)} THEN NULL"
        f" WHEN {text} RLIKE r'{_CLEAN_LABEL_PATTERN}' THEN {text}"
        f" ELSE {title_case(strip_text(text))} END"
    )


def normalize_header(text: str) -> str:
    """Convert a header to a column name: trim, lowercase and replace each space or hyphen with an underscore."""
    return f"translate(lower({strip_text(text)}), ' -', '__')"


def fold_case_and_accents(text: str) -> str:
    """Build a comparison key so that ``Café`` matches ``CAFE``, preserving whitespace and punctuation."""
    accented, unaccented = (
        to_sql_literals([characters]) for characters in _build_accent_table()
    )
    # Uppercasing turns ß into SS. Apply it first, as Catalyst would optimize it away directly inside ``lower``.
    uppercased = f"upper(replace({text}, 'ẞ', 'ß'))"
    return rf"lower(regexp_replace(translate({uppercased}, {accented}, {unaccented}), r'\p{{Mn}}+', ''))"


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return the characters that decompose into one base character plus any combining marks, and their bases."""
    bases = {
        character: [
            part
            for part in unicodedata.normalize("NFD", character)
            if unicodedata.category(part) != "Mn"
        ]
        for character in filter(
            unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
        )
    }
    accent_map = {
        character: base[0]
        for character, base in bases.items()
        if len(base) == 1 and base != [character]
    }
    return "".join(accent_map), "".join(accent_map.values())


def decode_latin1(content: str) -> str:
    """Decode bytes as Latin-1. The input may be string-typed, since Spark's text source leaves bytes undecoded."""
    return f"decode(CAST({content} AS BINARY), 'ISO-8859-1')"


def strip_carriage_return(line: str) -> str:
    """Remove a single trailing carriage return left by a CRLF line ending."""
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def parse_csv_fields(line: str) -> str:
    """Parse a CSV line into an array of unquoted fields.

    ``from_csv`` needs the number of columns in advance, which varies between exports.
    """
    unquote = (
        """f -> IF(f LIKE '"%"', replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    parsed_fields = f"transform(regexp_extract_all(concat({line}, ','), r'{_CSV_FIELD_PATTERN}', 1), {unquote})"
    return f"""IF(contains({line}, '"'), {parsed_fields}, split({line}, ','))"""
