"""Column expressions that read and clean the text fields of an incident extract.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The text the extracts use for a missing value, and the label that replaces every missing text.
SENTINEL = "NULL"
MISSING_LABEL = "No especificado"

# A decimal number, optionally signed and padded with blanks: '7', '-34.61', '7.9', '.5'.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *$"

# Accepted date spellings: year first, with '-' or '/' between the parts, or eight digits.
YMD_SEPARATED = r"^[0-9]{4}(-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2}\z"
YMD_COMPACT = r"^[0-9]{8}\z"

# Accented Latin letters, and the letters that they are without their marks.
_ACCENTED = {
    chr(c): bases for c in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]
    if len(marks := unicodedata.normalize("NFD", chr(c))) > 1 and len(bases := marks[0]) == 1
}

# A character that ends a run of letters for title-casing: anything but a letter or a combining mark.
_NOT_LETTER = r"[^\p{L}\p{M}]"
# A character other than a letter, a combining mark or a blank.
_NOT_LETTER_OR_BLANK = r"[^\p{L}\p{M} ]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd_date(c: Column | str) -> Column:
    """Parse year-month-day text into a date; other spellings and impossible dates give null.

    The pattern check fixes the shape, so the conversion itself is Spark's plain date cast of
    'yyyy-m-d' text, which rejects impossible dates such as '2021-02-30'.
    """
    c = _col(c)
    compact = F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))
    return (
        F.when(c.rlike(YMD_SEPARATED), F.translate(c, "/", "-").try_cast("date"))
        .when(c.rlike(YMD_COMPACT), compact.try_cast("date"))
    )


def parse_date_as(c: Column | str, pattern: str) -> Column:
    """Parse text in one given form, such as 'dd/MM/yyyy'; anything else gives null."""
    return F.try_to_date(_col(c), pattern)


def flag_is_true(c: Column | str, true_text: str = "SI") -> Column:
    """Exactly ``true_text`` is true, any other text false, and null stays null."""
    return _col(c) == F.lit(true_text)


def text_to_double(c: Column | str) -> Column:
    """Read a decimal number; text that is not one (including the sentinel and empty text) gives null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))


def text_to_int(c: Column | str) -> Column:
    """Read a decimal number and truncate it toward zero ('7.9' gives 7); out-of-range values give null."""
    return text_to_double(c).try_cast("int")


def decimal_floor(c: Column | str, places: int) -> Column:
    """A decimal number times 10 to the ``places``, rounded down, exactly: '-34.6122' to 3 places gives -34613.

    The digits are taken from the text, as binary fractions would shift some numbers. Other text, and numbers
    too large for a long, give null.
    """
    c = _col(c)
    whole = F.regexp_extract(c, r"^ *[+-]?([0-9]*)", 1)
    fraction = F.regexp_extract(c, r"[.]([0-9]*)", 1)
    scaled = F.concat(whole, F.rpad(F.substring(fraction, 1, places), places, "0")).try_cast("bigint")
    cut = F.substring(fraction, places + 1, 1 << 30).rlike("[1-9]").cast("bigint")
    return F.when(c.rlike(DECIMAL_TEXT), F.when(c.rlike("^ *-"), -scaled - cut).otherwise(scaled))


def plain_letters(c: Column | str) -> Column:
    """The text in lower case, without accents and surrounding blanks, for comparing names."""
    bare = F.regexp_replace(F.translate(_col(c), "".join(_ACCENTED), "".join(_ACCENTED.values())), r"\p{M}", "")
    return F.lower(F.regexp_replace(bare, r"^\s+|\s+$", ""))


def is_missing_text(c: Column | str, sentinel: str = SENTINEL) -> Column:
    """True for a null, an empty text or the missing-value text."""
    c = _col(c)
    return c.isNull() | c.isin("", sentinel)


def fill_missing_text(df: DataFrame, label: str = MISSING_LABEL, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace null, empty and sentinel values in every text column (or the given ones) by ``label``."""
    names = (
        list(columns)
        if columns is not None
        else [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    )
    return df.withColumns(
        {n: F.when(is_missing_text(n), F.lit(label)).otherwise(F.col(n)) for n in names}
    )


def repair_by_rule(
    target: Column | str, key: Column | str, rules: Mapping[str, str], when_value: str = MISSING_LABEL
) -> Column:
    """Where ``target`` equals ``when_value``, take the value the rules give for ``key``; else keep it."""
    target, key = _col(target), _col(key)
    out = None
    for key_value, new_value in rules.items():
        cond = (target == F.lit(when_value)) & (key == F.lit(key_value))
        out = F.when(cond, F.lit(new_value)) if out is None else out.when(cond, F.lit(new_value))
    return target if out is None else out.otherwise(target)


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the others.

    Any non-letter (blank, dot, hyphen, digit) ends a run, so 'VILLA NORTE-SUR' gives 'Villa Norte-Sur'.
    Spark's ``initcap`` starts a word only after a blank, which is the rule itself for text of letters
    and blanks. Other text has every non-letter surrounded by blanks first; ``initcap`` then runs and
    the added blanks are removed again.
    """
    c = _col(c)
    spaced = F.regexp_replace(c, f"({_NOT_LETTER})", " $1 ")
    general = F.regexp_replace(F.initcap(spaced), f" ({_NOT_LETTER}) ", "$1")
    return F.when(c.rlike(_NOT_LETTER_OR_BLANK), general).otherwise(F.initcap(c))
