"""Text cleaning: numbers and ZIPs inside text, title case, place-name rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c) -> Column:
    """First number in the text, ignoring surrounding text and grouping commas.

    ``"8,708"`` gives 8708, ``"(-91.5"`` gives -91.5, text without digits null.
    """
    found = F.regexp_extract(_col(c), r"-?[0-9][0-9,]*(\.[0-9]+)?|-?\.[0-9]+", 0)
    return F.when(found != "", F.regexp_replace(found, ",", "").try_cast("double"))


def parse_zip5(c) -> Column:
    """Five-digit ZIP: the first five characters of the trimmed text when all are digits.

    ZIP+4 keeps its first five, ``"10012.0"`` gives ``10012``, ``"712"`` null.
    """
    head = F.substring(F.trim(_col(c)), 1, 5)
    return F.when(head.rlike(r"^[0-9]{5}$"), head)


def zip_class(c) -> Column:
    """Class of a raw ZIP text: null, zip5, zip9, short or other."""
    t = F.trim(_col(c))
    return (
        F.when(t.isNull() | (t == ""), F.lit("null"))
        .when(t.rlike(r"^[0-9]{5}$"), F.lit("zip5"))
        .when(t.rlike(r"^[0-9]{5}-[0-9]{4}$"), F.lit("zip9"))
        .when(t.rlike(r"^[0-9]{1,4}$"), F.lit("short"))
        .otherwise(F.lit("other"))
    )


def title_case(c) -> Column:
    """Upper-case each letter that starts a word, lower-case the rest.

    Words start after white space or a hyphen, so ``MELCHER-DALLAS`` gives
    ``Melcher-Dallas``. A space is put after every hyphen for ``initcap`` and
    taken out again, which restores the original spacing exactly.
    """
    spaced = F.regexp_replace(_col(c), "-", "- ")
    return F.regexp_replace(F.initcap(spaced), "- ", "-")


def replace_many(c, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply ``(regex, replacement)`` rules in order, each to all matches."""
    out = _col(c)
    for pattern, replacement in rules:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def strip_suffix(c, suffix: str) -> Column:
    """Remove a trailing literal suffix (and surrounding blanks)."""
    import re

    return F.trim(F.regexp_replace(F.trim(_col(c)), re.escape(suffix) + "$", ""))


# Place-name alias rules applied after punctuation is deleted, in this order:
# abbreviations are spelled out, the two-part name regains its hyphen, and a
# leading "Saint" goes back to the postal form "St.". Regions add their own.
PLACE_ALIASES: tuple[tuple[str, str], ...] = (
    ("St ", "Saint "),
    ("Ft ", "Fort "),
    ("Mt ", "Mount "),
    ("MelcherDallas", "Melcher-Dallas"),
    ("^Saint ", "St. "),
)


def _literal_rules(rules):
    import re

    out = []
    for pattern, replacement in rules:
        if pattern.startswith("^"):
            out.append(("^" + re.escape(pattern[1:]), replacement))
        else:
            out.append((re.escape(pattern), replacement))
    return out


def normalize_place_name(c, aliases: Sequence[tuple[str, str]] = PLACE_ALIASES) -> Column:
    """Canonical town name from a raw spelling.

    Removes `` (pt.)``, trims, title-cases, deletes punctuation (Unicode class
    ``P``), applies the alias rules in order (a pattern starting with ``^`` is
    anchored at the start, others match anywhere, case-sensitively), and finally
    upper-cases the letter after a leading ``Mc``: ``MCGREGOR`` gives ``McGregor``.
    """
    s = F.regexp_replace(_col(c), r" \(pt\.\)", "")
    s = title_case(F.trim(s))
    s = F.regexp_replace(s, r"\p{P}", "")
    s = replace_many(s, _literal_rules(aliases))
    return F.when(
        s.rlike("^Mc[a-z]"),
        F.concat(F.lit("Mc"), F.upper(F.substring(s, 3, 1)), F.substring(s, 4, 1 << 30)),
    ).otherwise(s)


def is_partial_place(c) -> Column:
    """True when the raw town text marks one county's part of a split town."""
    return F.instr(_col(c), " (pt.)") > 0
