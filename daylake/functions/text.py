"""Column expressions over text: partner codes, URL parts, JSON lines, CSV fields.

All of them are compositions of Spark built-ins, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A partner code written as an integer: optional outer white space, an optional
# sign, digits and an optional fraction (which is truncated).
PARTNER_CODE_PATTERN = r"^\s*([+-]?\d+)(\.\d*)?\s*$"

# Partner code excluded from the identity table, and the recoding applied to
# the remaining codes (code -> key text).
EXCLUDED_PARTNER_CODES = (2010,)
PARTNER_KEY_RECODE = {4242: "42"}

# scheme://authority, then the path up to the first '?' or '#'.
_URL_PATH_PATTERN = r"^[^:/?#]*://[^/?#]*([^?#]*)"
# Host: between the first '://' and the next '/', '?', '#', ':' or the end.
_URL_HOST_PATTERN = r"://([^/?#:]*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def partner_code(text: Column | str) -> Column:
    """Read partner-code text as an int; null unless it has the integer form
    and fits in 32 bits.  A fraction is truncated toward zero."""
    digits = F.regexp_extract(_col(text), PARTNER_CODE_PATTERN, 1)
    return F.when(digits != "", digits).try_cast("int")


def partner_key(text: Column | str, code: Column | None = None) -> Column:
    """Identity key of a partner: recoded text for mapped codes, else the
    original text unchanged."""
    code = partner_code(text) if code is None else code
    expr = _col(text)
    for source, target in PARTNER_KEY_RECODE.items():
        expr = F.when(code == F.lit(source), F.lit(target)).otherwise(expr)
    return expr


def plain_id(text: Column | str) -> Column:
    """An id without outer spaces and with the letters A-Z as a-z."""
    return F.translate(F.trim(_col(text)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def is_blank(text: Column | str) -> Column:
    """True for text that is empty or only white space (null stays null)."""
    return _col(text).rlike(r"^\s*$")


def url_path(url: Column | str) -> Column:
    """Path of an absolute URL: after scheme://host, cut at '?' or '#';
    '/' when nothing follows the host; null without '://'."""
    u = _col(url)
    path = F.regexp_extract(u, _URL_PATH_PATTERN, 1)
    return F.when(u.contains("://"), F.when(path == "", F.lit("/")).otherwise(path))


def url_host(url: Column | str) -> Column:
    """Lower-cased host of a URL; null when the URL is null, empty or has no '://'."""
    u = _col(url)
    return F.when(u.contains("://"), F.lower(F.regexp_extract(u, _URL_HOST_PATTERN, 1)))


def is_json_object(line: Column | str) -> Column:
    """True when the text is exactly one JSON object in standard notation.

    The text becomes the first of two fields of another object, so a surplus closing brace or
    anything after the object shows up as a syntax error or a different number of fields.
    """
    fields = F.from_json(F.concat(F.lit('{"v":'), _col(line), F.lit(',"end":1}')), "map<string, string>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = (F.size(fields) == 2) & fields["end"].isNotNull() & F.ltrim(fields["v"]).startswith("{")
    return F.coalesce(whole, F.lit(False))
