"""Text expressions: white-space stripping, picker labels and regex checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode white space plus the four
# information separators U+001C-U+001F. A byte-order mark is not white space.
_WS = r"[\s\x1c-\x1f]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def strip_blank(col: Column | str) -> Column:
    """Removes leading and trailing white space (Spark's trim removes only spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def picker_label(name: Column | str, key: Column | str) -> Column:
    """`name (key)`, null when either part is null, as the dashboard pickers show it."""
    n = F.col(name) if isinstance(name, str) else name
    k = F.col(key) if isinstance(key, str) else key
    return F.concat(n, F.lit(" ("), k, F.lit(")"))


def search_regex(pattern: Column | str) -> Column:
    """The Java regex a search box term becomes: case-insensitive with Unicode case folding."""
    p = F.lit(pattern) if isinstance(pattern, str) else pattern
    return F.concat(F.lit("(?iu)"), p)


def regex_is_valid(regex: Column) -> Column:
    """True when `regex` compiles as a Java pattern, false when it does not.

    The check runs in the JVM with the same compiler `rlike` uses, so a pattern that passes
    here never fails the matching step.
    """
    compiled = F.call_function("try_reflect", F.lit("java.util.regex.Pattern"),
                               F.lit("compile"), regex)
    return regex.isNotNull() & compiled.isNotNull()


#: ASCII capitals, and the other characters that a search ignoring case takes for an ASCII letter.
_FOLDED = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ\u0130\u0131\u017f\u212a", "abcdefghijklmnopqrstuvwxyziisk")


def trigrams(text: Column) -> Column:
    """The distinct runs of three ASCII letters or digits in `text`, ignoring case."""
    return F.array_distinct(F.regexp_extract_all(F.translate(text, *_FOLDED), F.lit("(?=([a-z0-9]{3}))"), F.lit(1)))


def required_trigrams(pattern: Column) -> Column:
    """Trigrams that every text matching the regular expression `pattern` holds; possibly none.

    Patterns with groups, classes, alternatives, counts or escapes promise nothing here. In others,
    a character before `*` or `?` may be missing, and all plain runs between them must be there.
    """
    promises_nothing = pattern.rlike(r"[|()\[\]{}\\]")
    return F.when(promises_nothing, F.array().cast("array<string>")).otherwise(
        trigrams(F.regexp_replace(pattern, "(?s).[*?]", "\n")))
