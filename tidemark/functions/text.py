"""Text normalisation and tokenisation for news summaries.

Cleaning lower-cases with Unicode case mapping and deletes every character
that is not a Unicode letter, number, underscore or white space; white space
is kept as it is. Tokens are the maximal runs of two or more letters, numbers
or underscores, in text order, minus the stop word list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters removed by cleaning (Java regex, Unicode classes).
NON_WORD_PATTERN = r"[^\p{L}\p{N}_\p{IsWhite_Space}]"
# A token: two or more letters, numbers or underscores in a row.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
# The stop words of the sentiment features: the article "the" and the ten
# digits. Digits can never form a token (tokens have two or more characters),
# so only "the" ever removes anything.
STOP_WORDS = ["the", "0", "1", "2", "3", "4", "5", "6", "7", "8", "9"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_text(col: Column | str) -> Column:
    """Lower-case, then delete everything but letters, numbers, underscores and white space."""
    return F.regexp_replace(F.lower(_c(col)), NON_WORD_PATTERN, "")


def word_tokens(cleaned: Column | str) -> Column:
    """Tokens of already cleaned text, stop words removed; empty text gives []."""
    found = F.regexp_extract_all(F.coalesce(_c(cleaned), F.lit("")), F.lit(TOKEN_PATTERN), F.lit(0))
    return F.filter(found, lambda t: ~t.isin(STOP_WORDS))


def clean_tokens_sql(text_col: str) -> str:
    """The same cleaning and tokenising as a SQL expression (for ML pipelines)."""
    stop = ", ".join(f"'{w}'" for w in STOP_WORDS)
    cleaned = f"regexp_replace(lower({text_col}), '{NON_WORD_PATTERN.replace(chr(92), chr(92) * 2)}', '')"
    pattern = TOKEN_PATTERN.replace("\\", "\\\\")
    return (f"filter(regexp_extract_all(coalesce({cleaned}, ''), '{pattern}', 0), "
            f"t -> NOT array_contains(array({stop}), t))")


def label_name(index: Column | str, labels: list[str], unknown: str = "unknown") -> Column:
    """Map a class index (0, 1, 2 ...) to its name; anything else maps to ``unknown``."""
    names = F.array(*[F.lit(x) for x in labels])
    idx = _c(index).cast("int")
    return F.coalesce(F.when((idx >= 0) & (idx < len(labels)), F.get(names, idx)), F.lit(unknown))


def parse_json(text: Column, schema: T.StructType, many: bool = False) -> Column:
    """The one JSON object that ``text`` holds, or null; with ``many``, the one array, with null for elements that aren't objects.

    The parser stops after the first value it finds. So the text is parsed as the first of two elements of an array, the other
    one being a checksum of the text: it is only there if the text is one whole value, as no text holds its own
    checksum. Quoted ``NaN`` and ``Infinity`` are text, not numbers.
    """
    item = T.StructType([*schema.fields, T.StructField("_end", T.LongType())])
    if not many:
        return _whole(text, item, '{"_end":%}', lambda end: end["_end"])
    # Elements of several kinds can't be parsed as objects; as variants they can be told apart.
    mixed = _whole(text, T.ArrayType(T.VariantType()), "[%]", lambda end: F.try_variant_get(F.get(end, 0), "$", "bigint"))
    objects = F.transform(mixed, lambda e: F.when(F.schema_of_variant(e).startswith("OBJECT"), F.from_json(F.to_json(e), item)))
    return F.coalesce(_whole(text, T.ArrayType(item), '[{"_end":%}]', lambda end: F.get(end, 0)["_end"]), objects)


def _whole(text: Column, kind: T.DataType, end: str, checksum) -> Column:
    """``text`` as a ``kind``, if it is followed by ``end``, which holds the checksum at ``%``."""
    before, after = end.split("%")
    both = F.from_json(F.concat(F.lit("["), text, F.lit("," + before), F.xxhash64(text), F.lit(after + "]")), T.ArrayType(kind), {"allowNonNumericNumbers": "false"})
    # As the argument of a function, the parsed value is computed once, also where it is exploded.
    return F.get(F.transform(F.array(both), lambda found: F.when((F.size(found) == 2) & (checksum(found[1]) == F.xxhash64(text)), found[0])), 0)
