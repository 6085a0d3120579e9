"""PII detection: regexes find candidate spans, validators check them, and context words score them.

Detection is a single column expression, so it needs no shuffle and no Python UDF. The patterns are
possessive and only match from the beginning of a run, which keeps Java's regex engine linear and
avoids stack overflows on inputs such as a megabyte of digits.
"""

import codecs
import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    exists,
    expr,
    flatten,
    forall,
    format_string,
    get,
    greatest,
    least,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from barframe.llm.text import text_or_empty

SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, score: DOUBLE>>"

CONTEXT_WINDOW_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.25
# Words suggesting that a nearby number is not personal data.
NEGATIVE_CONTEXT_WORDS = (
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)


@dataclass(frozen=True)
class Recogniser:
    """Detection settings for one kind of personal data.

    A match of ``pattern`` that passes ``is_valid`` gets the base ``score``, boosted by nearby
    ``context`` words. If ``certain`` is set, matches are reported regardless of score. ``hint`` is
    a character present in every match, used as a prefilter to skip texts that lack it.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]
    certain: bool = False
    hint: str = ""


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _always_valid(match: Column) -> Column:
    return lit(True)


def _is_ip_address(match: Column) -> Column:
    octets = split(match, r"\.")
    return forall(octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True))


def _passes_luhn(match: Column) -> Column:
    return call_function("luhn_check", _extract_digits(match))


def _is_card_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(13, 19) & _passes_luhn(match)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_social_security_number(match: Column) -> Column:
    """Reject SSNs that are never issued: area 000, 666 or 900+, group 00, or serial 0000."""
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def _passes_mod_97(match: Column) -> Column:
    """Validate the ISO 13616 checksum: move the first four characters last, map A-Z to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(match, "^(.{4})(.*)$", "$2$1")
    return (
        aggregate(regexp_extract_all(rotated, lit("[^ ]"), 0), lit(0), update_remainder)
        == 1
    )


# Country codes by IBAN length. Matching the exact length prevents a trailing number or uppercase
# word from being consumed as part of the IBAN.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
)
_PHONE_CONTEXT_WORDS = ("call", "fax", "mobile", "phone", "tel", "telephone")

RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        score=0.8,
        context=("contact", "email", "mail"),
        certain=True,
        hint="@",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        score=0.6,
        context=("address", "client", "host", "ip"),
        certain=True,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card_number,
        score=0.7,
        context=("amex", "card", "credit", "debit", "mastercard", "visa"),
        certain=True,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone_number,
        score=0.6,
        context=_PHONE_CONTEXT_WORDS,
        certain=True,
        hint="+",
    ),
    Recogniser(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN_PATTERN})\b",
        _passes_mod_97,
        score=0.85,
        context=("account", "bank", "iban", "transfer"),
    ),
    Recogniser(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_social_security_number,
        score=0.4,
        context=("social security", "ssn"),
        hint="-",
    ),
    Recogniser(
        "local_phone",
        r"(?<![\w+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![\w-])",
        _always_valid,
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
        hint="-",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of each PII match in ``text``.

    Offsets are zero-based code point positions with an exclusive end. Spans are ordered by
    recogniser, then by start. Matches of one kind are leftmost and non-overlapping, and a match
    that fails validation is dropped without retrying its substrings. Different kinds may overlap.

    Rows are processed independently, so duplicates and nulls in other columns have no effect.
    Texts are never truncated; null or empty text has no spans. An existing ``spans`` is replaced.
    """
    text = text_or_empty()
    span_arrays = [
        _find_spans(text, recogniser, min_score) for recogniser in recognisers
    ]
    return docs.withColumn("spans", concat(*span_arrays))


def mask_spans(docs: DataFrame) -> DataFrame:
    """Mask the ``spans`` from :func:`find_personal_data` in ``text`` with labels like ``<EMAIL>``.

    Overlapping spans are merged and take the label of the earliest span, with ties going to the
    longest. Text without spans (including null or empty text) and all other columns are unchanged,
    so the offsets in ``spans`` still refer to the original text.
    """

    def build_masked_text(
        code_points: Column, spans: Column, max_ends: Column
    ) -> Column:
        def render_segment(span: Column, index: Column) -> Column:
            gap_start = coalesce(get(max_ends, index - 1), lit(0))
            label = format_string("<%s>", upper(span["kind"]))
            gap = _slice_code_points(code_points, gap_start, span["start"])
            return when(span["start"] >= gap_start, concat(gap, label))

        suffix = substr("text", element_at(max_ends, -1) + 1)
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    def mask(spans: Column) -> Column:
        max_ends = _prefix_scan(greatest, spans["end"])
        return _bind_once(
            _encode_utf32(col("text")),
            lambda code_points: _bind_once(
                max_ends, lambda ends: build_masked_text(code_points, spans, ends)
            ),
        )

    sorted_spans_sql = "sort_array(transform(spans, s -> struct(s.start, -s.end AS rank, s.end, s.kind)))"
    text = when(size("spans") > 0, _bind_once(expr(sorted_spans_sql), mask)).otherwise(
        col("text")
    )
    return docs.withColumn("text", text)


def _find_spans(text: Column, recogniser: Recogniser, min_score: float) -> Column:
    """Find one recogniser's spans by splitting the text into segments: gap, match, ..., gap."""

    def locate_matches(matches: Column) -> Column:
        gaps = split(text, recogniser.pattern)
        pairs = zip_with(gaps, matches, lambda gap, match: array(gap, match))
        segments = array_compact(flatten(pairs))
        spans = _bind_once(
            _encode_utf32(text),
            lambda code_points: _bind_once(
                segments,
                lambda parts: _validate_matches(code_points, parts, recogniser),
            ),
        )
        return when(exists(matches, recogniser.is_valid), spans)

    matches = regexp_extract_all(text, lit(recogniser.pattern), 0)
    spans = when(text.contains(recogniser.hint), _bind_once(matches, locate_matches))
    if not recogniser.certain:
        spans = F.filter(spans, lambda span: span["score"] >= min_score)
    return coalesce(spans, array().cast(SPANS_TYPE))


def _validate_matches(
    code_points: Column, segments: Column, recogniser: Recogniser
) -> Column:
    """Return a scored span for each valid match. Matches are the segments at odd indices."""

    def build_span(ends: Column, index: Column) -> Column:
        start, end = ends[index - 1], ends[index]
        score = _bind_once(
            _extract_context(code_points, start, end),
            lambda ctx: _score_context(ctx, recogniser),
        )
        return struct(
            lit(recogniser.kind).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            score.alias("score"),
        )

    match_indices = sequence(lit(1), size(segments) - 2, lit(2))
    valid_indices = F.filter(
        match_indices, lambda index: recogniser.is_valid(segments[index])
    )
    return _bind_once(
        _prefix_scan(
            operator.add, transform(segments, lambda segment: F.length(segment))
        ),
        lambda ends: transform(valid_indices, lambda index: build_span(ends, index)),
    )


def _extract_context(code_points: Column, start: Column, end: Column) -> Column:
    """Return the context window before and after a span."""
    before = _slice_code_points(
        code_points, greatest(start - CONTEXT_WINDOW_CHARS, lit(0)), start
    )
    return concat_ws(
        " ", before, _slice_code_points(code_points, end, end + CONTEXT_WINDOW_CHARS)
    )


def _encode_utf32(text: Column) -> Column:
    """Encode as fixed-width UTF-32, since slicing a string or array by offset would rescan it."""
    return encode(text, "UTF-32")


def _slice_code_points(code_points: Column, start: Column, end: Column) -> Column:
    """Decode the text between two offsets. Prepending a BOM stops the decoder stripping the text's."""
    excerpt = substring(code_points, 4 * start + 1, 4 * (end - start))
    return decode(concat(lit(codecs.BOM_UTF32_BE), excerpt), "UTF-32")


def _score_context(context: Column, recogniser: Recogniser) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        pattern = "|".join(map(re.escape, words)) or "(?!)"
        return context.rlike(rf"(?i)\b(?:{pattern})\b").cast("int")

    score = (
        recogniser.score
        + CONTEXT_BONUS * contains_any(recogniser.context)
        - CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(greatest(least(score, lit(1.0)), lit(0.0)), 4)


def _prefix_scan(combine: Callable[[Column, Column], Column], values: Column) -> Column:
    """Compute running sums or maxima of counts in O(n log n); appending would be O(n^2)."""

    def scan_step(acc: Column, step: Column) -> Column:
        def get_lagged(index: Column) -> Column:
            return coalesce(get(acc, index - F.pow(2, step).cast("int")), lit(0))

        return transform(acc, lambda value, index: combine(value, get_lagged(index)))

    steps = sequence(lit(0), log2(size(values)).cast("int"))
    return aggregate(steps, values, scan_step)


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it in higher-order functions."""
    return transform(array(value), body)[0]
