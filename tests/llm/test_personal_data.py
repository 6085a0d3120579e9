"""Tests for PII detection and masking. All addresses, numbers and accounts are synthetic."""

import random
import re

from barframe.llm.personal_data import find_personal_data, mask_spans
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    uses_python_worker,
    with_conflicting_columns,
)

CARD_NUMBER = "4111 1111 1111 1111"


def _extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def _is_valid_card_number(match):
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(_extract_digits(match)))
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def _detect_spans(spark, texts):
    rows = find_personal_data(documents(spark, enumerate(texts))).collect()
    return [row.spans for row in sorted(rows)]


def test_high_confidence_kinds_match_reference_on_random_fragments(spark):
    fragments = [
        CARD_NUMBER,
        "a@b.c",
        "1.2.3.4",
        "+1 (555) 010-0199",
        "0255",
        "256",
        "😀",
        *"@.-+ _1aé\n",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(600)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        f"{CARD_NUMBER}1",
        "1.1.1.99999999999999999999",
    ]
    for text, spans in zip(texts, _detect_spans(spark, texts)):
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_RULES
        ] == reference_spans(text), text


def test_checksums_validate_matches_and_context_adjusts_confidence(spark):
    expected = {
        "pay DE89 3704 0044 0532 0130 00 NOW": [("iban", 4, 31, 0.85)],
        "iban GB82WEST12345698765432": [("iban", 5, 27, 1.0)],
        "pay GB83WEST12345698765432": [],
        f"it is {CARD_NUMBER}": [("card", 6, 25, 0.7)],
        f"{CARD_NUMBER} (Visa)": [("card", 0, 19, 1.0)],
        f"order {CARD_NUMBER}": [("card", 6, 25, 0.45)],
        f"card{' ' * 40}{CARD_NUMBER}": [("card", 44, 63, 0.7)],
        "card 4111 1111 1111 1112": [],
        "SSN 123-45-6789, 234-56-7890": [("ssn", 4, 15, 0.75), ("ssn", 17, 28, 0.75)],
        "part 123-45-6789": [],
        "ssn 666-45-6789": [],
        "call (555) 010-0199": [("local_phone", 5, 19, 0.65)],
        "call +1 (555) 010-0199": [("phone", 5, 22, 0.95)],
    }
    assert dict(zip(expected, _detect_spans(spark, expected))) == expected


def test_long_texts_avoid_stack_overflow_and_quadratic_runtime(spark):
    texts = [
        "1" * 10**6,
        "1 " * 500_000,
        "a" * 10**6,
        "a@b" + ".c" * 200_000,
        "é a@b.c " * 20_000,
    ]
    spans = _detect_spans(spark, texts)
    assert [len(doc_spans) for doc_spans in spans] == [0, 0, 0, 1, 20_000]
    assert spans[3][0].end == 400_003 and spans[4][-1][1:3] == (159_994, 159_999)


def test_masking_replaces_all_spans_and_preserves_other_text(spark):
    expected = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        f"😀 a@b.c\ufeff and {CARD_NUMBER}, é": "😀 <EMAIL>\ufeff and <CARD>, é",
        "1.2.3.4 then a@b.c": "<IP> then <EMAIL>",
        "1.2.3.4@5.6.7.8.org!": "<EMAIL>!",
        f"to a@b.c-{CARD_NUMBER} now": "to <EMAIL> now",
        "é a@b.c " * 100_000: "é <EMAIL> " * 100_000,
    }
    docs = with_conflicting_columns(documents(spark, enumerate(expected)), "s")
    masked_df = mask_spans(find_personal_data(docs))
    rows = sorted(masked_df.collect())
    assert [row.text for row in rows] == list(expected.values())
    assert_extra_columns_preserved(rows)
    assert not uses_python_worker(masked_df)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    edge_case_rows = [(None, None, None, None), (1, ""), (2, "a@b.c"), (2, "a@b.c")]
    result_df = find_personal_data(
        with_conflicting_columns(documents(spark, edge_case_rows), "spans")
    )
    rows = result_df.collect()
    assert sorted(len(row.spans) for row in rows) == [0, 0, 1, 1]
    assert_extra_columns_preserved(rows)
    assert not uses_python_worker(result_df)
    assert _detect_spans(spark, []) == []
