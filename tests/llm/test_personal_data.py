"""Tests for PII detection and masking. Addresses and numbers are fake or published examples."""

import hashlib
import random
import re
from collections import Counter

from tests.llm.made_up import run_sql
from tests.support import rows
from vitrine.llm.personal_data import BASE_KINDS, find_personal_data, mask_personal_data
from vitrine.llm.queries import personal_data_spans

MASKING_CASES = {
    "😀 kit.09@mail.example.com.": "😀 [EMAIL].",
    "at 10.0.0.255, not 10.0.0.256": "at [IP], not 10.0.0.256",
    "4111 1111 1111 1111 but 4111111111111112": "[CARD] but 4111111111111112",
    "call +1 (555) 010-0199 or +1 23": "call [PHONE] or +1 23",
    "+1 (555) 010-0199 4111111111111111": "[ADJOINED_PHONE] [ADJOINED_CARD]",
    "josé.68@correo.example.es": "[UNICODE_EMAIL]",
    "kit [AT] example (dot) org": "[SPELLED_EMAIL]",
    "ftp://kit:pw@host/x http://host/@kit": "ftp://[URL_LOGIN]@host/x http://host/@kit",
    "2001:db8::8a2e:370 at 10:30:15 std::abs": "[IPV6] at 10:30:15 std::abs",
    "at 12b Old Mill Road, on the Road": "at [STREET_ADDRESS], on the Road",
    "GB82 WEST 1234 5698 7654 32 GB00WEST12345698765432": "[IBAN] GB00WEST12345698765432",
    "BE68 5390 0754 7034 SOON": "[IBAN] SOON",
    "Tel.: 030/1234567, hotel 12345678": "Tel.: [LOCAL_PHONE], hotel 12345678",
    "Account no. 12345678; 12345678": "Account no. [ACCOUNT]; 12345678",
    "SSN: 078-05-1120, SSN 000-05-1120": "SSN: [NATIONAL_ID], SSN 000-05-1120",
    "passport X1234567, passport OFFICE": "passport [PASSPORT], passport OFFICE",
    "Version 2.0. costs 1 + 2 @ 3": "Version 2.0. costs 1 + 2 @ 3",
    "": "",
    None: "",
}


def base_spans_by_patterns(text):
    def get_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def passes_luhn(digits):
        return (
            sum(sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(digits[::-1]))
            % 10
            == 0
        )

    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": bool,
        r"[0-9]+(\.[0-9]+){3}": lambda m: max(map(int, m.split("."))) <= 255,
        r"[0-9]([ -]?[0-9])+": lambda m: 12 <= len(get_digits(m)) <= 19
        and passes_luhn(get_digits(m)),
        r"\+[0-9][ ().0-9-]+[0-9]": lambda m: 9 <= len(get_digits(m)) <= 15,
    }
    spans = sorted(
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, is_valid) in enumerate(validators.items())
        for match in re.finditer(pattern, text if kind_index or "@" in text else "")
        if is_valid(match[0])
    )
    return [(start, end, BASE_KINDS[kind_index]) for start, kind_index, end in spans]


def test_masks_each_pii_type_without_false_positives(documents):
    masked_df = documents(MASKING_CASES).select("text", mask_personal_data("text"))
    assert dict(rows(masked_df)) == MASKING_CASES


def test_anchor_expansion_matches_full_text_regex_scan(documents):
    rng = random.Random(1)
    fragments = [
        *"0123456789@@++.....--  ()aZé😀_",
        "25",
        "255.1.",
        "0042",
        "x.y",
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(4_000)]
    actual = rows(documents(texts).select("doc_id", find_personal_data("text")))
    base_spans = [
        [tuple(span) for span in spans if span.kind in BASE_KINDS]
        for _, spans in actual
    ]
    assert base_spans == list(map(base_spans_by_patterns, texts))
    assert {span[2] for spans in base_spans for span in spans} == set(BASE_KINDS)


def test_long_runs_of_anchors_take_linear_time(documents):
    texts = [
        f"{fragment * 50_000} kit@example.org"
        for fragment in ("1", "a@", "+1", "1.", ":", "+(", "a")
    ]
    spans_df = documents(texts).select(find_personal_data("text").alias("spans"))
    assert rows(spans_df.selectExpr("element_at(spans, -1).kind")) == [
        ("email",)
    ] * len(texts)


def test_query_returns_base_span_counts_and_digests(spark, text_dir):
    def build_expected_row(doc_id, text):
        spans = base_spans_by_patterns(text or "")
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        counts = (sum(span[2] == kind for span in spans) for kind in BASE_KINDS)
        return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()

    actual = Counter(rows(personal_data_spans(spark, text_dir).drop("spans")))
    docs = run_sql("SELECT doc_id, text FROM documents", text_dir)
    assert actual == Counter(build_expected_row(*row) for row in docs)
