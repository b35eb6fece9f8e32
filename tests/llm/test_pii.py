"""All addresses, numbers and credentials in this file are synthetic test data."""

import random
import re
import time
from hashlib import sha256

import numpy as np
import pytest

from pagefold.llm.boosting import BoostedTrees
from pagefold.llm.pii import default_detector, detect_pii, redact_pii, train_detector
from pagefold.llm.pii_examples import generate_synthetic_annotations
from pagefold.llm.pii_spans import find_validated_spans
from pagefold.llm.queries import personal_data
from tests.llm.support import make_df, read_table_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ANNOTATED_SCHEMA = "text string, spans array<struct<kind string, start long, end long>>"


def reference_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(
                digit if n % 2 == 0 else 2 * digit - 9 * (digit > 4)
                for n, digit in enumerate(digits)
            )
            valid_by_kind = {
                "ip": all(
                    int(octet) <= 255 for octet in re.findall("[0-9]+", match[0])
                ),
                "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }
            if valid_by_kind.get(kind, True):
                yield kind, *match.span()


def test_validated_spans_match_regex_reference():
    rng = random.Random(0)
    fragments = [*"ab@@..+ -()_é٣0019", "255", "256", "0007", "1.2", ".3.4"]
    fragments += ["4111 1111", "11111111", "x.y", "+49 30 1234567"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        assert sorted(find_validated_spans(text)) == sorted(reference_spans(text)), text


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9000, 3))
    true_probabilities = np.where(
        (features[:, 0] > 0) & (features[:, 1] < 0.5), 0.8, 0.1
    )
    labels = rng.random(9000) < true_probabilities
    trees = BoostedTrees.fit(features[:5000], labels[:5000], 12, 3).calibrated(
        features[5000:7000], labels[5000:7000]
    )
    assert (
        np.abs(trees.probabilities(features[7000:]) - true_probabilities[7000:]).mean()
        < 0.04
    )


def test_detector_has_high_recall_and_specificity_on_unseen_examples():
    is_true_positive, is_true_negative = [], []
    for text, pii_spans in generate_synthetic_annotations(2000, seed=1):
        detections = default_detector().find(text)
        if pii_spans:
            is_true_positive.append(
                any(
                    start <= pii_spans[0].start and pii_spans[0].end <= end
                    for _, start, end, _, _ in detections
                )
            )
        else:
            is_true_negative.append(
                all(is_validated for *_, is_validated in detections)
            )
    assert np.mean(is_true_positive) > 0.97 and np.mean(is_true_negative) > 0.97


@pytest.mark.parametrize(
    "text, redacted",
    [
        ("😀 Write to jo.doe@mail.example.", "😀 Write to [EMAIL]."),
        ("or jo [at] example [dot] org today", "or [EMAIL] today"),
        ("by josé@exämple.org now", "by [EMAIL] now"),
        (
            "ring (202) 555-0143 or +1 (202) 555-0199, 192.0.2.44",
            "ring [PHONE] or [PHONE], [IP]",
        ),
        ("from 2001:db8::8a2e:370 at 12:30:45", "from [IP] at 12:30:45"),
        ("paid with 4111 1111 1111 1112, sorry", "paid with [CARD], sorry"),
        ("to DE89 3704 0044 0532 0130 00 please", "to [ACCOUNT] please"),
        (
            'token = "0f1e2d3c4b5a69788796a5b4c3d2e1f001234567" ok',
            'token = "[SECRET]" ok',
        ),
        ("commit 0f1e2d3c4b5a69788796a5b4c3d2e1f001234567 ok", None),
        ("tracking 4111111111111112 sent", None),
        ("On 2021-03-14, 1 250 000 people met at example.com (1999-2004).", None),
    ],
)
def test_redaction_depends_on_format_and_context(text, redacted):
    assert default_detector().redact(text) == (redacted or text)


@pytest.mark.parametrize("unit", ["a", "7", "a@", "1.", "+1", "a1", "a.", ":", "1 "])
def test_detection_takes_linear_time_on_repetitive_input(unit):
    detector = default_detector()
    start = time.process_time()
    detector.find("@1 " + unit * 100_000 + " 1@")
    assert time.process_time() - start < 15


def test_handles_null_empty_duplicate_and_long_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (3, "x a@b.c"),
        (3, "x a@b.c"),
        (4, "word " * 300_000 + "a@b.c"),
    ]
    columns = detect_pii("text", default_detector())["end"], redact_pii(
        "text", default_detector()
    )
    expected = [
        ([len(text)] if text else [], text and text.replace("a@b.c", "[EMAIL]"))
        for _, text in rows
    ]
    assert make_df(spark, rows).select(*columns).collect() == expected
    assert make_df(spark, []).select(*columns).collect() == []


def test_training_on_custom_annotations_changes_redaction_policy(spark):
    without_phones = [
        (text, [s for s in spans if s.kind != "phone"])
        for text, spans in generate_synthetic_annotations(1500)
    ]
    text = "call (202) 555-0143 or write jo [at] example [dot] org, a@b.c"
    detector = train_detector(
        spark.createDataFrame([*without_phones, (None, None)], ANNOTATED_SCHEMA)
    )
    assert detector.redact(text) == "call (202) 555-0143 or write [EMAIL], [EMAIL]"
    assert train_detector(spark.createDataFrame([], ANNOTATED_SCHEMA)).redact(
        text
    ) == text.replace("a@b.c", "[EMAIL]")


def test_query_reports_all_validated_spans_and_ignores_plain_prose(
    spark, sample_archive
):
    results_by_doc = {
        row.doc_id: row for row in personal_data(spark, sample_archive).collect()
    }
    for document in read_table_rows(sample_archive, "documents"):
        row, text = results_by_doc.pop(document["doc_id"]), document["text"] or ""
        spans = sorted(reference_spans(text), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("@|[0-9]{2}", text) or not row.spans
    assert not results_by_doc
