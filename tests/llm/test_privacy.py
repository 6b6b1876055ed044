"""All addresses, numbers and names in these tests are synthetic."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rainledger.llm import privacy, queries
from rainledger.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from rainledger.llm.tables import read_table
from tests.executions import traffic
from tests.llm.corpus import (
    TEXT_SCHEMA,
    to_multiset,
    make_edge_case_texts,
    generate_text,
    table,
    with_conflicting_columns,
)


def passes_luhn(digits):
    weighted = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


def reference_spans(text):
    """Find identifier spans with naive regexes, which take quadratic time on long character runs."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    spans = []
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: (span[1], IDENTIFIER_KINDS.index(span[0])))


TEXT_FRAGMENTS = [
    *"a_@.-+ (0٣",
    "a@b.c",
    "1.2.3",
    "255",
    "256",
    "0004",
    "4111 1111",
    "1111-1111",
    "+1 555",
]


@settings(database=None, deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == reference_spans(text)


def test_scans_long_character_runs_in_linear_time():
    assert (
        find_identifiers("a" * 500_000 + "@ " + "7" * 500_000 + " +1" + " " * 500_000)
        == []
    )
    assert find_identifiers("0" * 9000 + ".1.2.3") == [("ip", 0, 9006)]


@pytest.fixture(scope="module")
def letters():
    """Return documents where "Quillon" identifies one email's owner and "Dunmarsh" is common."""
    email_variants = ["q@mail.example", "Q@Mail.example"]
    pii_texts = [
        f"{generate_text(n, 9)} Quillon of Dunmarsh, {email_variants[n % 2]} 😀"
        for n in range(8)
    ]
    duplicates = ["Ottoline has +1 (555) 010-0199."] * 6
    clean_texts = [f"{generate_text((n, 'other'), 300)} of Dunmarsh" for n in range(60)]
    return [
        *enumerate(
            [
                *pii_texts,
                *duplicates,
                "Quillon is also a part of a sword.",
                *clean_texts,
            ]
        )
    ]


def test_generalises_only_words_that_disclose_an_entity(spark, letters):
    rows = [*letters, *make_edge_case_texts()]
    documents = with_conflicting_columns(table(spark, TEXT_SCHEMA, rows))
    result = privacy.redact_personal_data(documents)
    expected = [
        *(
            (n, f"{generate_text(n, 9)} [NAME] of Dunmarsh, [EMAIL] 😀")
            for n in range(8)
        ),
        # Neither word appears in any other text, so both disclose the phone number.
        *((n, "[NAME] [WORD] [PHONE].") for n in range(8, 14)),
        *rows[14:],
    ]
    assert to_multiset(result) == to_multiset(
        with_conflicting_columns(table(spark, TEXT_SCHEMA, expected))
    )


def test_disclosure_threshold_is_fraction_of_information_content(
    spark, letters, without_broadcasts
):
    # The name discloses log(75 / 9), or 94.7% of the email's information content of log(75 / 8).
    documents = table(spark, TEXT_SCHEMA, letters)
    for threshold, expected_kinds in [(0.94, ["term", "email"]), (0.95, ["email"])]:
        spans_df = privacy.find_personal_data(
            documents, privacy.RedactionPolicy(disclosure=threshold)
        )
        assert [span.kind for span in dict(spans_df.collect())[0]] == expected_kinds


def test_handles_listed_names_overlapping_spans_and_term_removal(spark, letters):
    rows = [*letters, (None, "Pay +4111 1111 1111 14 or ask 10.0.0.1@host.example")]
    policy = privacy.RedactionPolicy(names=("ottoline", "Otto"), generalise=False)
    texts = dict(
        privacy.redact_personal_data(table(spark, TEXT_SCHEMA, rows), policy).collect()
    )
    assert texts[0] == f"{generate_text(0, 9)}  of Dunmarsh, [EMAIL] 😀"
    assert texts[8] == "[NAME]  [PHONE]."
    assert texts[None] == " [PHONE]   [EMAIL]"


def test_generalises_unique_name_next_to_unique_email(spark):
    clean_texts = [f"Write to us at {generate_text(n, 5)}" for n in range(20)]
    documents = table(
        spark,
        TEXT_SCHEMA,
        enumerate(["Write to Ysolde at y@mail.example", *clean_texts]),
    )
    expected = ["Write to [NAME] at [EMAIL]", *clean_texts]
    assert to_multiset(privacy.redact_personal_data(documents)) == to_multiset(
        enumerate(expected)
    )


def test_counts_duplicate_texts_once(spark, letters):
    duplicates = [(n, "Quillon is also a part of a sword.") for n in range(100, 149)]
    texts = dict(
        privacy.redact_personal_data(
            table(spark, TEXT_SCHEMA, letters + duplicates)
        ).collect()
    )
    assert texts[0] == f"{generate_text(0, 9)} [NAME] of Dunmarsh, [EMAIL] 😀"


def test_generalises_name_far_from_its_email(spark):
    def make_text(n, name, email):
        return f"{name} {generate_text(n, 5 if n < 4 else 200)} {email}"

    clean_texts = [generate_text(n, 200) for n in range(60)]
    rows = enumerate(
        [*(make_text(n, "Ysolde", "y@mail.example") for n in range(10)), *clean_texts]
    )
    expected = [*(make_text(n, "[NAME]", "[EMAIL]") for n in range(10)), *clean_texts]
    assert to_multiset(
        privacy.redact_personal_data(table(spark, TEXT_SCHEMA, rows))
    ) == to_multiset(enumerate(expected))


def test_does_not_shuffle_non_disclosing_words(spark, without_broadcasts):
    common_text = " ".join(f"common{n}" for n in range(200))
    pii_texts = [f"{common_text} Owner{n} u{n}@mail.example" for n in range(60)]
    clean_texts = [" ".join(f"rare{n}x{i}" for i in range(200)) for n in range(60)]
    with traffic(spark) as metrics:
        texts = dict(
            privacy.redact_personal_data(
                table(spark, TEXT_SCHEMA, enumerate(pii_texts + clean_texts))
            ).collect()
        )
    assert texts == dict(
        enumerate([f"{common_text} [CODE] [EMAIL]"] * 60 + clean_texts)
    )
    assert 0 < max(metrics.shuffles) < 60 * 200 / 2


@pytest.mark.parametrize(
    "policy",
    [privacy.RedactionPolicy(), privacy.RedactionPolicy(disclosure=0.5, smoothing=2)],
)
def test_risky_words_match_brute_force_reference(spark, policy):
    rng, texts = random.Random(3), []
    for _ in range(150):
        owners = {int(rng.paretovariate(0.7)) for _ in range(rng.choice([0, 1, 1, 2]))}
        words = [f"w{int(rng.paretovariate(0.4))}" for _ in range(8)]
        names = [f"name{owner}" for owner in owners if rng.random() < 0.8]
        texts.append(
            " ".join([*words, *names, *(f"u{owner}@mail.example" for owner in owners)])
        )
    rows = [
        *enumerate([*texts, *texts[:20], "", None]),
        *enumerate(texts[:30]),
        (None, texts[1]),
    ]

    distinct_docs = [set((text or "").split()) for text in {text for _, text in rows}]
    doc_freq = Counter(word for doc in distinct_docs for word in doc)
    cooccurrences = Counter(
        (entity, word) for doc in distinct_docs for entity in doc for word in doc
    )

    def discloses(word, entity):
        prior = doc_freq[entity] / len(distinct_docs)
        smoothing = policy.smoothing
        posterior = (cooccurrences[entity, word] + smoothing * prior) / (
            doc_freq[word] + smoothing
        )
        return math.log(posterior / prior) >= -policy.disclosure * math.log(prior)

    def redact(text):
        words = text.split()
        entities = {word: "[EMAIL]" for word in words if "@" in word}
        risky_words = {
            word: "[CODE]"
            for word in words
            for entity in entities
            if discloses(word, entity)
        }
        return " ".join((risky_words | entities).get(word, word) for word in words)

    expected = [(doc_id, text and redact(text)) for doc_id, text in rows]
    assert to_multiset(
        privacy.redact_personal_data(table(spark, TEXT_SCHEMA, rows), policy)
    ) == to_multiset(expected)


def test_handles_empty_input(spark):
    assert privacy.redact_personal_data(table(spark, TEXT_SCHEMA)).collect() == []


def test_spans_match_reference_on_sample_corpus(spark, sample_tables):
    folder = sample_tables / "sf0.01"
    texts = dict(read_table(spark, folder, "documents")["doc_id", "text"].collect())
    result = queries.personal_data(spark, folder).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    assert any(row.spans for row in result)
    for row in result:
        spans = reference_spans(texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        )
        assert row.base_sha256 == sha256(serialised_spans.encode()).hexdigest()
        assert (
            ",".join(span for span in row.spans.split(",") if "term" not in span)
            == serialised_spans
        )
