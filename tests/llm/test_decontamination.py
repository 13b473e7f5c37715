"""Test that copied and re-parameterised benchmark items are detected without false positives, using synthetic texts."""

import re
from collections import Counter

import pytest

from tallyard.llm import decontamination, jobs
from tallyard.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
    add_tokens_and_template,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, get_final_plan, get_sample_folder

QUESTION_TEMPLATE = (
    "{a} walks {n} {unit} to the market and {b} walks {m} {unit} to the mill. If {c} then walks {k} {unit} back home, "
    "how much further has {d} walked than {e} by the evening?"
)
PASSAGE = "die straße war " + generate_text(3, 37)
SHORT_QUESTION = "name the largest ocean currents"


def question(a="Alice", b="Bob", n="12", m="7.5", unit="miles", **overrides):
    return QUESTION_TEMPLATE.format(
        **{
            "a": a,
            "b": b,
            "c": a,
            "d": a,
            "e": b,
            "n": n,
            "k": n,
            "m": m,
            "unit": unit,
            **overrides,
        }
    )


def wrap_in_random_text(text):
    return f"{generate_text(4, 30)}. {text} {generate_text(5, 30)}"


CASES = {
    "copied": (wrap_in_random_text(question()), [(0, False)]),
    "other values": (
        wrap_in_random_text(question("Zoë", "Ivan", "3,000", "forty", "km")),
        [(0, True)],
    ),
    "names swapped": (question("Bob", "Alice"), [(0, True)]),
    "inconsistent slots": (
        wrap_in_random_text(
            question("Zoë", "Ivan", "3", "4", "km", c="Omar", d="Lena", e="Zoë", k="9")
        ),
        [],
    ),
    "lower case": (wrap_in_random_text(question().lower()), [(0, False)]),
    "upper case and other spacing": (
        wrap_in_random_text(PASSAGE.upper().replace(" ", "!!\n")),
        [(1, False)],
    ),
    "a word inserted": (
        PASSAGE.replace(PASSAGE.split()[20], "and also this"),
        [(1, False)],
    ),
    "a long part": (
        wrap_in_random_text(" ".join(PASSAGE.split()[10:23])),
        [(1, False)],
    ),
    "a short part": (wrap_in_random_text(" ".join(PASSAGE.split()[10:22])), []),
    "a short item": (SHORT_QUESTION, [(2, False)]),
    "most of a short item": (
        wrap_in_random_text(SHORT_QUESTION.removesuffix("currents")),
        [],
    ),
    "two items far into a text": (
        f"{generate_text(6, 50_000)} {PASSAGE} {SHORT_QUESTION}",
        [(1, False), (2, False)],
    ),
    "twice with different values": (
        f"{question('Ann', 'Ben')} {question('Cem', 'Dan', '5')}",
        [(0, True)],
    ),
    "other figures": ("9 8 7 6 5 4 3 2 1 0 11 12 13 14 yes", []),
}


@pytest.fixture(scope="module")
def items(spark):
    texts = [
        question(),
        PASSAGE,
        SHORT_QUESTION,
        "yes",
        "",
        None,
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14",
    ]
    return documents(
        spark, [*enumerate(texts), (0, question())], "item_id long, text string"
    )


def test_template_has_typed_slots_aligned_with_tokens(spark):
    text = "Then Émile paid $1,250.50 for three Kilograms in the second hour."
    template, tokens = (
        add_tokens_and_template(documents(spark, [(1, text)]))
        .select("template", "tokens")
        .first()
    )
    assert (
        " ".join(template)
        == "then <name> paid <unit> <number> for <number> <unit> in the second hour"
    )
    assert (
        " ".join(tokens)
        == "then émile paid $ 1,250.50 for three kilograms in the second hour"
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_finds_leaks_with_and_without_broadcast_join(
    spark, items, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "_BROADCAST_BYTES", broadcast_bytes)
    leaks = find_leaks(
        documents(spark, enumerate(text for text, _ in CASES.values())), items
    )
    rows = sorted(leaks.collect())
    actual = {
        name: [(r.item_id, r.reparameterised) for r in rows if r.doc_id == i]
        for i, name in enumerate(CASES)
    }
    assert actual == {name: expected for name, (_, expected) in CASES.items()}
    assert [row.coverage for row in rows[:3]] == [1, 1, 1]

    plan = get_final_plan(leaks)
    assert ("BroadcastHashJoin" in plan) == bool(broadcast_bytes)
    assert not re.search("EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_slot_heavy_windows_count_in_runs_anchored_by_a_distinctive_window(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "_BROADCAST_BYTES", broadcast_bytes)
    # Synthetic benchmark questions.
    questions = [
        "Tom has 3 kg, Ann 5 kg and Bob 7 kg. How much in all?",
        f"Tom {generate_text(7, 12)} 1 2 3 4 5 5 5 5 5",
    ]
    texts = [
        wrap_in_random_text("Eva has 4 lb, Max 9 lb and Ida 2 lb. How much in all?"),
        wrap_in_random_text("Eva has 4 lb, Eva 9 km and Eva 2 oz. How much in all?"),
        wrap_in_random_text("Eva has 4 lb, Max 9 lb and Ida 2 lb. How odd!"),
        f"Eva has 4 lb, Max 9 lb and Ida. {generate_text(8, 9)} 9 lb and Ida 2 lb. How much in all?",
        f"Eva {generate_text(7, 12)} 11 12 13 14 15 16 17 18 19",
    ]
    benchmark = documents(spark, enumerate(questions), "item_id long, text string")
    leaks = find_leaks(documents(spark, enumerate(texts)), benchmark).drop("coverage")
    assert sorted(leaks.collect()) == [(0, 0, 15, True), (4, 1, 17, True)]


def test_keeps_edge_case_rows_and_drops_only_contaminated_rows(spark, items):
    clean_rows = make_edge_case_rows()
    contaminated_rows = [(50, PASSAGE), (None, SHORT_QUESTION), (None, SHORT_QUESTION)]
    docs = documents(spark, clean_rows + contaminated_rows)
    assert to_multiset(drop_contaminated(docs, items)) == to_multiset(
        documents(spark, clean_rows)
    )
    flags = Counter(
        (row.doc_id, row.contaminated, *row.item_ids)
        for row in flag_contamination(docs, items).collect()
    )
    assert flags == Counter(
        [(doc_id, False) for doc_id, _ in clean_rows]
        + [(50, True, 1)]
        + [(None, True, 2)] * 2
    )


def test_empty_tables(spark, items):
    assert flag_contamination(documents(spark, []), items).collect() == []
    assert (
        drop_contaminated(documents(spark, [(1, PASSAGE)]), items.limit(0)).count() == 1
    )


def test_job_flags_exactly_the_documents_containing_a_benchmark_item(spark):
    passages = [text.upper() for (text,) in read_sample_rows("benchmark", "text")]
    rows = read_sample_rows("documents", "doc_id", "text")
    expected = {
        doc_id: any(passage in text.upper() for passage in passages)
        for doc_id, text in rows
    }
    flags = jobs.benchmark_contamination(spark, get_sample_folder("sf0.001")).select(
        "doc_id", "contaminated"
    )
    assert dict(flags.collect()) == expected and any(expected.values())
