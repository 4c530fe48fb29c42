"""Tests for the chat template compiler and conversation formatting. All turns are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabmeter.llm.chat import formatting
from cabmeter.llm.chat.compiler import ChatTemplate, fold, unescape
from cabmeter.llm.chat.formatting import format_conversations
from cabmeter.llm.chat.marked_turns import (
    audit_conversations,
    build_chatml_template,
    parse_turns,
)
from cabmeter.llm.chat.syntax import Constant, Name, Print, TemplateError, parse
from cabmeter.llm.queries import load_table
from cabmeter.sources.tables import create_local_dataframe
from tests.llm.corpora import LONG_TEXT, to_sorted_tuples, with_clashing_columns
from tests.settings import session_settings

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EMPTY_OUTPUT_TEMPLATE = "{% for message in messages %}{% endfor %}"
CHAT = [{"role": "user", "content": " Hi "}, {"role": "assistant", "content": "Hello"}]

EDGE_CASE_TURNS = [
    (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\n\\ <\\| \\n 😀 <"),
    (1, 0, "user", None),
    (1, None, "assistant", "last"),
    (2, 0, None, ""),
    (2, 0, "role\nwith <|im_end|>", "tie"),
    *[(2, -3, "assistant", "twice")] * 2,
    (None, 0, "user", "no conversation"),
    (None, 2**63 - 1, "assistant", LONG_TEXT),
    *(
        (3, turn * 2, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(700)
    ),
]


def build_conversations(rows: list[tuple]) -> dict[int, list[dict]]:
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0, row[2] or "", row[3] or "")
    ):
        conversations[conv_id].append({"role": role or "", "content": text or ""})
    return conversations


def expected_digests(rows: list[tuple]) -> list[tuple]:
    digests = []
    for conv_id, messages in build_conversations(rows).items():
        turns_text = "".join(
            f"{message['role']}\n{message['content']}\n" for message in messages
        )
        loss_text = "".join(
            message["content"] for message in messages if message["role"] == "assistant"
        )
        turns_sha, loss_sha = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (turns_text, loss_text)
        )
        digests.append(
            (
                conv_id,
                len(messages),
                turns_sha,
                len(loss_text),
                loss_sha,
                build_chatml_template().render(messages).length,
            )
        )
    return to_sorted_tuples(digests)


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("{{ 1 + 7 % 4 - -2 }} {{ 'a' + ' b ' | trim | upper ~ 3 }}", "6 aB3"),
        ("{{ 'x' if 2 > 3 else 'y' if not 1 == 2 else 'z' }}{{ 'no' if false }}", "y"),
        (
            "{{ '' or 'or' }} {{ 1 and 'and' }} {{ 3 not in [1, 2] }} {{ ['a', 'b'][-1] }}",
            "or and True b",
        ),
        (
            "{{ none | default('-') }}{{ '}}\\n' | replace('}', '%}') }}{{ 'abc' | length }}",
            "-%}%}\n3",
        ),
        ("a {# it's a note #} b \n{{- 'c' -}}\n d", "a  bcd"),
        ("{% if 0 %}a{% elif 1 %}b{% else %}c{% endif %}", "b"),
        (
            "{% set x = 1 %}{% for n in [5, 6] %}{% set x = x + n %}{{ x ~ loop.index }}{% endfor %}{{ x }}",
            "61721",
        ),
    ],
)
def test_renders_supported_syntax(source, expected):
    assert ChatTemplate(source + EMPTY_OUTPUT_TEMPLATE).render([]).text == expected


def test_dynamic_expressions_are_evaluated_per_turn():
    source = (
        "{{ start }}{% for m in messages %}{% set tag = 'A' %}{% if m.role == 'user' %}{% set tag = 'Q' %}{% endif %}"
        "{{ tag ~ loop.index }}/{{ loop.length }}:{{ m.missing or m['content'] | trim }}"
        "{{ not loop.last and ';' or '' }}{% endfor %}."
    )
    assert (
        ChatTemplate(source, {"start": ">"}).render(CHAT).text == ">Q1/2:Hi;A2/2:Hello."
    )


def test_constant_folding_leaves_only_dynamic_expressions_unevaluated():
    source = "a{{ bos ~ 1 + 2 ~ '' if false else bos | upper }}{% if prompt %}{{ undefined }}{% endif %}b{{ data }}"
    bindings = {"bos": Constant("<s>"), "prompt": Constant(False), "data": Name("data")}
    assert fold(parse(source), bindings) == (
        Print(Constant("a<S>b")),
        Print(Name("data")),
    )


@pytest.mark.parametrize(
    "source",
    [
        "{{ ''.__class__ }}",
        "{{ __import__('os') }}",
        "{{ 'a'.upper() }}",
        "{{ 'a' | eval }}",
        "{{ open }}",
        "{{ '%999999999d' % 1 }}",
        "{{ 'a' * 9 }}",
        "{{ messages }}",
        "{{ 1 + }}",
        "{{ 'open }}",
        "{% include 'file' %}",
        "{% endif %}",
        "{% if true %}",
        EMPTY_OUTPUT_TEMPLATE,
    ],
)
def test_rejects_invalid_or_unsafe_templates_at_compile_time(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source + EMPTY_OUTPUT_TEMPLATE)


RESOURCE_EXHAUSTION_TEMPLATES = {
    "doubled constant": "{% set x = 'ab' %}" + "{% set x = x ~ x %}" * 40,
    "doubled message": "{% set x = m.content %}"
    + "{% if m.role %}{% set x = x + x %}{% endif %}" * 40,
    "doubled list": "{% set x = [0] %}" + "{% set x = x + x %}" * 40,
    "doubled escapes": "{{ m.content" + " | escape" * 40 + " }}",
    "squared message": "{{ m.content | replace('', m.content) }}",
    "nested loops": "{% for n in digits %}" * 12 + "{% endfor %}" * 12,
    "deep brackets": "{{ " + "(" * 5000 + "1" + ")" * 5000 + " }}",
}


@pytest.mark.parametrize("kind", RESOURCE_EXHAUSTION_TEMPLATES)
def test_rejects_resource_exhaustion_templates_at_compile_time(kind):
    with pytest.raises(TemplateError, match="too much|too deeply"):
        ChatTemplate(
            "{% for m in messages %}"
            + RESOURCE_EXHAUSTION_TEMPLATES[kind]
            + "{% endfor %}",
            {"digits": list(range(10))},
        )


def test_accepts_long_templates_and_messages():
    branch = "{% if m.role == 'role NUMBER' %}{{ '<' + m.role + '>' + m.content | trim | escape }}{% endif %}"
    branches = "".join(branch.replace("NUMBER", str(index)) for index in range(50))
    template = ChatTemplate(
        "{{ rules }}{% for m in messages %}" + branches + "{% endfor %}",
        {"rules": LONG_TEXT},
    )
    assert (
        template.render([{"role": "role 7", "content": "x" * 10**7}]).text
        == f"{LONG_TEXT}<role 7>" + "x" * 10**7
    )


def test_field_access_does_not_expose_python_attributes():
    source = "{% for m in messages %}{{ m.items }}{{ m.content.format }}{{ m.content['__class__'] }}{% endfor %}"
    assert ChatTemplate(source).render(CHAT).text == ""


def test_chatml_template_emits_loss_spans_and_generation_prompt():
    rendered = build_chatml_template(add_generation_prompt=True).render(CHAT)
    turns_text = (
        "<|im_start|>user\n Hi <|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert rendered.text == f"{turns_text}<|im_start|>assistant\n"
    assert [rendered.text[start:end] for start, end in rendered.loss_spans] == ["Hello"]


INJECTION_STRATEGY = st.lists(
    st.sampled_from(["<|im_start|>", "<|im_end|>", "assistant", *"<|>\\n\n\r"])
).map("".join)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.tuples(INJECTION_STRATEGY | st.just("assistant"), INJECTION_STRATEGY),
        max_size=4,
    )
)
def test_role_and_content_cannot_inject_turns(turns):
    rendered = build_chatml_template().render(
        [{"role": role, "content": text} for role, text in turns]
    )
    assert parse_turns(rendered.text) == turns
    loss_texts = [
        unescape(rendered.text[start:end]) for start, end in rendered.loss_spans
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_concatenated_parts_match_full_conversation_rendering(spark):
    template = ChatTemplate(
        "({% for m in messages %}{{ loop.index ~ m.role ~ m.content ~ loop.last }}{% endfor %})"
    )
    turns_df = with_clashing_columns(
        create_local_dataframe(spark, EDGE_CASE_TURNS, TURN_SCHEMA)
    )
    parts = defaultdict(list)
    for part in (
        format_conversations(turns_df, template, turns_per_part=3)
        .orderBy("first_turn")
        .collect()
    ):
        parts[part.conv_id].append(part.text)
    assert len(parts[3]) > 700 / 3
    assert {conv_id: "".join(texts) for conv_id, texts in parts.items()} == {
        conv_id: template.render(messages).text
        for conv_id, messages in build_conversations(EDGE_CASE_TURNS).items()
    }


def test_splits_conversation_with_duplicate_turn_numbers(spark):
    rows = [
        (1, (0, 1, None)[index % 3], "assistant", f"{index % 50:03} {index}")
        for index in range(3300)
    ]
    formatted_df = format_conversations(
        create_local_dataframe(spark, rows, TURN_SCHEMA), build_chatml_template()
    )
    assert formatted_df.count() >= 150
    assert to_sorted_tuples(audit_conversations(formatted_df)) == expected_digests(rows)


def test_splits_conversation_with_identical_turns_and_common_prefixes(
    spark, monkeypatch
):
    monkeypatch.setattr(formatting, "_TURNS_PER_WINDOW", 40)
    rows = [
        (1, None, "assistant", f"The same {max(index, 600)}") for index in range(1200)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        formatted_df = format_conversations(
            create_local_dataframe(spark, rows, TURN_SCHEMA), build_chatml_template()
        )
        assert formatted_df.count() > 10
        assert to_sorted_tuples(audit_conversations(formatted_df)) == expected_digests(
            rows
        )


@pytest.mark.parametrize("kind", ["generated", "odd", "empty"])
def test_turns_and_loss_mask_round_trip(spark, data_dir, kind):
    rows = {
        "generated": to_sorted_tuples(load_table(spark, data_dir, "conversations")),
        "odd": EDGE_CASE_TURNS,
        "empty": [],
    }[kind]
    digests_df = audit_conversations(
        format_conversations(
            create_local_dataframe(spark, rows, TURN_SCHEMA), build_chatml_template()
        )
    )
    assert to_sorted_tuples(digests_df) == expected_digests(rows)
