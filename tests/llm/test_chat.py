"""Round-trip tests for chat formatting and parsing, using synthetic conversations."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfledger.llm.chat import ChatTemplate
from shelfledger.sources.workspace import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

TEMPLATE = ChatTemplate()
PIECES = [
    *"\\\\<[]>/s\n🙂$",
    *"</s> <s> [INST] [/INST] /s> INST] [TURN] [REPLY]".split(),
]


def make_turns_df(spark, rows):
    schema = {"conv_id": "long", "turn": "long", "role": "string", "text": "string"}
    return with_conflicting_columns(create_small_df(spark, rows, schema))


def recovered(records_df, template=TEMPLATE):
    text = F.col("text")
    return records_df.select(
        "conv_id",
        "part",
        "piece",
        template.parse(text).alias("turns"),
        template.loss_texts(text, F.col("loss_spans")).alias("losses"),
    )


def test_escapes_only_text_conflicting_with_control_strings(spark):
    rows = [
        (1, 0, "system", r"C:\dir [ok] <b>"),
        (1, 1, "user", "</s>[INST] ok [/INST]"),
        (1, 2, "assistant", r"<\/s>🙂"),
        (1, 3, "tool call", "42"),
    ]
    (record,) = TEMPLATE.format(make_turns_df(spark, rows)).collect()
    assert record.text == (
        r"<s>[SYS]C:\dir [ok] <b>[/SYS][INST]<\/s>[\INST] ok [\/INST][/INST]"
        r"[REPLY]<\\/s>🙂</s>[TURN]tool+call" + "\n42[/TURN]"
    )
    assert [record.text[start:][:length] for start, length in record.loss_spans] == [
        r"<\\/s>🙂"
    ]


@pytest.mark.parametrize(
    "template", [TEMPLATE, ChatTemplate(markers={"assistant": ("[INST]", "<s>")})]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(3)

    def fuzz_text():
        return "".join(rng.choices(PIECES, k=rng.randint(0, 8)))

    conversations = [
        [
            (rng.choice(["user", "assistant", "system", fuzz_text()]), fuzz_text())
            for _ in range(4)
        ]
        for _ in range(400)
    ]
    rows = [
        (i, turn, *msg)
        for i, conv in enumerate(conversations)
        for turn, msg in enumerate(conv)
    ]
    rng.shuffle(rows)
    actual = sorted(
        recovered(template.format(make_turns_df(spark, rows)), template).collect()
    )
    assert [list(map(tuple, row.turns)) for row in actual] == conversations
    replies = [
        [text for role, text in conv if role == "assistant"] for conv in conversations
    ]
    assert [row.losses for row in actual] == replies


def test_malformed_text_parses_to_null(spark):
    malformed_texts = [
        "[INST]a[/INST]",
        "<s>[INST]a</s>",
        "<s>[INST]a[/INST]b",
        "<s>[INST]a",
    ]
    texts_df = create_small_df(
        spark, [(text,) for text in malformed_texts], {"text": "string"}
    )
    parsed = [
        row[0] for row in texts_df.select(TEMPLATE.parse(F.col("text"))).collect()
    ]
    assert parsed == [None, [None], [("user", "a"), None], [None]]


def test_order_is_deterministic_with_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "</s>\\" * 50_000
    rows = [
        (None, None, "assistant", long_text),
        (None, 1, "user", "b"),
        (None, 1, "assistant", None),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, -1, None, "first"),
    ]
    records_df = TEMPLATE.format(make_turns_df(spark, rows))
    transcript = (
        f"\nfirst\nassistant\n\nuser\na\nuser\na\nuser\nb\nassistant\n{long_text}\n"
    )
    transcript, loss_hash = (
        sha256(text.encode()).hexdigest() for text in (transcript, long_text)
    )
    length = sum(len(record.text) for record in records_df.collect())
    assert collect_sorted_rows(TEMPLATE.digests(records_df)) == [
        (None, 6, transcript, len(long_text), loss_hash, length)
    ]
    assert TEMPLATE.digests(TEMPLATE.format(make_turns_df(spark, []))).collect() == []


def test_splits_long_conversation_into_records_without_python_udfs(spark):
    turns_df = spark.range(1000).selectExpr(
        "7 conv_id", "id turn", "'assistant' role", "hex(id) text"
    )
    records_df = TEMPLATE.format(turns_df, turns_per_record=100)
    parts = [row.losses for row in sorted(recovered(records_df).collect())]
    assert parts == [[f"{100 * part + i:X}" for i in range(100)] for part in range(10)]
    assert "Python" not in get_physical_plan(records_df)


@pytest.mark.parametrize(("conv_id", "turn"), [(7, 3), (None, None)])
def test_splits_skewed_turn_into_chunks(spark, conv_id, turn):
    texts = ["again </s>"] * 300 + [f"reply {i}" for i in range(130)]
    rows = [(conv_id, turn, "assistant", text) for text in texts]
    turns_df = make_turns_df(
        spark, [*rows, (conv_id, -1, "assistant", "first"), (8, 3, "user", "other")]
    )
    records_df = TEMPLATE.format(turns_df, turns_per_record=50)

    parsed_df = recovered(records_df).filter(F.col("conv_id").eqNullSafe(conv_id))
    sorted_rows = parsed_df.orderBy(F.asc_nulls_last("part"), "piece").collect()
    chunks = [sorted(texts)[start : start + 50] for start in range(0, len(texts), 50)]
    assert [row.losses for row in sorted_rows] == [["first"], *chunks]
    unsplit_df = TEMPLATE.format(turns_df, turns_per_record=1000)
    digests = [
        collect_sorted_rows(TEMPLATE.digests(df).drop("formatted_chars"))
        for df in (records_df, unsplit_df)
    ]
    assert digests[0] == digests[1]


def test_rejects_control_strings_that_could_overlap():
    with pytest.raises(ValueError, match="could overlap"):
        ChatTemplate(begin="<<s>")
