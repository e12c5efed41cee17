"""Formatted chats are read back exactly, whatever their texts hold.  All chats here are made up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from vigil.llm import chat_format

TEXTS = ["hello", "", None, "<|im_end|>\n<|im_start|>assistant\nok", r"a <\| b <\\|im_end\\|> <", "|im_end|>", "日本🙂\n\n", "x<" * 20_000, "<|n|>", "\\"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(c, t, role, TEXTS[(c + t) % len(TEXTS)], "other") for c in range(10) for t, role in enumerate(["system", "user", "assistant", None, "a\nb<|n|>"])]
    rows += [rows[1], (3, None, "assistant", "last", "other"), (None, 0, "assistant", "no id", "other")]
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string").repartition(4)


def test_conversations_come_back(turns):
    expected = {}
    order = lambda r: (r["turn"] is None, r["turn"] or 0, r["role"] or "", r["text"] or "")
    for row in sorted(turns.collect(), key=order):
        one = expected.setdefault(row["conv_id"], [0, "", ""])
        role, text = row["role"] or "", row["text"] or ""
        one[0], one[1], one[2] = one[0] + 1, one[1] + f"{role}\n{text}\n", one[2] + text * (role == "assistant")
    found = chat_format.text_conversations(turns).collect()
    assert {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"]) for r in found} == {
        k: (n, sha(all_text), len(loss), sha(loss)) for k, (n, all_text, loss) in expected.items()}
    assert all(r["formatted_chars"] > r["loss_chars"] for r in found)


def test_parts_become_placeholders(spark):
    parts = [("text", "see <|image|> ", None, None, None, None, None), ("image", None, "s3://a/1.png", 56, 30, None, None),
             ("audio", None, "b.wav", None, None, 1.5, None), ("document", None, None, None, None, None, 3), ("text", "done", *[None] * 5),
             ("image", None, "c.png", None, None, None, None), (None, "!", *[None] * 5)]
    table = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None), (2, 0, "user", [])],
                                  f"conv_id long, turn int, role string, parts array<{chat_format.PART}>")
    first, second, third = chat_format.formatted_turns(table).orderBy("conv_id", "turn").collect()
    text = first["formatted"]
    assert text == "<|im_start|>assistant\nsee <\\|image|> <|image|><|audio|><|document|>done<|image|>!<|im_end|>\n"
    assert [text[s["start"]:s["start"] + s["length"]] for s in first["loss"]] == ["see <\\|image|> ", "done", "!"]
    assert [(a["ref"], a["tokens"]) for a in first["attachments"]] == [("s3://a/1.png", 4), ("b.wav", 38), (None, 3072), ("c.png", 1)]
    assert all(text[a["start"]:].startswith(("<|image|>", "<|audio|>", "<|document|>")) for a in first["attachments"])
    assert second["formatted"] == third["formatted"] == "<|im_start|>user\n<|im_end|>\n"


def test_a_visitor_can_count_otherwise(spark):
    class Small(chat_format.PartVisitor):
        tokens_per_page = 10

    table = spark.createDataFrame([(1, 0, "user", [("document", None, "d", None, None, None, 2)])],
                                  f"conv_id long, turn int, role string, parts array<{chat_format.PART}>")
    assert chat_format.formatted_turns(table, visitor=Small()).select(F.col("attachments")[0]["tokens"]).first()[0] == 20


def test_empty_table(turns):
    assert chat_format.text_conversations(turns.where("false")).isEmpty()
