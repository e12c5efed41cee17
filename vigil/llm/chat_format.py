"""Chat messages of typed parts as training text, with attachments, token counts and a loss mask.

A message holds parts: text, image, audio or document.  A visitor has one method for each kind and gives what
stands for the part in the text: the text itself, or a placeholder in its place, with the attachment's
reference and the number of tokens that a model will put there.  Every turn becomes

    <|im_start|>role
    content<|im_end|>

and the turns of a conversation, put together in order, are its training text.  Texts can hold such control
strings themselves.  They get a backslash after their ``<``, one more than they have, so that reading back
finds each text as it was and no text can end its own turn.

Each turn is a row of its own, so a conversation of any length is formatted in parallel.  Null roles and texts
count as empty ones.  Turns without a number come last; rows with equal numbers are ordered by role and text, and
repeated rows are repeated turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.tables import slices, stored

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
TRAINED_ROLE = "assistant"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*)<\|im_end\|>\n", re.DOTALL)


def escaped(text: Column) -> Column:
    """The text with one more backslash in each ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class PartVisitor:
    """What stands for a part in the text: ``chars``, and for attachments ``ref`` and ``tokens``.

    Subclass it for a model with other placeholders or token counts.  Unknown sizes count as the least one.
    """

    patch_pixels = 28
    audio_tokens_per_second = 25
    tokens_per_page = 1024

    def text(self, part: Column) -> Column:
        return self._piece(escaped(part["text"]))

    def image(self, part: Column) -> Column:
        across, down = (F.ceil(F.coalesce(part[side], F.lit(1)) / self.patch_pixels) for side in ("width", "height"))
        return self._piece(F.lit("<|image|>"), part["ref"], across * down)

    def audio(self, part: Column) -> Column:
        return self._piece(F.lit("<|audio|>"), part["ref"], F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * self.audio_tokens_per_second))

    def document(self, part: Column) -> Column:
        return self._piece(F.lit("<|document|>"), part["ref"], F.coalesce(part["pages"], F.lit(1)) * self.tokens_per_page)

    def visit(self, part: Column) -> Column:
        """The piece of a part by its type; parts of other types count as text."""
        kind = part["type"]
        return (F.when(kind == "image", self.image(part)).when(kind == "audio", self.audio(part))
                .when(kind == "document", self.document(part)).otherwise(self.text(part)))

    @staticmethod
    def _piece(chars: Column, ref: Column | None = None, tokens: Column | None = None) -> Column:
        attached = F.lit(tokens is not None)
        return F.struct(chars.alias("chars"), (F.lit(None) if ref is None else ref).cast("string").alias("ref"),
                        F.greatest(F.lit(0) if tokens is None else tokens, F.lit(0)).cast("long").alias("tokens"),
                        attached.alias("attached"))


def text_part(text: str) -> Column:
    """Parts of a message that is only text."""
    names = [x.split(":") for x in PART[len("struct<"):-1].split(",")]
    values = {"type": F.lit("text"), "text": F.col(text)}
    return F.array(F.struct(*(values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in names)))


def formatted_turns(messages: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts",
                    visitor: PartVisitor | None = None) -> DataFrame:
    """One row per message: ``conv_id``, ``turn``, ``formatted``, ``loss`` and ``attachments``.

    ``loss`` lists the stretches of ``formatted`` (start and length in characters) that a model is trained on: the
    texts of the assistant.  ``attachments`` lists reference, place and token count of every placeholder, in order.
    """
    visitor = visitor or PartVisitor()
    header = F.concat(F.lit("<|im_start|>"), F.replace(escaped(F.col(role)), F.lit("\n"), F.lit("<|n|>")), F.lit("\n"))
    ends = F.aggregate("_pieces", F.array(F.length("_header")),
                       lambda found, piece: F.concat(found, F.array(F.element_at(found, -1) + F.length(piece["chars"]))))
    placed = F.transform("_pieces", lambda piece, i: F.struct(
        F.get("_ends", i).alias("start"), F.length(piece["chars"]).alias("length"), piece["ref"].alias("ref"),
        piece["tokens"].alias("tokens"), piece["attached"].alias("attached")))
    trained = F.filter("_placed", lambda x: ~x["attached"] & (x["length"] > 0) & (F.col("_role") == TRAINED_ROLE))
    return (messages.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("_role"),
                            header.alias("_header"),
                            F.transform(F.coalesce(parts, F.array().cast(f"array<{PART}>")), visitor.visit).alias("_pieces"))
            .withColumn("_ends", ends).withColumn("_placed", placed)
            .select("conv_id", "turn",
                    F.concat("_header", F.array_join(F.col("_pieces.chars"), ""), F.lit("<|im_end|>\n")).alias("formatted"),
                    F.transform(trained, lambda x: F.struct(x["start"], x["length"])).alias("loss"),
                    F.transform(F.filter("_placed", lambda x: x["attached"]),
                                lambda x: F.struct(x["ref"], x["start"], x["tokens"])).alias("attachments")))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and content of a formatted turn; placeholders stay as they are."""
    role, content = TURN.fullmatch(formatted).groups()
    return unescaped(role.replace("<|n|>", "\n")), unescaped(content)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation as read back from its formatted turns.

    ``turns_sha256`` covers role and content of each turn, each followed by a newline, and ``loss_sha256`` all text
    under the loss mask.  Turns stream through in order, so a long conversation needs no more memory than a short one.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, started = None, False
        done: list[tuple] = []
        for batch in slices(batches, "formatted"):
            for conv_id, formatted, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss"))):
                if not started or conv_id != current:
                    if started:
                        done.append((current, n, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars))
                    current, started = conv_id, True
                    n = loss_chars = chars = 0
                    turns_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
                role, content = read_turn(formatted)
                turns_hash.update(f"{role}\n{content}\n".encode())
                for span in loss:
                    text = unescaped(formatted[span["start"]:span["start"] + span["length"]])
                    loss_hash.update(text.encode())
                    loss_chars += len(text)
                n, chars = n + 1, chars + len(formatted)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
                done = []
        if started:
            done = [(current, n, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars)]
            yield pa.RecordBatch.from_arrays([pa.array(c, batch.schema.field("conv_id").type if i == 0 else None)
                                              for i, c in enumerate(zip(*done))], names)

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "formatted")
            .select("conv_id", "formatted", "loss")
            .mapInArrow(digests, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                 "formatted_chars long"))


def text_conversations(conversations: DataFrame) -> DataFrame:
    """Format a table of plain-text turns, store the result, and describe each conversation as read back from it."""
    messages = conversations.select("conv_id", "turn", "role", text_part("text").alias("parts"))
    return conversation_digests(stored(formatted_turns(messages)))
