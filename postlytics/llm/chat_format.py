"""Chats as training text, rebuilt from an event log.

A chat service logs what happens, not what is left in the end: replies arrive
in deltas, messages are edited, replies are generated again. The log is
partitioned by message, put in sequence, and folded into the final text. The
chat template then marks turns and roles. Control strings inside messages are
escaped, so that no message can end its own turn, and the original text can
be restored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.llm.tables import stored

START, END = "<|im_start|>", "<|im_end|>"
# Strings that mark turns here or in other common templates.
CONTROL = [START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
LEARNED_ROLE = "assistant"

DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"


def fold_events(events: DataFrame) -> DataFrame:
    """The final text of every message.

    ``events`` has conv_id, message (anything that orders the messages of a
    conversation), role, seq, kind and text. A ``delta`` adds its text, an
    ``edit`` replaces all text so far, ``regenerate`` discards it before new
    deltas. Events may arrive in any order and repeatedly. Null text is empty.
    Returns conv_id, message, role and text.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conv_id", "message").agg(F.max("role").alias("role"), F.array_sort(F.collect_set(event)).alias("log"))
    restart = F.array_max(F.transform(F.filter("log", lambda e: e["kind"] != DELTA), lambda e: e["seq"]))
    since = F.filter("log", lambda e: (e["kind"] != REGENERATE) & (restart.isNull() | (e["seq"] >= restart)))
    return log.select("conv_id", "message", "role", F.array_join(F.transform(since, lambda e: e["text"]), "").alias("text"))


def escape(text: Column) -> Column:
    """Break up control strings with a mark after their first character. Backslashes get a mark of their own."""
    text = F.replace(text, F.lit("\\"), F.lit("\\/"))
    for control in CONTROL:
        text = F.replace(text, F.lit(control), F.lit(control[0] + "\\." + control[1:]))
    return text


def unescape(text: str) -> str:
    return text.replace("\\.", "").replace("\\/", "\\")


def render(messages: DataFrame) -> DataFrame:
    """One piece of training text for each message, with the range that the model learns from.

    The pieces of a conversation, in the order of ``message``, make up its
    text. Returns conv_id, message, piece, learn_from and learn_to (code
    points in the piece, end exclusive; equal where nothing is learned).
    """
    head = F.concat(F.lit(START), F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("\\-")), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    learned = F.when(F.col("role") == LEARNED_ROLE, F.char_length(body)).otherwise(0)
    return messages.select("conv_id", "message", F.concat(head, body, F.lit(END + "\n")).alias("piece"),
                           F.char_length(head).alias("learn_from"), (F.char_length(head) + learned).alias("learn_to"))


def format_chats(events: DataFrame) -> DataFrame:
    """Fold an event log, write the formatted chats to the shared folder, and return them as in ``render``."""
    return stored(render(fold_events(events)), "chats")


def parse(piece: str) -> tuple[str, str]:
    """Role and text of a formatted message."""
    role, text = piece[len(START):-len(END) - 1].split("\n", 1)
    return unescape(role.replace("\\-", "\n")), unescape(text)


def summarise(formatted: DataFrame) -> DataFrame:
    """What formatted chats hold, read back from their text: a row for each conversation.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, each
    followed by a line break), loss_chars, loss_sha256 (the learned text,
    unescaped) and formatted_chars. Digests need the turns in order, but no
    task holds more than one turn and the running digests.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "message")
    return ordered.select("conv_id", "piece", "learn_from", "learn_to").mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def rows(done: list) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.record_batch([pa.array(list(c), k) for c, k in zip(zip(*done) if done else [[]] * 6, kinds)], names)

    state = None
    for batch in batches:
        done = []
        for conv, piece, a, b in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if state is None or state[0] != conv:
                if state:
                    done.append((*state[:2], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]))
                state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = parse(piece)
            learned = unescape(piece[a:b])
            state[1] += 1
            state[2].update(f"{role}\n{text}\n".encode())
            state[3] += len(learned)
            state[4].update(learned.encode())
            state[5] += len(piece)
        yield rows(done)
    if state:
        yield rows([(*state[:2], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5])])
