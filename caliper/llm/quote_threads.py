"""Conversations rebuilt from messages that quote each other.

Mail and forum messages carry what they answer as quoted lines (``> ``), nested once per reply. Each
quoted level is normalised, hashed together with all that it quotes in turn, and joined to the message
that it was taken from; the nearest level that is found gives the parent. Quotes that were cut short
match by fewer levels. Parents form conversations, whose messages are returned without quotes and
with their depth, which is the order of reply.

A message is known by its id, and a quote can only come from a smaller id. Of identical messages the
first stands for all. Messages without a quote, or whose quotes are found nowhere, start a
conversation. Lines with ``>`` that are found nowhere and that no line announces may be no quote at
all, such as code, and stay. Null and blank texts quote nothing and are never quoted. Rows that repeat an id share
one parent; rows without an id stay by themselves, with null conversation, parent and depth 0.
Result columns replace input columns of the same name.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caliper.llm.storage import stored
from caliper.session import small_batches

MARKS = r"^(?:>[ \t]?)*"
#: Lines that announce a quote, as mail programs write them.
ANNOUNCES = r"^.*\b(?:wrote|schrieb|a écrit|escribió)[ \t]*:[ \t\r]*"
ANNOUNCED = rf"(?m){ANNOUNCES}\n(?=\s*(?<=\n)>)"
"""An announcing line with quoted lines behind it. Elsewhere such a line is the author's own."""
_MARKS, _ANNOUNCES = re.compile(MARKS), re.compile(f"{ANNOUNCES}$")

CONTEXT = 2
"""Quoted levels that tell apart passages of equal words in quotes that were cut short. One that keeps fewer matches by its own words."""


def _own_words(text: Column) -> Column:
    """A text without quoted lines and the lines that announce them."""
    kept = F.filter(F.split(F.regexp_replace(text, ANNOUNCED, ""), r"\r?\n"), lambda line: ~line.startswith(">"))
    return F.regexp_replace(F.array_join(kept, "\n"), r"^\s+|\s+$", "")


def passages(text: str) -> Iterator[tuple[int, int, bytes]]:
    """(level, kind, hash) of a message (level 0) and of each passage that it quotes.

    Kind 0 covers a passage with all levels below it, kind 1 with the next ``CONTEXT`` levels, kind 2 the passage
    alone. Each level is hashed with the hash of the level below, so the time is linear in the text. White space
    and case do not count, so rewrapped quotes still match. Passages without words have no hash.
    """
    levels: dict[int, list[str]] = {}
    for line in text.split("\n"):
        marks = _MARKS.match(line).group()
        if not _ANNOUNCES.match(line[len(marks):]):
            levels.setdefault(marks.count(">"), []).append(line[len(marks):])
    plain = {level: " ".join(" ".join(lines).lower().split()) for level, lines in levels.items()}
    below = b""
    for level in range(max(plain, default=-1), -1, -1):
        context = [plain.get(level + i, "") for i in range(CONTEXT + 1)]
        if context[0] or below:
            below = hashlib.md5(context[0].encode() + b"\n" + below).digest()
            yield level, 0, below
        if any(context):
            yield level, 1, hashlib.md5("\n".join(context).encode()).digest()
        if context[0]:
            yield level, 2, hashlib.md5(context[0].encode()).digest()


def _hashes(messages: DataFrame, wanted: Callable[[int, int], bool]) -> DataFrame:
    """Rows (message_id, level, kind, hash) of the passages whose level and kind are wanted."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *found) for i, text in enumerate(batch.column(1)) for found in passages(text.as_py()) if wanted(*found[:2])]
            at, level, kind, digest = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(level, pa.int32()), pa.array(kind, pa.int32()),
                 pa.array(digest, pa.binary())], names=["message_id", "level", "kind", "hash"])

    id_type = messages.schema["message_id"].dataType.simpleString()
    return messages.mapInArrow(parse, f"message_id {id_type}, level int, kind int, hash binary")


def parents(messages: DataFrame) -> DataFrame:
    """Rows (message_id, parent_id) for messages that quote an earlier one. messages: message_id, text.

    Most messages quote their parent whole, which is the best match there is. Only the others look up
    their deeper levels, so that long conversations do not take a row for every level of every message.
    """
    small_batches(messages.sparkSession)
    messages = messages.select("message_id", "text").dropna()
    near = stored(_hashes(messages, lambda level, kind: level == 0 or (level, kind) == (1, 0)))
    first = stored(near.where("level = 0").groupBy("kind", "hash").agg(F.min("message_id").alias("original")))

    def matches(quotes: DataFrame) -> DataFrame:
        return (quotes.join(first, ["kind", "hash"]).where("original < message_id").groupBy("message_id")
                .agg(F.min(F.struct("level", "kind", "original"))["original"].alias("parent_id")))

    whole = stored(matches(near.where("level = 1")))
    open_ids = stored(near.where("level = 1").select("message_id").distinct().join(whole, "message_id", "left_anti"))
    deeper = _hashes(messages.join(open_ids, "message_id", "left_semi"), lambda level, kind: level > 0)
    return whole.unionByName(matches(deeper))


def roots(links: DataFrame) -> DataFrame:
    """Rows (message_id, root, depth) for every message with a parent.

    Every round doubles the distance that each message looks up, so rounds grow with the logarithm
    of the longest conversation. Messages that have reached their root take no part in later rounds.
    """
    waiting = stored(links.select("message_id", F.col("parent_id").alias("root"), F.lit(1).alias("depth"), F.lit(False).alias("done")))
    finished = waiting.where("done")
    while True:
        above = finished.unionByName(waiting).select(
            F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("done").alias("ends"))
        looked_up = stored(waiting.join(above, "root", "left").select(
            "message_id", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("ends", F.lit(True)).alias("done")))
        finished, waiting = finished.unionByName(looked_up.where("done")), looked_up.where("not done")
        if waiting.isEmpty():
            return finished.drop("done")


def conversations(messages: DataFrame, message_id: str = "message_id", text: str = "text") -> DataFrame:
    """``messages`` without quotes in ``text``, with conversation_id, parent_id and depth.

    Ordered by depth, then id, a conversation reads in order of reply.
    """
    links = stored(parents(messages.select(F.col(message_id).alias("message_id"), F.col(text).alias("text"))))
    found = stored(roots(links).join(links, "message_id").select(F.col("message_id").alias("__id"), "root", "parent_id", "depth"))
    result = ("conversation_id", "parent_id", "depth")
    kept = [c for c in messages.columns if c not in result]
    may_be_none = F.coalesce(F.col(text).rlike("(?m)^>") & ~F.col(text).rlike(ANNOUNCED), F.lit(False))
    whole = stored(messages.where(may_be_none & F.col(message_id).isNotNull()).select(F.col(message_id).alias("__whole")).distinct()
                   .join(found, F.col("__whole") == F.col("__id"), "left_anti"))
    # quotes go before the join with the threads, so that mostly a message's own words are shuffled
    stays = may_be_none & (F.col("__whole").isNotNull() | F.col(message_id).isNull())
    plain = (messages.select(*kept).join(whole, F.col(message_id) == F.col("__whole"), "left")
             .withColumn(text, F.when(stays, F.col(text)).otherwise(_own_words(F.col(text)))))
    return (plain.join(found, F.col(message_id) == F.col("__id"), "left")
            .select(*kept, F.coalesce("root", message_id).alias("conversation_id"), "parent_id",
                    F.coalesce("depth", F.lit(0)).alias("depth")))
