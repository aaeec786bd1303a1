"""BPE encoding and decoding of whole corpora through a table of distinct words.

Spark splits the texts into the words that the tokenizer would split off itself. Each distinct
word is encoded once, and its ids return to every place where the word stands. Decoding looks up
each id's piece and joins the pieces.

Null texts are encoded as empty ones. Rows may repeat or lack ids: texts are told apart by their
number in a stored table. Result columns replace input columns of the same name.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caliper.llm import words as word_table
from caliper.llm.storage import stored
from caliper.session import small_batches

#: How byte-level BPE splits text into words; white space is Unicode's.
WORD = (r" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
        r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+")


def read_tokenizer(path: str) -> str:
    """A tokenizer file's JSON text without truncation and padding."""
    with open(path, encoding="utf-8") as f:
        return json.dumps(json.load(f) | {"truncation": None, "padding": None})


def default_tokenizer() -> str:
    """The byte-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def split_words(text: Column, tokenizer: str) -> Column:
    """The words of a text in order; together they are the text. Special tokens are words of their own."""
    special = "|".join(re.sub(r"([^\w\s])", r"\\\1", t["content"]) for t in json.loads(tokenizer)["added_tokens"])
    plain = lambda part: F.regexp_extract_all(part, F.lit(WORD), F.lit(0))
    text = F.coalesce(text, F.lit(""))
    if not special:
        return plain(text)
    parts = F.split(text, f"(?={special})|(?<={special})")
    return F.when(text.rlike(special), F.flatten(F.transform(
        parts, lambda p: F.when(p.rlike(f"^(?:{special})$"), F.array(p)).otherwise(plain(p))))).otherwise(plain(text))


def encoded_words(words: DataFrame, tokenizer: str) -> DataFrame:
    """Rows (word, n) with the ids of each word."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(tokenizer)
        for batch in batches:
            ids = [e.ids for e in model.encode_batch(batch.column(0).to_pylist(), add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.list_(pa.int32()))], names=["word", "n", "ids"])

    return words.mapInArrow(encode, "word string, n long, ids array<int>")


def _packed(numbers: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Whole numbers below 2^21 as one binary value per list, in one to three bytes each: small ones are the most frequent."""
    size = 1 + (numbers >= 1 << 7) + (numbers >= 1 << 14)
    ends = np.concatenate([[0], np.cumsum(size)])
    out = np.zeros(ends[-1], np.uint8)
    for k in range(3):
        has = size > k
        out[ends[:-1][has] + k] = (numbers[has] >> 7 * k & 127) | np.where(size[has] > k + 1, 128, 0)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(ends[starts].astype(np.int32)), pa.py_buffer(out)])


def _unpacked(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists, and how many each list has."""
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    last = data < 128
    starts = np.flatnonzero(np.concatenate([[True], last[:-1]])) if len(data) else np.zeros(0, np.int64)
    value = data.astype(np.int64) & 127
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    numbers = np.add.reduceat(value << 7 * place, starts) if len(data) else value
    ends = np.cumsum(pc.binary_length(packed).to_numpy())
    return numbers, np.diff(np.concatenate([[0], np.concatenate([[0], np.cumsum(last)])[ends]]))


def encode(docs: DataFrame, tokenizer: str, text: str = "text", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of ``text``, column ``ids``, in place of the text.

    A text travels as its words' places in the table of frequent words; the other words are joined
    with the table of all words and come back in order of position. ``decoded`` names a column for
    the text that the ids stand for, looked up where the ids are put together.
    """
    small_batches(docs.sparkSession)
    words = split_words(F.col(text), tokenizer)
    table = stored(encoded_words(word_table.distinct_words(words, docs), tokenizer))
    frequent = word_table.frequent(table).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    share = docs.sparkSession.sparkContext.broadcast
    known = share(_column(frequent, "word", pa.string()))
    known_ids = share(_column(frequent, "ids", pa.list_(pa.int32())))
    piece_table = share(pieces(tokenizer)) if decoded else None

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Places count from 1; 0 stands for the next of the other words."""
        for batch in word_table.slices(batches):
            lists = batch.column(len(kept) + 1)
            flat = lists.flatten()
            found = pc.add(pc.fill_null(pc.index_in(flat, value_set=known.value), -1), 1).to_numpy()
            starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
            other = np.concatenate([[0], np.cumsum(found == 0)])[starts]
            others = pa.ListArray.from_arrays(pa.array(other, pa.int32()), flat.take(pa.array(np.flatnonzero(found == 0))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], _packed(found, starts), others],
                                             names=[*kept, "__key", "__places", "__words"])

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in word_table.slices(batches):
            place, counts = _unpacked(batch.column(len(kept)))
            own = batch.column(len(kept) + 1).flatten().cast(known_ids.value.type)
            other = place == 0
            place = np.where(other, len(known_ids.value) + np.cumsum(other) - 1, place - 1)
            ids = pa.concat_arrays([known_ids.value, own]).take(pa.array(place))
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())])
            starts = pa.array(ends[np.concatenate([[0], np.cumsum(counts)])], pa.int32())
            ids = pa.ListArray.from_arrays(starts, ids.flatten())
            texts = [_texts(ids, piece_table.value)] if decoded else []
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], ids, *texts], names=[*kept, "ids", *([decoded] if decoded else [])])

    kept = [c for c in docs.columns if c not in ("ids", text, decoded)]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name in kept)
    placed = stored(docs.select(*kept, F.monotonically_increasing_id().alias("__key"), words.alias("__words"))
                    .mapInArrow(places, f"{schema}__key long, __places binary, __words array<string>"))
    ids_of_others = stored(placed.select("__key", F.posexplode("__words").alias("at", "word"))
                           .join(table.select("word", "ids"), "word").groupBy("__key")
                           .agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "ids"))), lambda x: x["ids"]).alias("__others")))
    # texts of frequent words alone need no others and stay where they are
    known_only = placed.where(F.size("__words") == 0).select(*kept, "__places", F.lit(None).cast("array<array<int>>").alias("__others"))
    return (placed.where(F.size("__words") > 0).drop("__words").join(ids_of_others, "__key").select(*kept, "__places", "__others")
            .unionByName(known_only).mapInArrow(join_ids, f"{schema}ids array<int>" + (f", `{decoded}` string" if decoded else "")))


def _column(table: pa.Table, name: str, kind: pa.DataType) -> pa.Array:
    column = table[name].cast(kind)
    return column.chunk(0) if column.num_chunks else pa.array([], kind)


def pieces(tokenizer: str) -> pa.Array:
    """The bytes that each id stands for, by id.

    Byte-level vocabularies write every byte as one printable character: printable bytes of
    Latin-1 as themselves, the others in order as the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    model = json.loads(tokenizer)
    found = {i: bytes(to_byte[c] for c in piece) for piece, i in model["model"]["vocab"].items()}
    found |= {t["id"]: t["content"].encode() for t in model["added_tokens"]}
    return pa.array([found.get(i, b"") for i in range(max(found) + 1)], pa.binary())


def _texts(ids: pa.Array, piece_table: pa.Array) -> pa.Array:
    """The text of each list of ids."""
    counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    joined = pc.binary_join(pa.ListArray.from_arrays(ends, piece_table.take(ids.flatten())), b"")
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:  # ids that do not end on whole characters
        return pa.array([b.decode("utf-8", "replace") for b in joined.to_pylist()], pa.string())


def decode(encoded: DataFrame, tokenizer: str, text: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ``ids`` in the column ``text``; null ids give an empty text."""
    table = encoded.sparkSession.sparkContext.broadcast(pieces(tokenizer))

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in word_table.slices(batches):
            ids = batch.column(batch.schema.get_field_index("ids"))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(kept))), _texts(ids, table.value)], names=[*kept, text])

    kept = [c for c in encoded.columns if c != text]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != text)
    return encoded.select(*kept).mapInArrow(join_pieces, f"{schema}, `{text}` string")
