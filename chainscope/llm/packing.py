"""Packing of tokenised documents into training sequences of fixed length.

Pieces are dealt at random into partitions and each is packed by best-fit
decreasing.  Dual feasible functions give a lower bound on the sequences that a
partition needs; one that meets its bound is done.  The pieces of the others are
dealt anew, so that partitions with gaps exchange documents, and packed again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.llm.common import materialise, read

#: Words whose token ids a Python worker remembers at most.
REMEMBERED_WORDS = 1_000_000
#: Characters that are split into words at a time.
SLICE = 1 << 20


def _byte_letters() -> dict[int, int]:
    """How byte-level vocabularies write bytes: printable Latin-1 characters stand
    for themselves, the others for the characters from U+0100 on, in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in plain)}


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit integers, found when first asked for.

    For lower-casing tokenizers that drop white space and never merge across it.
    """

    letters = _byte_letters()

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # The special tokens' strings are ordinary text inside a document.
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if word[-1:] in (",", ".") and word[-2:-1].isalpha():
            # After a letter, a comma or full stop that ends a word is a token of its own.
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isalpha() and word.islower() and max(word) < "\u0180":
            # Latin letters are one unit for the vocabulary, which is asked directly.
            unit = word.encode().decode("latin-1").translate(self.letters)
            ids = np.array([t.id for t in self.model.tokenize(unit)], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        # Only a capital sigma's lower case depends on its neighbours.
        text = text if "\u03a3" in text else text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_vocabularies: dict[str, WordIds] = {}


def _parts(text: str) -> Iterator[str]:
    """``text`` cut at blanks into parts of about SLICE characters."""
    at = 0
    while (cut := text.find(" ", at + SLICE)) >= 0:
        yield text[at:cut]
        at = cut
    yield text[at:]


def tokenise(documents: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids.

    A document is its text's token ids and the id ``end``; only documents longer
    than ``capacity`` are cut, into full pieces and a last shorter one.  ids holds
    little-endian 32-bit integers.  A null or empty text is the end id alone.
    ``tokenizer`` is a tokenizers JSON file that every executor can read, of a
    kind that lower-cases and drops white space.  Other columns are ignored.
    """
    mark = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Kept for the later partitions of the same Python worker.
        if tokenizer not in _vocabularies:
            _vocabularies[tokenizer] = WordIds(tokenizer)
        encode = _vocabularies[tokenizer].encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = b"".join(map(encode, _parts(text.as_py() or ""))) + mark
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def sequences_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences of ``capacity`` that hold ``lengths``.

    The largest of the bounds that three families of dual feasible functions
    give: the identity, rounding at a threshold, and rounding to k-ths.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    totals = [int((sizes * counts).sum())]
    for t in np.unique(sizes[sizes <= capacity // 2]):
        rounded = np.where(sizes > capacity - t, capacity, np.where(sizes < t, 0, sizes))
        totals.append(int((rounded * counts).sum()))
    bound = max(-(-total // capacity) for total in totals)
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        # In units of capacity / (k * capacity), to stay with integers.
        units = np.where(scaled % capacity == 0, k * sizes, scaled // capacity * capacity)
        bound = max(bound, -(-int((units * counts).sum()) // (k * capacity)))
    return bound


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: each item's sequence, from 0, and its offset there."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a sequence with room r is open
    count = 0
    for item in np.argsort(-lengths, kind="stable"):
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at, count = capacity, count, count + 1
        sequence[item], offset[item] = at, capacity - room
        if room > size:
            open_by_room[room - size].append(at)
            rooms |= 1 << (room - size)
    return sequence, offset


def _pack_partition(capacity: int, turn: int):
    """Packs one partition's items; _spare is what it uses beyond its bound."""

    def run(part: pd.DataFrame) -> pd.DataFrame:
        lengths = part["_length"].to_numpy()
        sequence, offset = best_fit(lengths, capacity)
        number = (turn << 56) + (int(part["_part"].iloc[0]) << 28)
        spare = int(sequence.max()) + 1 - sequences_needed(lengths, capacity)
        return part[["_item", "_length"]].assign(
            sequence_id=number + sequence, offset=offset, _spare=spare
        )

    return run


def pack(pieces: DataFrame, capacity: int = 2048, per_partition: int = 50_000) -> DataFrame:
    """Adds sequence_id and offset to ``pieces``, which have a ``length`` from 1
    to ``capacity``, using as few sequences as best fit can.

    Partitions hold about ``per_partition`` pieces, whatever their documents or
    repeated rows.  Exchanging goes on while it saves sequences.  Columns named
    sequence_id or offset are replaced; an empty table gives an empty result.
    """
    job = "packing"
    pieces = pieces.drop("sequence_id", "offset")
    item = next(name for n in count() if (name := f"_item{n}") not in pieces.columns)
    # Written out, so that each row's number is the same on every later read.
    pieces = materialise(pieces.withColumn(item, F.monotonically_increasing_id()), job)
    items = pieces.select(F.col(item).alias("_item"), F.col("length").cast("long").alias("_length"))
    schema = "_item long, _length long, sequence_id long, offset long, _spare long"
    columns = [F.col("_item").alias(item), "sequence_id", "offset"]
    settled, held, held_used, turn = [], None, None, 0
    while True:
        parts = max(1, -(-items.count() // per_partition))
        dealt = items.withColumn("_part", F.expr(f"pmod(xxhash64(_item, {turn}), {parts})"))
        packed = dealt.groupBy("_part").applyInPandas(_pack_partition(capacity, turn), schema)
        packed = materialise(packed, job)
        opened = F.count_if(F.col("offset") == 0)
        used = packed.agg(opened).first()[0]
        if held is not None and used >= held_used:
            settled.append(held)
            break
        gaps = packed.where("_spare > 0")
        held_used = gaps.agg(opened).first()[0]
        if held_used == 0 or parts == 1:
            settled.append(packed)
            break
        settled.append(packed.where("_spare = 0"))
        held, items, turn = gaps, gaps.select("_item", "_length"), turn + 1
    places = settled[0].select(columns)
    for more in settled[1:]:
        places = places.union(more.select(columns))
    return pieces.join(places, item).drop(item)


def pack_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Every piece of ``documents`` with its token ids and its place in a sequence."""
    return pack(tokenise(documents, tokenizer))


def word_tokenizer() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents, packed, with a checksum in place of each piece's ids."""
    packed = pack_documents(read(spark, folder, "documents"), word_tokenizer())
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select("doc_id", "piece", "start", "length", checksum, "sequence_id", "offset")
